"""Labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.llm.texts import named


def id_fold(folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return (F.crc32(named("doc_id").cast("string").cast("binary")) % folds).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    max_chars: int | None = None) -> tuple[DataFrame, dict[int, int]]:
    """Texts with known labels, a bounded number of each class, and how many labels each class has.

    Takes up to ``per_class`` ids of each class in an order fixed by a hash of
    the id, then the texts of at most ``max_chars`` characters among them.
    Rows with a null label are not used.  Returns (doc_id, text, label), and the
    counts of all of ``labels``.
    """
    known = labels.select(named("doc_id").alias("doc_id"), named(label).cast("int").alias("label")).filter("label in (0, 1)")
    counts = dict(map(tuple, known.groupBy("label").count().collect()))
    order = F.xxhash64("doc_id")
    chosen = known.filter("label = 0").orderBy(order).limit(per_class).union(known.filter("label = 1").orderBy(order).limit(per_class))
    texts = docs.select(named("doc_id").alias("doc_id"), F.coalesce(named("text").cast("string"), F.lit("")).alias("text"))
    if max_chars is not None:
        texts = texts.filter(F.length("text") <= max_chars)
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"), counts
