"""Find benchmark passages in documents by a prefix-filtered join on word shingles.

Every benchmark item is cut into windows of 13 words.  A window is contained
in a document only if all its shingles are, so one shingle is enough to find
candidates, and the rarest one finds the fewest.  Each candidate's place in the
window fixes where the window would lie in the document; it must fit between
the document's first and last word, and is then compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmflow.llm.texts import KEPT, named, words_of
from crmflow.session import materialize, read_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Distinct benchmark windows matched, and held by each Python worker, at a time.
BLOCK_WINDOWS = 200_000

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
HIT_FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS),
              T.StructField("item_ids", T.ArrayType(T.StringType()))]


def shingles_of(words: list[bytes], size: int) -> Iterator[tuple]:
    return zip(*(words[i:] for i in range(size)))


def item_blocks(benchmark: DataFrame, window: int, block_windows: int) -> Iterator[dict[tuple, set]]:
    """Windows of the benchmark with the ids of their items, in blocks of at most ``block_windows``.

    The rows reach Spark's driver one partition at a time, and each block is
    used before the next is built.  An item may be spread over blocks.
    """
    block = defaultdict(set)
    for item_id, text in benchmark.select(named("item_id").cast("string"), named("text").cast("string")).toLocalIterator():
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            block[tuple(words[i : i + window])].add(item_id)
            if len(block) >= block_windows:
                yield block
                block = defaultdict(set)
    if block:
        yield block


def count_shingles(docs: DataFrame, wanted: set[tuple], sizes: list[int]) -> dict[tuple, int]:
    """In how many of all documents each wanted shingle occurs."""
    spark = docs.sparkSession
    numbers = spark.sparkContext.broadcast({s: i for i, s in enumerate(wanted)})
    rows = docs.select(named("text").cast("string").alias("text"))

    def count(batches):
        known, found = numbers.value, defaultdict(int)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                for size in sizes:
                    for shingle in known.keys() & shingles_of(words, size):
                        found[known[shingle]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())],
                                         names=["shingle", "n"])

    counts = dict(map(tuple, rows.mapInArrow(count, "shingle int, n long").groupBy("shingle").agg(F.sum("n")).collect()))
    return {s: counts.get(i, 0) for i, s in enumerate(wanted)}


def prefix_index(block: dict[tuple, set], docs: DataFrame, shingle: int) -> dict[int, dict[tuple, list]]:
    """For each shingle length, the rarest shingle of each window with the window and its offset there.

    Windows with a shingle that no document has are left out: they occur nowhere.
    """
    parts = {w: list(shingles_of(list(w), min(shingle, len(w)))) for w in block}
    sizes = sorted({len(p[0]) for p in parts.values()})
    counts = count_shingles(docs, {s for p in parts.values() for s in p}, sizes)
    index: dict[int, dict[tuple, list]] = {size: defaultdict(list) for size in sizes}
    for window, own in parts.items():
        rarest = min(own, key=lambda s: (counts[s], s))
        if counts[rarest]:
            items = sorted(i for i in block[window] if i is not None)
            index[len(rarest)][rarest].append((own.index(rarest), len(window), b" ".join(window), items))
    return index


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def match_windows(words: list[bytes], index: dict[int, dict[tuple, list]]) -> tuple[list[tuple[int, int]], set[str]]:
    """Where indexed windows lie in a document, and their items."""
    spans, items = [], set()
    for size, prefixes in index.items():
        if prefixes.keys().isdisjoint(shingles_of(words, size)):
            continue
        for at, shingle in enumerate(shingles_of(words, size)):
            for offset, length, window, own in prefixes.get(shingle, ()):
                start, stop = at - offset, at - offset + length
                if start >= 0 and stop <= len(words) and b" ".join(words[start:stop]) == window:
                    spans.append((start, stop))
                    items.update(own)
    return merge_spans(spans), items


def match_block(rows: DataFrame, index: dict[int, dict[tuple, list]]) -> DataFrame:
    """Add the occurrences of one block's windows to ``rows`` (kept, text and the hit columns so far)."""
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def match(batches):
        for batch in batches:
            found = [[], [], []]
            for text, spans, items in zip(*(batch.column(i).to_pylist() for i in (1, 3, 4))):
                words = words_of(text)
                more, own = match_windows(words, shared.value)
                earlier = [(s["start"], s["stop"]) for s in spans or ()]
                found[0].append(len(words))
                found[1].append([{"start": a, "stop": b} for a, b in merge_spans(earlier + more)])
                found[2].append(sorted({*(items or ()), *own}))
            columns = [pa.array(c, batch.schema.types[i + 2]) for i, c in enumerate(found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=batch.schema.names)

    return rows.mapInArrow(match, rows.schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = WINDOW_WORDS,
                   shingle: int = SHINGLE_WORDS, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Find every occurrence of a benchmark window in every document.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``.  Items
    shorter than ``window`` words are one window; items without words and null
    texts match nothing.  Items with a null id count as hits but are not listed.
    Repeated rows of either side are judged alike.

    Returns the struct ``kept`` (the columns in ``keep``, default ``doc_id``),
    ``n_words``, ``spans`` (merged word ranges that are part of an occurrence)
    and ``item_ids`` (sorted, distinct).  No row is shuffled.  A benchmark
    larger than one block takes one pass over the documents for each block, so
    memory does not grow with it; the passes are joined by written tables.
    """
    rows = docs.select(F.struct(*[named(c) for c in keep or ["doc_id"]]).alias(KEPT),
                       named("text").cast("string").alias("text"),
                       *[F.lit(None).cast(f.dataType).alias(f.name) for f in HIT_FIELDS])
    passes = 0
    for block in item_blocks(benchmark, window, block_windows):
        if passes:
            rows = materialize(rows, "decontamination", "hits")
        rows = match_block(rows, prefix_index(block, docs, shingle))
        passes += 1
    if not passes:
        rows = match_block(rows, {})
    return rows.drop("text")


def n_hit_words():
    """Number of words in ``spans``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated():
    """At least one word in twenty belongs to a benchmark passage."""
    return (n_hit_words() > 0) & (20 * n_hit_words() >= F.col("n_words"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that are not contaminated."""
    hits = benchmark_hits(docs, benchmark, keep=docs.columns)
    return hits.filter(~is_contaminated()).select(f"{KEPT}.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document against every benchmark item."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    hits = benchmark_hits(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
    return hits.select(
        F.col(f"{KEPT}.doc_id").alias("doc_id"), "n_words", n_hit_words().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
