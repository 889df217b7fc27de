"""Mix sources to target weights by choosing documents whose lengths fill each budget.

Documents are counted by source and exact length.  A source's budget is first
met by whole copies of the source; what is left is a bounded knapsack over the
length counts.  The documents of each length are then taken in a seeded order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmflow.llm.texts import named
from crmflow.session import materialize, read_table

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 42
#: Words of a budget that are filled exactly; anything above is first filled length by length.
EXACT_WORDS = 1 << 15
#: Documents of one source and length are ranked in so many slices, so that no slice is large.
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def sized_rows(docs: DataFrame, keep: list[str], seed: int = SEED) -> DataFrame:
    """Each row's word count, source and place in the seeded order, with the columns ``keep`` in ``kept``."""
    order = F.xxhash64(named("doc_id"), F.lit(seed))
    return docs.select(
        F.struct(*[named(c) for c in keep]).alias("kept"), named("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(named("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("place"), F.pmod(order, F.lit(SLICES)).cast("int").alias("slice"))


def source_targets(counts: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share the total size over the sources by weight, none above ``max_copies`` times its own size.

    ``weights`` repeat over the sources in code point order, null last.  With
    L words per unit of weight a source gets min(cap, L * weight); L is the
    largest of the values that follow from capping 0, 1, 2, ... sources in the
    order in which they reach their cap.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    sources = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    place = (F.row_number().over(everything) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    until, since = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("source_size").over(until), F.lit(0)) * max_copies
    sources = sources.withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - capped) / F.sum("weight").over(since))
    level = F.max("level").over(Window.partitionBy())
    return sources.select("source", "source_size", F.least(F.col("source_size") * F.lit(float(max_copies)),
                                                           level * F.col("weight")).alias("target"))


def fill_budget(sizes: list[int], counts: list[int], budget: int, exact: int = EXACT_WORDS) -> list[int]:
    """How many documents of each size to take so that their words come to ``budget`` or just below.

    The same share of every length is taken first.  The longest that fit then
    bring the rest down to ``exact`` words, for which all reachable sums are
    worked out, one bit each.
    """
    total = sum(s * c for s, c in zip(sizes, counts))
    if budget <= 0 or not total:
        return [0] * len(sizes)
    if budget >= total:
        return list(counts)
    taken = [c * budget // total if s else 0 for s, c in zip(sizes, counts)]
    left = budget - sum(s * t for s, t in zip(sizes, taken))
    order = sorted((i for i in range(len(sizes)) if sizes[i]), key=lambda i: sizes[i])
    for i in reversed(order):
        if left <= exact:
            break
        more = min(counts[i] - taken[i], left // sizes[i], -(-(left - exact) // sizes[i]))
        taken[i] += more
        left -= more * sizes[i]
    if left > exact:
        return taken  # only documents longer than what is left remain
    reached, steps, fits = 1, [], (1 << left + 1) - 1
    for i in order:
        spare, lot = min(counts[i] - taken[i], left // sizes[i]), 1
        while spare > 0 and not reached >> left & 1:
            lot = min(lot, spare)
            steps.append((i, lot, reached))
            reached |= reached << lot * sizes[i] & fits
            spare, lot = spare - lot, lot * 2
    at = reached.bit_length() - 1
    for i, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += lot
            at -= lot * sizes[i]
    return taken


def choose_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies of one source, and how many more documents of each of its lengths."""
    source_size, target = int(rows.source_size.iloc[0]), float(rows.target.iloc[0])
    copies = min(int(target // source_size), MAX_COPIES) if source_size else 0
    budget = round(target - copies * source_size) if copies < MAX_COPIES else 0
    wanted = fill_budget(rows["size"].tolist(), rows.n.tolist(), budget)
    return rows[["source", "size", "source_size", "target"]].assign(copies=copies, wanted=wanted)


def source_key(column: str):
    """A source as a value that is never null, to group and join by."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit("")).alias("source_key")


def mix(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Decide how often each of the ``sized_rows`` is taken.

    Returns ``kept``, ``size``, ``source_size``, ``target`` (the source's, in
    words) and ``times``.  The choice depends only on the rows, not on their
    order.  Documents without words, and null texts, are never taken.  Rows
    that repeat a ``doc_id`` count as documents of their own.
    """
    counts = materialize(rows.groupBy("source", "size", "slice").agg(F.count("*").alias("n")), "mixing", "counts")
    lengths = materialize(counts.groupBy("source", "size").agg(F.sum("n").alias("n")), "mixing", "lengths")
    targets = materialize(source_targets(lengths, weights), "mixing", "targets")
    lengths = lengths.withColumnRenamed("source", "own")
    wanted = (lengths.join(targets, F.col("own").eqNullSafe(F.col("source"))).drop("own")
              .groupBy("source").applyInPandas(  # a source has as many rows as its texts have lengths
                  choose_counts, "source string, size long, source_size long, target double, copies int, wanted long"))
    wanted = materialize(wanted, "mixing", "wanted").withColumnRenamed("source", "own").withColumnRenamed("size", "length")
    earlier = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(wanted, F.col("own").eqNullSafe(F.col("source")) & (F.col("length") == F.col("size")))
              .select(source_key("source"), "size", "slice", "source_size", "target", "copies",
                      (F.col("wanted") - F.col("before")).alias("more")))
    slices = materialize(slices, "mixing", "slices")
    # Ranking and join share their keys, so each whole row is shuffled once.  Rows that tie are told apart by all they hold.
    group = ["source_key", "size", "slice"]
    order = Window.partitionBy(*group).orderBy("place", F.xxhash64("kept"))
    chosen = rows.withColumn("source_key", source_key("source")).withColumn("rank", F.row_number().over(order)).join(slices, group)
    times = F.when(F.col("size") > 0, F.col("copies") + (F.col("rank") <= F.col("more")).cast("int")).otherwise(0)
    return chosen.select("kept", "size", "source_size", "target", times.alias("times"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: all columns of ``docs``, each row as often as it is taken."""
    chosen = mix(sized_rows(docs, docs.columns), weights).filter("times > 0")
    return chosen.select("kept", F.explode(F.sequence(F.lit(1), "times"))).select("kept.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source and report the words taken from each."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    rows = materialize(sized_rows(docs, ["doc_id"]), "mixing", "rows")
    return mix(rows).select(F.col("kept.doc_id").alias("doc_id"), "size", "source_size", "target",
                            (F.col("times") * F.col("size")).alias("taken"))
