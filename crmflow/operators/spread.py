"""Joins that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more rows than this is joined in several parts.
HOT_ROWS = 1_000_000


def spread_join(rows: DataFrame, values: DataFrame, keys: list[str], how: str = "inner", sizes: DataFrame | None = None) -> DataFrame:
    """Join ``rows`` to ``values``, which has few rows per key, with the rows of hot keys dealt to many tasks.

    ``how`` is ``inner`` or ``left``.  ``sizes`` has the keys and ``n``, their
    number of rows, where the caller has counted them already.  A key with more
    than ``HOT_ROWS`` rows is cut into parts by a hash of the whole row, and its
    values are repeated for each part.  There are fewer such keys than one in
    ``HOT_ROWS`` rows, so their list is broadcast.  Rows with a null key match
    nothing; they are dealt out by their hash alone.
    """
    if sizes is None:
        sizes = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    hot = F.broadcast(sizes.filter(F.col("n") > HOT_ROWS).dropna(subset=keys)
                      .select(*keys, F.ceil(F.col("n") / HOT_ROWS).cast("long").alias("__parts")))
    parts = F.coalesce("__parts", F.lit(1).cast("long"))
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    row_hash = F.xxhash64(*rows.columns)
    dealt = rows.join(hot, keys, "left").withColumn("__part", F.when(no_key, row_hash).otherwise(F.pmod(row_hash, parts))).drop("__parts")
    repeated = values.join(hot, keys, "left").withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("__parts")
    return dealt.join(repeated, [*keys, "__part"], how).drop("__part")
