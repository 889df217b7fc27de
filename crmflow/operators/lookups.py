"""Lookups against dimension tables, written to stay safe at scale.

* No join is forced to broadcast.  Catalyst broadcasts a side whose size
  estimate is under ``spark.sql.autoBroadcastJoinThreshold`` (the code tables
  always are), and AQE re-plans with the sizes measured at run time; a side
  that grows past the bound joins by shuffle like any other table.
* A lookup never multiplies rows: a dimension is reduced to one row per key
  unless its key is known to be unique.
* Rows whose foreign key is null are salted in the shuffle, so a mass of
  nulls never lands on one partition.
* A small driving side first narrows a large dimension with a semi join,
  so the dimension is not shuffled whole for a handful of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Null foreign keys are spread over this many salt values in a shuffle join.
NULL_KEY_SPREAD = 512


def codes_of_kind(ref_codes: DataFrame, kind: str, value: str = "code", alias: str | None = None) -> DataFrame:
    """``(id, value)`` of one kind of code table held in ``ref_codes``."""
    return ref_codes.filter(F.col("kind") == F.lit(kind)).select("id", F.col(value).alias(alias or value))


def left_lookup(
    df: DataFrame,
    fk: str,
    dim: DataFrame,
    key: str,
    values: dict[str, str],
    *,
    unique: bool = True,
    narrow: bool = False,
) -> DataFrame:
    """Add ``values`` (output name -> dimension column) looked up by ``df[fk] == dim[key]``.

    A miss or a null ``fk`` keeps the row with nulls.  ``unique=False`` first
    reduces the dimension to one row per key.  ``narrow=True`` semi-joins the
    dimension to the keys ``df`` uses before the lookup; use it when ``df`` is
    small and already materialised (it is read twice) and the dimension large.

    In a shuffle join every null key would hash to the same partition; the
    rows with a null ``fk`` get a spread-out salt in a second join key instead,
    which the dimension never matches.
    """
    tmp = f"__lookup_{fk}"
    d = dim.select(F.col(key).alias(tmp), *[F.col(src).alias(dst) for dst, src in values.items()])
    if not unique:
        d = d.groupBy(tmp).agg(*[F.min(dst).alias(dst) for dst in values])
    if narrow:
        wanted = df.select(F.col(fk).alias(tmp)).filter(F.col(tmp).isNotNull()).distinct()
        d = d.join(wanted, tmp, "left_semi")
    salt = f"__salt_{fk}"
    left = df.withColumn(
        salt,
        F.when(F.col(fk).isNull(), 1 + F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(NULL_KEY_SPREAD)))
        .otherwise(F.lit(0)),
    )
    right = d.withColumn(salt, F.lit(0).cast("long"))
    joined = left.join(right, (left[fk] == right[tmp]) & (left[salt] == right[salt]), "left")
    return joined.drop(tmp).drop(left[salt]).drop(right[salt])


def match_names(codes: DataFrame, *, contains: str | None = None, equals: str | None = None,
                exclude: str | None = None, name: str = "name") -> DataFrame:
    """Lookup rows selected by name: containing a text (any case), equal to it, or not equal to it.

    Equality ignores case and trailing spaces; a null name never matches any
    of the three tests.
    """
    from crmflow.functions.text import norm_key

    cond = F.lit(True)
    if contains is not None:
        cond = cond & F.col(name).ilike(f"%{contains}%")
    if equals is not None:
        cond = cond & (norm_key(name) == norm_key(F.lit(equals)))
    if exclude is not None:
        cond = cond & (norm_key(name) != norm_key(F.lit(exclude)))
    return codes.filter(F.coalesce(cond, F.lit(False)))


def resolve_ids(df: DataFrame, col: str, lookup: DataFrame, key: str, *, empty=None, empty_id=None,
                out: str = "resolved_id") -> DataFrame:
    """Add ``out``: the smallest ``lookup.id`` whose ``key`` equals ``df[col]``, never multiplying rows.

    A value equal to ``empty`` resolves to ``empty_id`` without a lookup (an
    empty text or a zero code stands for "no reference"); a miss gives null.
    Lookup keys are first narrowed to the values ``df`` uses.
    """
    wanted = df.select(F.col(col).alias("__v")).filter(F.col("__v").isNotNull()).distinct()
    cand = lookup.select(F.col(key).alias("__v"), "id").join(wanted, "__v", "left_semi")
    best = cand.groupBy("__v").agg(F.min("id").alias("__id"))
    joined = df.join(best, df[col] == best["__v"], "left").drop("__v")
    value = F.col("__id")
    if empty is not None:
        value = F.when(F.col(col) == F.lit(empty), F.lit(empty_id).cast(best.schema["__id"].dataType)).otherwise(value)
    return joined.withColumn(out, value).drop("__id")
