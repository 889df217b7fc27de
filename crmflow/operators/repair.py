"""Master-data repair: reference-aware deduplication, backfill, lookup merge, flag cascade.

Business keys (product code, loyalty member id, names) compare ignoring case
and trailing spaces; all null keys form one group.  A row that another table
refers to is never removed and takes no part in ranking, so an unreferenced
copy can survive beside a referenced one.  Each change is expressed as the
rows it removes or the next snapshot of a table; nothing is updated in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.functions.text import norm_key

CONTACT_REFERRERS = ("case", "admin_unit")
ACCOUNT_WIDTH = 250


def referenced_ids(refs: DataFrame, column: str) -> DataFrame:
    """Distinct non-null ids named by ``refs[column]``; partial aggregation collapses hot ids before the shuffle."""
    return refs.select(F.col(column).alias("__ref")).filter(F.col("__ref").isNotNull()).distinct()


def contact_referrers(linked_records: DataFrame) -> DataFrame:
    return linked_records.filter(F.col("entity").isin(*CONTACT_REFERRERS)).select("contact_id")


def _with_flags(rows: DataFrame, key: Column, refs: DataFrame) -> DataFrame:
    marks = refs.withColumn("__is_ref", F.lit(True))
    flagged = rows.join(marks, rows["id"] == marks["__ref"], "left").drop("__ref")
    return flagged.withColumn("__key", key).withColumn("__is_ref", F.coalesce("__is_ref", F.lit(False)))


def surplus_rows(rows: DataFrame, key: Column, refs: DataFrame) -> DataFrame:
    """Unreferenced rows beyond the smallest id of their key group (null keys are one group).

    The smallest id per group is an aggregate (partial aggregation keeps a hot
    group cheap), joined back null-safely.  A hot group, such as all null
    keys, makes one partition of the join large; AQE's skew-join handling
    splits it, since the group table holds a single row per key.
    """
    unref = _with_flags(rows, key, refs).filter(~F.col("__is_ref"))
    firsts = unref.groupBy(F.col("__key").alias("__gkey")).agg(F.min("id").alias("__keep"))
    joined = unref.join(firsts, unref["__key"].eqNullSafe(firsts["__gkey"]), "inner")
    return joined.filter(F.col("id") != F.col("__keep")).drop("__key", "__gkey", "__keep", "__is_ref")


def count_surplus(rows: DataFrame, key: Column, refs: DataFrame) -> DataFrame:
    """One row ``n_surplus``: unreferenced rows beyond the first of their group, by aggregation only."""
    unref = _with_flags(rows, key, refs).filter(~F.col("__is_ref"))
    per_group = unref.groupBy("__key").agg(F.count("*").alias("n"))
    return per_group.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("n_surplus"))


def duplicate_report(rows: DataFrame, key_col: str, refs: DataFrame) -> DataFrame:
    """Per key group with at least two rows: smallest spelling, size, referenced count, removable count."""
    flagged = _with_flags(rows, norm_key(key_col), refs)
    agg = flagged.groupBy("__key").agg(
        F.min(key_col).alias(key_col), F.count("*").alias("n_rows"),
        F.sum(F.col("__is_ref").cast("long")).alias("n_referenced"),
    )
    return agg.filter(F.col("n_rows") >= 2).select(
        key_col, "n_rows", "n_referenced",
        F.greatest(F.col("n_rows") - F.col("n_referenced") - 1, F.lit(0)).alias("n_removable"),
    )


def drop_rows(table: DataFrame, removed: DataFrame) -> DataFrame:
    """Next snapshot of ``table`` without the rows whose ``id`` is in ``removed``."""
    return table.join(removed.select(F.col("id").alias("__rm")), table["id"] == F.col("__rm"), "left_anti")


def latest_per_key(history: DataFrame, key: str, ts: str, tiebreak: str, values: list[str]) -> DataFrame:
    """The latest row per ``key``: greatest ``ts`` (null oldest), ties to the greatest ``tiebreak``.

    A struct maximum is an ordinary aggregate, so a contact with a huge
    history is pre-aggregated on each map task rather than sorted in one task.
    """
    best = F.max(F.struct(F.col(ts).isNotNull().alias("has_ts"), F.col(ts).alias("ts"), F.col(tiebreak).alias("tb"),
                          *[F.col(v).alias(v) for v in values]))
    agg = history.groupBy(key).agg(best.alias("__best"))
    return agg.select(key, *[F.col(f"__best.{v}").alias(v) for v in values])


def backfill_latest_payment(contacts: DataFrame, payments: DataFrame) -> DataFrame:
    """Next contacts snapshot with the latest payment system and account copied on.

    A contact without payments gets a null system and an empty account; the
    account is cut to its first 250 characters.
    """
    latest = latest_per_key(payments, "contact_id", "created_on", "id", ["pay_system_id", "payment_account"])
    latest = latest.select(F.col("contact_id").alias("__cid"), F.col("pay_system_id").alias("__ps"), "payment_account")
    joined = contacts.join(latest, contacts["id"] == latest["__cid"], "left")
    new_values = {
        "pay_system_id": F.col("__ps"),
        "pay_system_account": F.coalesce(F.substring("payment_account", 1, ACCOUNT_WIDTH), F.lit("")),
    }
    return joined.select(*[new_values[c].alias(c) if c in new_values else F.col(c) for c in contacts.columns])


def matching_codes(codes: DataFrame, token: str) -> DataFrame:
    """Code rows whose name contains ``token`` in any case; a null name never matches."""
    return codes.filter(F.coalesce(F.col("name").ilike(f"%{token}%"), F.lit(False)))


def remap_references(df: DataFrame, fk: str, aliases: DataFrame, canonical_id: int) -> DataFrame:
    """Repoint ``fk`` values that are alias ids to ``canonical_id`` (aliases: one column ``alias_id``)."""
    hit = aliases.select(F.col("alias_id").alias("__alias")).distinct()
    joined = df.join(hit, df[fk] == hit["__alias"], "left")
    new_fk = F.when(F.col("__alias").isNotNull(), F.lit(canonical_id)).otherwise(F.col(fk)).cast(df.schema[fk].dataType)
    return joined.select(*[new_fk.alias(c) if c == fk else F.col(c) for c in df.columns])


def count_matching_references(df: DataFrame, fk: str, ids: DataFrame) -> DataFrame:
    """One row ``n``: rows of ``df`` whose ``fk`` is among ``ids`` (column ``id``); zero is reported."""
    hit = ids.select(F.col("id").alias("__id")).distinct()
    return df.join(hit, df[fk] == hit["__id"], "left_semi").agg(F.count("*").alias("n"))
