"""Staged buyers: unknown cities, minted city rows, members per city, contact upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.functions.text import norm_key
from crmflow.operators.lookups import codes_of_kind

# Relative standard deviation asked of the distinct-count sketch; at 1% the
# estimates sit far inside a 5% error bound.
MEMBER_SKETCH_RSD = 0.01


def known_city_keys(ref_codes: DataFrame) -> DataFrame:
    return codes_of_kind(ref_codes, "city", "name").select(norm_key("name").alias("__k")).distinct()


def unknown_cities(staged: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """``(city, n_rows)`` per unknown normalised city; ``''`` counts as a city, null never does."""
    cities = staged.filter(F.col("city").isNotNull()).select("city", norm_key("city").alias("__k"))
    grouped = cities.groupBy("__k").agg(F.min("city").alias("city"), F.count("*").alias("n_rows"))
    return grouped.join(known_city_keys(ref_codes), "__k", "left_anti").select("city", "n_rows")


def mint_city_rows(unknown: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """New ``ref_codes`` city rows for unknown cities other than ``''``.

    The id is a 64-bit hash of the normalised name, so a rerun mints the same
    ids; ``city_id_clashes`` finds minted ids that already exist.
    """
    named = unknown.filter(F.col("city") != "")
    minted = named.select(
        F.xxhash64(F.lit("city"), norm_key("city")).alias("id"), F.lit("city").alias("kind"),
        F.lit(None).cast("string").alias("code"), F.col("city").alias("name"),
    )
    return minted


def city_id_clashes(minted: DataFrame, ref_codes: DataFrame) -> DataFrame:
    return minted.join(ref_codes.select("id"), "id", "left_semi")


def approx_members_per_city(staged: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """``(city, known, est_members)``: a HyperLogLog++ estimate of distinct member ids per normalised city.

    The sketch is mergeable, so each task sketches its rows and only small
    sketches cross the shuffle, whatever the size of a city.
    """
    rows = staged.select(norm_key("city").alias("city"), "member_id_pl")
    est = rows.groupBy("city").agg(
        F.approx_count_distinct("member_id_pl", rsd=MEMBER_SKETCH_RSD).cast("double").alias("est_members"))
    known = known_city_keys(ref_codes).withColumn("known", F.lit(True))
    return est.join(known, est["city"] == known["__k"], "left").select(
        "city", F.coalesce("known", F.lit(False)).alias("known"), "est_members")


def buyer_contact_changes(staged: DataFrame, files: DataFrame, contacts: DataFrame) -> DataFrame:
    """One change per contact to create or update from the latest staged row of each member id.

    Member ids compare ignoring case and trailing spaces.  The latest staged
    row of a member is the one from the latest landed document, then the
    latest row in it.  Every contact with that member id is updated (name,
    email, card); a member id no contact has creates a contact whose id is a
    hash of the normalised member id.
    """
    latest = (staged.filter(F.col("member_id_pl").isNotNull() & (F.rtrim("member_id_pl") != ""))
              .join(files.select("file_id", "landed_at"), "file_id")
              .withColumn("__k", norm_key("member_id_pl")))
    best = latest.groupBy("__k").agg(F.max(F.struct("landed_at", "file_id", "row_no", "member_id_pl", "surname",
                                                    "given_name", "middle_name", "email", "number_acting_card")).alias("b"))
    def filled(column: str):
        """The value without outer spaces; null when nothing is left, so it never replaces a contact's value."""
        return F.nullif(F.trim(f"b.{column}"), F.lit(""))

    full_name = F.concat_ws(" ", filled("surname"), filled("given_name"), filled("middle_name"))
    best = best.select("__k", F.col("b.member_id_pl").alias("member_id"),
                       F.when(F.length(full_name) > 0, full_name).alias("new_name"),
                       filled("email").alias("new_email"), filled("number_acting_card").alias("new_card"))
    existing = contacts.select("id", norm_key("member_id").alias("__k"))
    updates = best.join(existing, "__k", "inner").select(
        "id", "member_id", F.col("new_name").alias("name"), F.col("new_email").alias("email"),
        F.col("new_card").alias("number_active_card"), F.lit("update").alias("action"))
    inserts = best.join(existing, "__k", "left_anti").select(
        F.xxhash64(F.lit("contact"), F.col("__k")).alias("id"), "member_id",
        F.coalesce("new_name", "member_id").alias("name"), F.col("new_email").alias("email"),
        F.col("new_card").alias("number_active_card"), F.lit("insert").alias("action"))
    return updates.unionByName(inserts)


def apply_contact_changes(contacts: DataFrame, changes: DataFrame) -> DataFrame:
    """Next contacts snapshot: updated contacts take the staged values where present; new contacts are appended."""
    upd = changes.filter(F.col("action") == "update").select(
        F.col("id").alias("__id"), *[F.col(c).alias(f"__new_{c}") for c in ("name", "email", "number_active_card")])
    joined = contacts.join(upd, contacts["id"] == upd["__id"], "left")
    cols = []
    for c in contacts.columns:
        if c in ("name", "email", "number_active_card"):
            cols.append(F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    updated = joined.select(*cols)
    new_rows = changes.filter(F.col("action") == "insert").select(
        *[F.col(c).cast(contacts.schema[c].dataType).alias(c) if c in changes.columns
          else F.lit(None).cast(contacts.schema[c].dataType).alias(c) for c in contacts.columns])
    return updated.unionByName(new_rows)
