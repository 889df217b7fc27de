"""Buyer XML staging jobs over a folder of CRM tables.

``stage_buyers`` shreds every buyer document into the all-text staging table,
sets aside documents that do not parse, and writes the list of unknown
cities.  The other jobs work on the staged rows: which cities the lookup
lacks, minting lookup rows for them, and an approximate distinct count of
members per city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.operators import buyers as by
from crmflow.plans.sinks import write_snapshot
from crmflow.sources import buyers_xml as bx
from crmflow.sources import landed as ld
from crmflow.session import Tables, new_run_folder


def buyer_files(landed: DataFrame) -> DataFrame:
    return landed.filter(F.col("folder") == ld.FILES)


def read_buyer_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return bx.read_buyer_blobs(buyer_files(t("landed_files")))


def _shredded(t: Tables, columns: list[str] = bx.STAGING_COLUMNS) -> DataFrame:
    fields = [(tag, column) for tag, column in bx.BUYER_FIELDS if column in columns]
    return bx.shred_buyers(bx.read_buyer_blobs(buyer_files(t("landed_files"))), fields)


def staged_buyers(t: Tables, columns: list[str] = bx.STAGING_COLUMNS) -> DataFrame:
    """Staged rows with the given columns only; no other element is read from the documents."""
    return bx.staged_rows(_shredded(t, columns))


def stage_buyers(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Write the staging table, the set-aside documents and the unknown cities; return the staged rows."""
    t = Tables(spark, tables_dir)
    folder = out_folder or new_run_folder(spark, "stage_buyers")
    shredded = _shredded(t)
    write_snapshot(shredded, f"{folder}/shredded")
    everything = spark.read.parquet(f"{folder}/shredded")
    write_snapshot(bx.staged_rows(everything), f"{folder}/staging")
    write_snapshot(bx.rejected_documents(everything), f"{folder}/rejected")
    staged = spark.read.parquet(f"{folder}/staging")
    write_snapshot(by.unknown_cities(staged, t("ref_codes")), f"{folder}/unknown_cities")
    return staged


def unknown_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return by.unknown_cities(staged_buyers(t, ["city"]), t("ref_codes"))


def add_missing_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append minted city rows to a new ``ref_codes`` snapshot and return them."""
    t = Tables(spark, tables_dir)
    ref_codes = t("ref_codes")
    minted = by.mint_city_rows(by.unknown_cities(staged_buyers(t, ["city"]), ref_codes), ref_codes)
    folder = new_run_folder(spark, "add_missing_cities")
    write_snapshot(minted, f"{folder}/minted")
    minted = spark.read.parquet(f"{folder}/minted")
    if not by.city_id_clashes(minted, ref_codes).isEmpty():
        raise RuntimeError("a minted city id already exists in ref_codes")
    write_snapshot(ref_codes.unionByName(minted), f"{folder}/ref_codes")
    return minted


def approx_distinct_buyers_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return by.approx_members_per_city(staged_buyers(t, ["member_id_pl", "city"]), t("ref_codes"))


def merge_buyers_into_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the next contacts snapshot with staged buyers upserted; return one row per affected contact."""
    t = Tables(spark, tables_dir)
    landed = t("landed_files", ["file_id", "folder", "landed_at"])
    changes = by.buyer_contact_changes(staged_buyers(t), buyer_files(landed), t("contacts"))
    folder = new_run_folder(spark, "merge_buyers_into_contacts")
    write_snapshot(changes, f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    created = changes.filter(F.col("action") == "insert").select("id")
    if not created.join(t("contacts", ["id"]), "id", "left_semi").isEmpty():
        raise RuntimeError("the id of a new contact already exists in contacts")
    write_snapshot(by.apply_contact_changes(t("contacts"), changes), f"{folder}/contacts")
    return changes.select("id", "member_id", "name", "email", "number_active_card", "action")


# DuckDB SQL over the tables as views: the same results stated declaratively.
READ_BUYER_BLOBS_SQL = """
SELECT file_id, file_name, replace(decode(content), '&#x03;', '') AS text FROM landed_files WHERE folder = 'Files'
"""
