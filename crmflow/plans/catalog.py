"""Catalog ingest jobs over a folder of CRM tables.

``ingest_catalog`` is the scheduled job: it stages the feeds of the newest
dated archive, partitioned by feed, and logs the routed member paths.
``catalog_backfill`` stages every archive ever landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.operators import catalog as cat
from crmflow.operators.checks import container_readable
from crmflow.plans.sinks import append_run_log
from crmflow.sources import archives as ar
from crmflow.sources import landed as ld
from crmflow.session import Tables, new_run_folder, work_root

STAGED_SCHEMA = "feed string, member string, line_no int, fields array<string>"


class CatalogIngestError(RuntimeError):
    """The newest catalog archive is missing or unreadable."""


def catalog_files(landed: DataFrame) -> DataFrame:
    return landed.filter(F.col("folder") == ld.CATALOGS)


def unzip_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ar.unzip_archives(catalog_files(t("landed_files")))


def route_catalog_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.route_members(ar.unzip_archives(catalog_files(t("landed_files"))))


def catalog_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.stage_archives(catalog_files(t("landed_files")))


def run_catalog_ingest(spark: SparkSession, tables_dir: str, staging: str | None = None) -> DataFrame:
    """Stage the newest archive's feeds under ``staging`` (partitioned by feed) and return the staged rows.

    A missing or unreadable archive is logged and raised before anything is staged.
    """
    t = Tables(spark, tables_dir)
    landed = t("landed_files")
    log_path = work_root(spark) + "/run_log"
    staging = staging or new_run_folder(spark, "ingest_catalog") + "/staged"
    try:
        newest = ld.pick_named_file(landed, ld.CATALOGS, ld.latest_catalog_archive(landed), "archive_name")
        # Only the id and the verdict come back to the driver; the archive is checked on an executor.
        head = newest.select("file_id", container_readable(F.col("folder"), F.col("content")).alias("ok")).collect()
        if not head or not head[0]["ok"]:
            raise CatalogIngestError("the newest catalog archive is missing or not a readable ZIP")
        archive = landed.filter(F.col("file_id") == F.lit(head[0]["file_id"]))
        staged = cat.stage_archives(archive)
        staged.select("feed", "member", "line_no", "fields").write.mode("errorifexists").partitionBy("feed").parquet(staging)
        routed = [r["member"] for r in spark.read.parquet(staging).select("member").distinct().orderBy("member").collect()]
    except Exception as err:
        append_run_log(spark, log_path, "ingest_catalog", f"{type(err).__name__}: {err}")
        raise
    append_run_log(spark, log_path, "ingest_catalog", "; ".join(routed))
    return spark.read.parquet(staging).select("feed", "member", "line_no", "fields")


def ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of the newest archive; no rows when the job fails for want of a readable archive."""
    try:
        return run_catalog_ingest(spark, tables_dir)
    except CatalogIngestError:
        return spark.createDataFrame([], STAGED_SCHEMA)
