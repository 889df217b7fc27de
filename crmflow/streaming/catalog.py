"""Continuous catalog staging: each landed archive is staged once, independently of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmflow.operators import catalog as cat
from crmflow.sources import landed as ld
from crmflow.session import ensure_checkpoint_dir, new_run_folder
from crmflow.streaming.common import DEFAULT_TRIGGER, LANDED_SCHEMA, StreamSource, batch_path, read_batches, run_to_end, table_source

STAGED_SCHEMA = ("archive_id bigint, archive_name string, archive_date date, feed string, member string, "
                 "line_no int, fields array<string>")


def _batch_handler(spark: SparkSession, out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.filter(F.col("folder") == ld.CATALOGS)
        cat.read_archives(files).write.mode("overwrite").parquet(batch_path(f"{out}/read", batch_id))
        done = spark.read.parquet(batch_path(f"{out}/read", batch_id))
        done.filter(F.col("feed").isNull()).select("archive_id", "archive_name").write.mode("overwrite").parquet(
            batch_path(f"{out}/set_aside", batch_id))
        staged = F.array_join(F.array_sort(F.collect_set(F.when(F.col("feed").isNotNull(), F.col("member")))), ", ")
        logged_at = batch.agg(F.max("landed_at")).first()[0]
        log = done.agg(staged.alias("message")).select(
            F.lit("stream_catalog_archives").alias("job"), "message",
            F.lit(str(logged_at) if logged_at else None).cast("timestamp_ntz").alias("logged_at"))
        log.write.mode("overwrite").parquet(batch_path(f"{out}/run_log", batch_id))

    return handle


def start_catalog_archives(spark: SparkSession, source: StreamSource, out: str, trigger: dict | None = None) -> StreamingQuery:
    ensure_checkpoint_dir(spark)
    stream = source.read(spark, LANDED_SCHEMA)
    return (stream.writeStream.foreachBatch(_batch_handler(spark, out))
            .option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or DEFAULT_TRIGGER)).start())


def staged_catalog_rows(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, f"{out}/read", STAGED_SCHEMA).filter(F.col("feed").isNotNull())
    return rows.select("archive_id", "archive_name", "archive_date", "feed", "member", "line_no", "fields")


def stream_catalog_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "stream_catalog_archives")
    run_to_end(start_catalog_archives(spark, table_source(tables_dir, "landed_files"), out, {"availableNow": True}))
    return staged_catalog_rows(spark, out)
