"""Continuous buyer staging: each landed XML document is shredded once, independently of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmflow.sources import buyers_xml as bx
from crmflow.sources import landed as ld
from crmflow.session import ensure_checkpoint_dir, new_run_folder
from crmflow.streaming.common import DEFAULT_TRIGGER, LANDED_SCHEMA, StreamSource, batch_path, read_batches, run_to_end, table_source

STAGING_SCHEMA = "file_id bigint, row_no int, " + ", ".join(f"{c} string" for c in bx.STAGING_COLUMNS)


def _batch_handler(spark: SparkSession, out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = bx.read_buyer_blobs(batch.filter(F.col("folder") == ld.FILES))
        bx.shred_buyers(docs).write.mode("overwrite").parquet(batch_path(f"{out}/shredded", batch_id))
        shredded = spark.read.parquet(batch_path(f"{out}/shredded", batch_id))
        bx.staged_rows(shredded).write.mode("overwrite").parquet(batch_path(f"{out}/staging", batch_id))
        bx.rejected_documents(shredded).write.mode("overwrite").parquet(batch_path(f"{out}/rejected", batch_id))

    return handle


def start_buyer_staging(spark: SparkSession, source: StreamSource, out: str, trigger: dict | None = None) -> StreamingQuery:
    ensure_checkpoint_dir(spark)
    stream = source.read(spark, LANDED_SCHEMA)
    return (stream.writeStream.foreachBatch(_batch_handler(spark, out))
            .option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or DEFAULT_TRIGGER)).start())


def staged_buyer_rows(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, f"{out}/staging", STAGING_SCHEMA)
    return rows.select("file_id", "row_no", *bx.STAGING_COLUMNS)


def stream_buyer_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "stream_buyer_staging")
    run_to_end(start_buyer_staging(spark, table_source(tables_dir, "landed_files"), out, {"availableNow": True}))
    return staged_buyer_rows(spark, out)
