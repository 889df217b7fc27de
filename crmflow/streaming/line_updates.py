"""Continuous order-line import: each landed ``Products`` file is processed once.

A file whose name holds no valid time is set aside.  Lines are classified
against the original tables.  Every batch writes its candidate updates (the
best matched row per order line within the batch, keyed by file name time,
file id and line number), its rejected rows and its upload stamps under its
batch id.  The current value of a line is the candidate with the greatest
key over all batches, so an older file that lands late never overwrites
newer values, whatever the arrival order or batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmflow.functions.names import line_file_name_time
from crmflow.operators import lines as ln
from crmflow.sources import landed as ld
from crmflow.session import Tables, ensure_checkpoint_dir, new_run_folder
from crmflow.streaming.common import DEFAULT_TRIGGER, LANDED_SCHEMA, StreamSource, batch_path, read_batches, run_to_end, table_source

UPDATES_SCHEMA = ("line_id bigint, name string, sku string, quantity double, in_stock double, "
                  "source_file_id bigint, source_line_no int, name_time timestamp_ntz")


def _batch_handler(spark: SparkSession, tables_dir: str, out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        t = Tables(spark, tables_dir)
        files = batch.filter(F.col("folder") == ld.PRODUCTS).withColumn("name_time", line_file_name_time(F.col("file_name")))
        files.filter(F.col("name_time").isNull()).select("file_id", "file_name", "landed_at").write.mode(
            "overwrite").parquet(batch_path(f"{out}/set_aside", batch_id))
        dated = files.filter(F.col("name_time").isNotNull())
        ld.read_line_file(dated).write.mode("overwrite").parquet(batch_path(f"{out}/lines", batch_id))
        lines = spark.read.parquet(batch_path(f"{out}/lines", batch_id))
        classified = ln.classify_line_updates(lines, t("crm_orders", ["id", "number"]),
                                              t("order_lines", ["order_id", "item_number"]))
        classified = classified.join(dated.select("file_id", "name_time", "landed_at"), "file_id")
        classified.write.mode("overwrite").parquet(batch_path(f"{out}/classified", batch_id))
        classified = spark.read.parquet(batch_path(f"{out}/classified", batch_id))
        classified.filter(F.col("class") != "matched").write.mode("overwrite").parquet(
            batch_path(f"{out}/rejects", batch_id))
        (classified.filter(F.col("class").isin(*ln.STAMPED_CLASSES)).groupBy("order_id")
         .agg(F.max("landed_at").alias("upload_date"))
         .write.mode("overwrite").parquet(batch_path(f"{out}/stamps", batch_id)))
        matched = (classified.filter(F.col("class") == "matched").withColumnRenamed("file_id", "source_file_id")
                   .withColumnRenamed("line_no", "source_line_no"))
        winners = ln.winning_updates(matched, ["name_time", "source_file_id", "source_line_no"])
        ln.updated_lines(t("order_lines", ["id", "order_id", "item_number"]), winners).select(
            "line_id", *ln.UPDATED_COLUMNS, "source_file_id", "source_line_no", "name_time"
        ).write.mode("overwrite").parquet(batch_path(f"{out}/updates", batch_id))

    return handle


def start_line_updates(spark: SparkSession, source: StreamSource, tables_dir: str, out: str,
                       trigger: dict | None = None) -> StreamingQuery:
    ensure_checkpoint_dir(spark)
    stream = source.read(spark, LANDED_SCHEMA)
    return (stream.writeStream.foreachBatch(_batch_handler(spark, tables_dir, out))
            .option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or DEFAULT_TRIGGER)).start())


def current_line_values(spark: SparkSession, out: str) -> DataFrame:
    """The winning update of every line touched so far: greatest (name time, file id, line number)."""
    rows = read_batches(spark, f"{out}/updates", UPDATES_SCHEMA)
    best = rows.groupBy("line_id").agg(F.max(F.struct("name_time", "source_file_id", "source_line_no", *ln.UPDATED_COLUMNS)).alias("b"))
    return best.select("line_id", *[F.col(f"b.{c}").alias(c) for c in ln.UPDATED_COLUMNS],
                       F.col("b.source_file_id").alias("source_file_id"), F.col("b.source_line_no").alias("source_line_no"))


def write_stamped_orders(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Write the ``crm_orders`` snapshot in which orders named by a file carry the time the latest of them landed.

    The stamps follow from the files alone, so a replayed batch or a second
    call gives the same snapshot.
    """
    stamps = (read_batches(spark, f"{out}/stamps", "order_id bigint, upload_date timestamp_ntz").groupBy("order_id")
              .agg(F.max("upload_date").alias("__stamp")).withColumnRenamed("order_id", "__order"))
    orders = Tables(spark, tables_dir)("crm_orders")
    stamped = F.coalesce("__stamp", "upload_date").alias("upload_date")
    joined = orders.join(stamps, F.col("id") == F.col("__order"), "left")
    path = f"{out}/crm_orders"
    joined.select(*[stamped if c == "upload_date" else F.col(c) for c in orders.columns]).write.mode("overwrite").parquet(path)
    return path


def stream_line_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "stream_line_updates")
    source = table_source(tables_dir, "landed_files")
    run_to_end(start_line_updates(spark, source, tables_dir, out, {"availableNow": True}))
    write_stamped_orders(spark, tables_dir, out)
    return current_line_values(spark, out)
