"""Continuous order export from the change-capture stream.

Changes are processed in ``captured_at`` order (ties: ``modified_on``, then
``status_id``); exact repeats count once.  The only state is whether an
order has been stamped (exported as new).  A change with code 16 on an
unstamped order goes out as ``new`` and stamps the order; a change with code
6 or 13 on a stamped order goes out as ``followup``; anything else exports
nothing.  Late changes are processed when they arrive, never dropped.

Each batch reads what earlier batches exported, writes its own exports under
its batch id, and writes the four feeds: a Status line for every exported
change, and the other three for the exported orders.  A change that is
captured again in a later batch is not exported again.  Replaying a batch
rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crmflow.operators import export as ex
from crmflow.plans.export import feeds_for, write_feeds
from crmflow.session import Tables, ensure_checkpoint_dir, new_run_folder
from crmflow.streaming.common import DEFAULT_TRIGGER, StreamSource, batch_path, earlier_batches, read_batches, run_to_end, table_source

CHANGES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("number", T.StringType()),
    T.StructField("status_id", T.LongType()),
    T.StructField("modified_on", T.TimestampNTZType()),
    T.StructField("captured_at", T.TimestampNTZType()),
])
EXPORTS_SCHEMA = "order_id bigint, number string, modified_on timestamp_ntz, status_code int, selection string"
CHANGE_KEY = ["order_id", "modified_on", "status_code"]


def export_changes(changes: DataFrame, codes: DataFrame, exported: DataFrame) -> DataFrame:
    """Exports of one batch of changes, given everything ``exported`` before it.

    Within an order the changes are ordered by capture (``captured_at``, then
    ``modified_on``, ``status_id`` and ``number``).  The first code-16 change
    of an order is found by an aggregate (a struct minimum), not a window, so
    an order with a huge number of changes is pre-aggregated on every map task
    instead of sorted in one.  A code-16 change is new when it is that first
    one and the order was not exported as new before; a code 6 or 13 change is
    a follow-up when the order was, or when it comes after the first code-16
    change of this batch.  Of several captures of one change the first counts.
    """
    rows = changes.distinct().join(codes, changes["status_id"] == codes["id"], "inner").drop(codes["id"])
    key = F.struct("captured_at", "modified_on", "status_id", "number")
    rows = rows.withColumn("__key", key)
    first_new = (rows.filter(F.col("status_code").isin(*ex.NEW_CODES)).groupBy("order_id")
                 .agg(F.min("__key").alias("__first")))
    # Earlier exports are narrowed to the orders of this batch (a small,
    # broadcastable key set), so the growing history is only scanned.
    before = exported.join(rows.select("order_id").distinct(), "order_id", "left_semi")
    # An order is exported as new at most once, so these need no distinct.
    prior = before.filter(F.col("selection") == "new").select(F.col("order_id").alias("__s"), F.lit(True).alias("__prior"))
    rows = rows.join(first_new, "order_id", "left").join(prior, F.col("order_id") == F.col("__s"), "left")
    stamped_before = F.coalesce(F.col("__prior"), F.lit(False)) | F.coalesce(F.col("__key") > F.col("__first"), F.lit(False))
    is_new = (F.col("status_code").isin(*ex.NEW_CODES) & (F.col("__key") == F.col("__first"))
              & ~F.coalesce(F.col("__prior"), F.lit(False)))
    sel = (F.when(is_new, F.lit("new"))
           .when(F.col("status_code").isin(*ex.FOLLOWUP_CODES) & stamped_before, F.lit("followup")))
    out = rows.withColumn("selection", sel).filter(F.col("selection").isNotNull())
    out = out.groupBy(*CHANGE_KEY).agg(F.min(F.struct("__key", "selection")).alias("v"))
    out = out.join(before.select(*CHANGE_KEY), CHANGE_KEY, "left_anti")
    return out.select("order_id", F.col("v.__key.number").alias("number"), "modified_on", "status_code",
                      F.col("v.selection").alias("selection"))


def _batch_handler(spark: SparkSession, tables_dir: str, out: str, write_feed_files: bool = True):
    def handle(batch: DataFrame, batch_id: int) -> None:
        t = Tables(spark, tables_dir)
        codes = ex.status_codes(t("ref_codes"))
        exports = export_changes(batch, codes, earlier_batches(spark, f"{out}/exports", batch_id, EXPORTS_SCHEMA))
        exports.write.mode("overwrite").parquet(batch_path(f"{out}/exports", batch_id))
        written = spark.read.schema(EXPORTS_SCHEMA).parquet(batch_path(f"{out}/exports", batch_id))
        # The batch's latest change time names its feed files; null means nothing was exported.
        run_at = written.agg(F.max("modified_on")).first()[0] if write_feed_files else None
        if run_at is not None:
            orders = t("crm_orders").drop("status_id")
            latest = written.groupBy("order_id").agg(F.max(F.struct("modified_on", "status_code", "selection")).alias("v"))
            due = orders.join(latest, orders["id"] == latest["order_id"], "inner").select(
                *[F.col(c) for c in orders.columns], F.col("v.status_code").alias("status_code"),
                F.col("v.status_code").cast("string").alias("status"), F.col("v.selection").alias("selection"))
            due.write.mode("overwrite").parquet(batch_path(f"{out}/due", batch_id))
            due = spark.read.parquet(batch_path(f"{out}/due", batch_id))
            status = written.select("order_id", "number", F.col("status_code").cast("string").alias("status"), "modified_on")
            write_feeds(feeds_for(t, due) | {"Status": status}, batch_path(f"{out}/feeds", batch_id), run_at, mode="overwrite")

    return handle


def start_order_export(spark: SparkSession, source: StreamSource, tables_dir: str, out: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the export stream; outputs and the checkpoint live under ``out``."""
    ensure_checkpoint_dir(spark)
    stream = source.read(spark, CHANGES_SCHEMA)
    return (stream.writeStream.foreachBatch(_batch_handler(spark, tables_dir, out))
            .option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or DEFAULT_TRIGGER)).start())


def start_order_export_codes_only(spark: SparkSession, source: StreamSource, codes_dir: str, out: str,
                                  trigger: dict | None = None) -> StreamingQuery:
    """The export stream without feed files: only ``ref_codes`` is read from ``codes_dir``."""
    ensure_checkpoint_dir(spark)
    stream = source.read(spark, CHANGES_SCHEMA)
    return (stream.writeStream.foreachBatch(_batch_handler(spark, codes_dir, out, write_feed_files=False))
            .option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or DEFAULT_TRIGGER)).start())


def exported_changes(spark: SparkSession, out: str) -> DataFrame:
    """Everything the stream has exported so far, one row per exported change."""
    rows = read_batches(spark, f"{out}/exports", EXPORTS_SCHEMA)
    return rows.select("order_id", "number", "modified_on", "status_code", "selection")


def stream_order_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the export stream over the captured changes until caught up, and return its exports."""
    out = new_run_folder(spark, "stream_order_export")
    source = table_source(tables_dir, "order_changes")
    run_to_end(start_order_export(spark, source, tables_dir, out, {"availableNow": True}))
    return exported_changes(spark, out)


# DuckDB SQL over the tables as views: the same result in one pass over the changes.
STREAM_ORDER_EXPORT_SQL = """
WITH codes AS (SELECT id AS code_id, TRY_CAST(code AS INTEGER) AS status_code FROM ref_codes WHERE kind = 'order_status'),
rows AS (SELECT DISTINCT c.*, k.status_code FROM order_changes c JOIN codes k ON c.status_id = k.code_id),
seq AS (
  SELECT *, coalesce(max(CASE WHEN status_code = 16 THEN 1 ELSE 0 END) OVER (
           PARTITION BY order_id ORDER BY captured_at, modified_on, status_id, number
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stamped_before
  FROM rows
),
picked AS (
  SELECT order_id, number, modified_on, status_code,
    CASE WHEN status_code = 16 AND stamped_before = 0 THEN 'new'
         WHEN status_code IN (6, 13) AND stamped_before = 1 THEN 'followup' END AS selection
  FROM seq
)
SELECT DISTINCT ON (order_id, modified_on, status_code) order_id, number, modified_on, status_code, selection
FROM picked WHERE selection IS NOT NULL
ORDER BY order_id, modified_on, status_code, selection
"""
