"""Order export jobs over a folder of CRM tables.

``export_orders`` is the scheduled job: it selects the due orders of one run,
writes the Status, Products, Headers and Discounts feeds named by the run
time, then writes the next ``crm_orders`` snapshot with first-export stamps.
The other functions expose its steps, and ``export_catch_up`` replays the
schedule over the whole history.  Every job takes ``(spark, tables_dir)``; the
run time defaults to the latest run whose window holds the most recent order
change.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.functions.render import render_line
from crmflow.operators import export as ex
from crmflow.plans.sinks import append_run_log, join_parts, write_feed, write_snapshot
from crmflow.session import Tables, materialize, new_run_folder, work_root

GRID_START = datetime(2024, 1, 1)
FEEDS = ("Status", "Products", "Headers", "Discounts")


def grid_point_at_or_after(t: datetime, start: datetime = GRID_START, step: timedelta = ex.LOOKBACK) -> datetime:
    k = -((start - t) // step)
    return start + k * step


def default_run_time(orders: DataFrame, offset: timedelta = ex.OFFSET) -> datetime:
    """The first five-minute grid point whose window holds the latest ``modified_on``; the grid's start without orders."""
    latest = orders.agg(F.max("modified_on")).first()[0]
    return grid_point_at_or_after(latest + offset) if latest else GRID_START


def _run_time(tables: Tables, as_of: datetime | None) -> datetime:
    return as_of or default_run_time(tables("crm_orders", ["modified_on"]))


def orders_in_window(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    as_of = _run_time(t, as_of)
    return ex.orders_in_window(t("crm_orders", ["id", "number", "modified_on"]), as_of).select(
        F.col("id").alias("order_id"), "number", "modified_on"
    )


def due_orders(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ex.due_orders(t("crm_orders"), t("ref_codes"), _run_time(t, as_of))


def _due(t: Tables, as_of: datetime | None) -> DataFrame:
    """Due order rows, materialised once: several feeds and lookups read them, and the set is small."""
    return materialize(ex.due_order_rows(t("crm_orders"), t("ref_codes"), _run_time(t, as_of)), "due_orders", "due")


def order_status_feed(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ex.order_status_feed(_due(t, as_of))


def order_products_feed(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ex.order_products_feed(_due(t, as_of), t("order_lines"))


def order_headers_feed(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ex.order_headers_feed(_due(t, as_of), t("crm_orders"), t("contacts"), t("ref_codes"))


def order_discounts_feed(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ex.order_discounts_feed(_due(t, as_of), t("promo_discounts"), t("products"))


def feeds_for(t: Tables, due: DataFrame) -> dict[str, DataFrame]:
    return {
        "Status": ex.order_status_feed(due),
        "Products": ex.order_products_feed(due, t("order_lines")),
        "Headers": ex.order_headers_feed(due, t("crm_orders"), t("contacts"), t("ref_codes")),
        "Discounts": ex.order_discounts_feed(due, t("promo_discounts"), t("products")),
    }


def render_feed_lines(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    f = feeds_for(t, _due(t, as_of))
    return ex.render_feed_lines(f["Status"], f["Products"], f["Headers"], f["Discounts"])


def stamp_first_export(spark: SparkSession, tables_dir: str, as_of: datetime | None = None,
                       out_path: str | None = None) -> DataFrame:
    """Write the next ``crm_orders`` snapshot with first-export stamps and return ``(id, unload_date)``."""
    t = Tables(spark, tables_dir)
    as_of = _run_time(t, as_of)
    due_ids = materialize(ex.due_orders(t("crm_orders"), t("ref_codes"), as_of).select("order_id"),
                          "stamp_first_export", "due_ids")
    nxt = ex.stamp_first_export(t("crm_orders"), due_ids, as_of)
    path = write_snapshot(nxt, out_path or new_run_folder(spark, "stamp_first_export") + "/crm_orders")
    return spark.read.parquet(path).select("id", "unload_date")


def feed_field_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ex.feed_field_violations(t("crm_orders", ["id", *ex.ORDER_TEXT_FIELDS]))


def export_catch_up(spark: SparkSession, tables_dir: str, grid_start: datetime = GRID_START) -> DataFrame:
    """Every (run, order) the five-minute schedule exports from ``grid_start`` to past the last change."""
    t = Tables(spark, tables_dir)
    orders = t("crm_orders", ["id", "number", "status_id", "modified_on", "unload_date"])
    latest = orders.agg(F.max("modified_on")).first()[0]
    if latest is None:
        return ex.catch_up_runs(orders, t("ref_codes"), grid_start, grid_start)
    grid_end = grid_point_at_or_after(latest + ex.OFFSET + ex.LOOKBACK, grid_start)
    return ex.catch_up_runs(orders, t("ref_codes"), grid_start, grid_end)


@dataclass
class ExportRun:
    as_of: datetime
    due: DataFrame
    feed_paths: dict[str, str]
    orders_snapshot: str | None


def feed_file_name(as_of: datetime, feed: str) -> str:
    """``yyyy-MM-dd_HH-mm-ss`` + feed + ``.csv``: the run time without colons, which paths cannot hold."""
    return as_of.strftime("%Y-%m-%d_%H-%M-%S") + f"{feed}.csv"


# Per feed: id column, record columns, and the sort that keeps an order's lines together.
FEED_SPECS = {
    "Status": ("order_id", ex.STATUS_FEED, ["number"]),
    "Products": ("line_id", ex.PRODUCTS_FEED, ["number", "item_number"]),
    "Headers": ("order_id", ex.HEADERS_FEED, ["number"]),
    "Discounts": ("discount_id", ex.DISCOUNTS_FEED, ["number", "item_number"]),
}


def write_feeds(feeds: dict[str, DataFrame], out_folder: str, as_of: datetime, mode: str = "errorifexists") -> dict[str, str]:
    """Write the feeds one after another, as the partner expects them, and return their paths."""
    paths = {}
    for name in FEEDS:
        rows = materialize(feeds[name], "write_feeds", name)  # the range sort below first samples its input
        id_col, cols, sort = FEED_SPECS[name]
        # Range-sort by (number, item, id) first and render after: the ranges
        # split even a huge order over several parts while the part files,
        # read in name order, keep every order's lines together and in order;
        # the text work runs in parallel over the sorted partitions.
        ordered = rows.orderBy(*sort, id_col)
        lines = ordered.select(render_line(rows.schema, cols).alias("line"))
        paths[name] = write_feed(lines, f"{out_folder}/{feed_file_name(as_of, name)}", None, mode=mode)
    return paths


def run_export(spark: SparkSession, tables_dir: str, as_of: datetime, out_folder: str,
               offset: timedelta = ex.OFFSET, lookback: timedelta = ex.LOOKBACK,
               log_path: str | None = None) -> ExportRun:
    """Deliver the four feeds of one run, then stamp; with no due order write nothing.

    The due orders are materialised once so that the four feeds and the stamp
    read the same set without recomputing it, lineage is cut in case an
    executor is lost, and the planner sees their (small) size.  On failure the error is logged and raised; feeds already
    written stay, the stamp is not written.
    """
    t = Tables(spark, tables_dir)
    log_path = log_path or work_root(spark) + "/run_log"
    try:
        due = ex.due_order_rows(t("crm_orders"), t("ref_codes"), as_of, offset, lookback)
        due = materialize(due, "export_orders", "due")
        if due.isEmpty():
            return ExportRun(as_of, due, {}, None)
        paths = write_feeds(feeds_for(t, due), out_folder, as_of)
        stamped = ex.stamp_first_export(t("crm_orders"), due.select(F.col("id").alias("order_id")), as_of)
        snapshot = write_snapshot(stamped, f"{out_folder}/crm_orders")
        return ExportRun(as_of, due, paths, snapshot)
    except Exception as err:
        append_run_log(spark, log_path, "export_orders", f"{type(err).__name__}: {err}")
        raise


def export_result(run: ExportRun) -> DataFrame:
    """One row per due order: its selection, status code and ``unload_date`` after the run."""
    after = F.when(ex.is_unset_stamp(F.col("unload_date")), ex.ntz(run.as_of)).otherwise(F.col("unload_date"))
    return run.due.select(F.col("id").alias("order_id"), "number", "selection", "status_code",
                          after.alias("unload_date"))


def export_orders(spark: SparkSession, tables_dir: str, as_of: datetime | None = None,
                  out_folder: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    as_of = _run_time(t, as_of)
    run = run_export(spark, tables_dir, as_of, out_folder or new_run_folder(spark, "export_orders"))
    return export_result(run)


def export_feed_files(spark: SparkSession, tables_dir: str, as_of: datetime | None = None, out_folder: str | None = None) -> DataFrame:
    """Deliver the four feeds of one run as whole files, and return their names and bytes.

    New orders stand before follow-ups, then by order and record id.  Each feed
    is written as sorted parts, which are then copied into one file.  The stored
    name has '-' for ':', which not every store can hold.
    """
    t = Tables(spark, tables_dir)
    as_of = _run_time(t, as_of)
    folder = out_folder or new_run_folder(spark, "export_feed_files")
    schema = "feed string, file_name string, content binary"
    try:
        due = _due(t, as_of)
        if due.isEmpty():
            return spark.createDataFrame([], schema)
        f = feeds_for(t, due)
        lines = ex.render_feed_lines(f["Status"], f["Products"], f["Headers"], f["Discounts"])
        heads = due.select(F.col("id").alias("order_id"), (F.col("selection") != "new").alias("later"))
        own = [heads.select(F.lit(feed).alias("feed"), F.col("order_id").alias("source_id"), "order_id", "later") for feed in ("status", "headers")]
        own += [t(table, ["id", "order_id"]).join(heads, "order_id").select(F.lit(feed).alias("feed"), F.col("id").alias("source_id"), "order_id", "later")
                for feed, table in (("products", "order_lines"), ("discounts", "promo_discounts"))]
        placed = materialize(lines.join(reduce(DataFrame.unionByName, own), ["feed", "source_id"]), "export_feed_files", "lines")
        files = []
        for name in FEEDS:
            parts = write_feed(placed.filter(F.col("feed") == name.lower()), f"{new_run_folder(spark, 'export_feed_files')}/{name}",
                               ["later", "order_id", "source_id"])
            file_name = f"{as_of:%Y-%m-%d_%H:%M:%S}{name}.csv"
            path = f"{folder}/{file_name.replace(':', '-')}"
            join_parts(spark, parts, path)
            # Spark reads no row from an empty file; an aggregate always gives one.
            files.append(spark.read.format("binaryFile").load(path).agg(F.coalesce(F.max("content"), F.lit(b"")).alias("content"))
                         .select(F.lit(name.lower()).alias("feed"), F.lit(file_name).alias("file_name"), "content"))
    except Exception as err:
        append_run_log(spark, work_root(spark) + "/run_log", "export_feed_files", f"{type(err).__name__}: {err}")
        raise
    return reduce(DataFrame.unionByName, files)


# DuckDB SQL over the tables as views: the same results stated declaratively.
RUN_TIME_SQL = """
run AS (
  SELECT TIMESTAMP '2024-01-01 00:00:00'
         + to_microseconds(CAST(ceil(date_diff('microsecond', TIMESTAMP '2024-01-01 00:00:00',
                                               max(modified_on) + INTERVAL 3 HOUR) / 300000000.0) AS BIGINT)
                           * 300000000) AS as_of
  FROM crm_orders
)"""

DUE_ORDER_ROWS_SQL = "WITH" + RUN_TIME_SQL + """,
codes AS (SELECT id AS code_id, TRY_CAST(code AS INTEGER) AS status_code, code AS status
          FROM ref_codes WHERE kind = 'order_status'),
due AS (
  SELECT o.*, c.status_code, c.status,
         CASE WHEN c.status_code = 16 AND o.unload_date IS NULL THEN 'new'
              WHEN c.status_code IN (6, 13) AND o.unload_date IS NOT NULL THEN 'followup' END AS selection
  FROM crm_orders o JOIN codes c ON o.status_id = c.code_id, run
  WHERE o.modified_on BETWEEN run.as_of - INTERVAL 3 HOUR - INTERVAL 5 MINUTE AND run.as_of - INTERVAL 3 HOUR
    AND ((c.status_code = 16 AND o.unload_date IS NULL) OR (c.status_code IN (6, 13) AND o.unload_date IS NOT NULL))
)
"""

ORDERS_IN_WINDOW_SQL = "WITH" + RUN_TIME_SQL + """
SELECT o.id AS order_id, o.number, o.modified_on FROM crm_orders o, run
WHERE o.modified_on BETWEEN run.as_of - INTERVAL 3 HOUR - INTERVAL 5 MINUTE AND run.as_of - INTERVAL 3 HOUR
"""

DUE_ORDERS_SQL = DUE_ORDER_ROWS_SQL + """
SELECT id AS order_id, number, status_code, selection, modified_on FROM due
"""

_ORDER_STATUS_FEED_BODY = """
SELECT id AS order_id, number, status, modified_on FROM due
"""
ORDER_STATUS_FEED_SQL = DUE_ORDER_ROWS_SQL + _ORDER_STATUS_FEED_BODY

_ORDER_PRODUCTS_FEED_BODY = """
SELECT l.id AS line_id, l.item_number, d.number, l.name, l.sku, l.quantity, l.in_stock, d.weight AS weight_product,
       l.original_price, l.price, l.discounted_price, l.discount_amount, l.amount, l.amount_price_discount
FROM order_lines l JOIN due d ON l.order_id = d.id
"""
ORDER_PRODUCTS_FEED_SQL = DUE_ORDER_ROWS_SQL + _ORDER_PRODUCTS_FEED_BODY

_ORDER_HEADERS_FEED_BODY = """
SELECT d.id AS order_id, d.number,
  (SELECT min(name) FROM ref_codes r WHERE r.kind = 'order_type' AND r.id = d.type_id) AS order_type,
  d.usr_id, d.status,
  (SELECT min(name) FROM contacts c WHERE c.id = d.owner_id) AS owner,
  (SELECT min(code) FROM ref_codes r WHERE r.kind = 'payment_status' AND r.id = d.payment_status_id) AS payment_status,
  d.payment_amount, d.weight AS weight_order, d.payment_method, d.delivery_date, d.receiver_name AS contact,
  (SELECT min(email) FROM contacts c WHERE c.id = d.contact_id) AS email,
  d.contact_number,
  (SELECT min(number_active_card) FROM contacts c WHERE c.id = d.contact_id) AS number_active_card,
  d.comment,
  (SELECT min(number) FROM crm_orders p WHERE p.id = d.parent_id) AS parent,
  (SELECT min(code) FROM ref_codes r WHERE r.kind = 'delivery_service' AND r.id = d.delivery_service_id) AS delivery_service,
  d.delivery_department,
  (SELECT min(code) FROM ref_codes r WHERE r.kind = 'delivery_type' AND r.id = d.delivery_type_id) AS delivery_type,
  d.city, d.address, d.house, d.corps, d.apartment, d.cost_delivery, d.city_code, d.street_code
FROM due d
"""
ORDER_HEADERS_FEED_SQL = DUE_ORDER_ROWS_SQL + _ORDER_HEADERS_FEED_BODY

_ORDER_DISCOUNTS_FEED_BODY = """
SELECT p.id AS discount_id, d.number, p.item_number,
  (SELECT min(name) FROM products x WHERE x.id = p.product_id) AS product_name,
  p.sku, p.quantity, p.rule_id, p.rule_name, p.price, p.amount_price, p.discount_percent, p.discount,
  p.discount_amount, p.price_discounted, p.amount_price_discounted, p.set_id
FROM promo_discounts p JOIN due d ON p.order_id = d.id
"""
ORDER_DISCOUNTS_FEED_SQL = DUE_ORDER_ROWS_SQL + _ORDER_DISCOUNTS_FEED_BODY

STAMP_FIRST_EXPORT_SQL = DUE_ORDER_ROWS_SQL + """
SELECT o.id,
  CASE WHEN o.id IN (SELECT id FROM due)
        AND (o.unload_date IS NULL OR o.unload_date = TIMESTAMP '0001-01-01 00:00:00')
       THEN (SELECT as_of FROM run) ELSE o.unload_date END AS unload_date
FROM crm_orders o
"""

EXPORT_ORDERS_SQL = DUE_ORDER_ROWS_SQL + """
SELECT id AS order_id, number, selection, status_code,
  CASE WHEN unload_date IS NULL OR unload_date = TIMESTAMP '0001-01-01 00:00:00'
       THEN (SELECT as_of FROM run) ELSE unload_date END AS unload_date
FROM due
"""

FEED_FIELD_VIOLATIONS_SQL = """
SELECT order_id, field, value FROM (
  UNPIVOT (SELECT id AS order_id, number, usr_id, payment_method, receiver_name, contact_number, comment,
                  delivery_department, city, address, house, corps, apartment, city_code, street_code
           FROM crm_orders)
  ON COLUMNS(* EXCLUDE (order_id)) INTO NAME field VALUE value)
WHERE value LIKE '%;%' OR value LIKE '%' || chr(13) || '%' OR value LIKE '%' || chr(10) || '%'
"""

EXPORT_CATCH_UP_SQL = """
WITH codes AS (SELECT id AS code_id, TRY_CAST(code AS INTEGER) AS status_code
               FROM ref_codes WHERE kind = 'order_status'),
bounds AS (
  SELECT TIMESTAMP '2024-01-01 00:00:00' AS start,
         TIMESTAMP '2024-01-01 00:00:00'
         + to_microseconds(CAST(ceil(date_diff('microsecond', TIMESTAMP '2024-01-01 00:00:00',
                 max(modified_on) + INTERVAL 3 HOUR + INTERVAL 5 MINUTE) / 300000000.0) AS BIGINT) * 300000000) AS stop
  FROM crm_orders
),
grid AS (SELECT unnest(generate_series(start, stop, INTERVAL 5 MINUTE)) AS run_at FROM bounds),
hits AS (
  SELECT g.run_at, o.id AS order_id, o.number, c.status_code, o.unload_date,
         row_number() OVER (PARTITION BY o.id ORDER BY g.run_at) AS nth
  FROM crm_orders o JOIN codes c ON o.status_id = c.code_id
  JOIN grid g ON o.modified_on BETWEEN g.run_at - INTERVAL 3 HOUR - INTERVAL 5 MINUTE AND g.run_at - INTERVAL 3 HOUR
)
SELECT run_at, order_id, number,
  CASE WHEN status_code = 16 AND unload_date IS NULL AND nth = 1 THEN 'new'
       WHEN status_code IN (6, 13) AND unload_date IS NOT NULL THEN 'followup' END AS selection
FROM hits
WHERE (status_code = 16 AND unload_date IS NULL AND nth = 1) OR (status_code IN (6, 13) AND unload_date IS NOT NULL)
"""


def _render_sql(column: str, kind: str) -> str:
    """DuckDB text of one feed value; ``kind`` is s(tring), i(nteger), d(ouble) or t(imestamp)."""
    if kind == "s":
        return f"coalesce({column}, '')"
    if kind == "i":
        return f"coalesce(CAST({column} AS VARCHAR), '0')"
    if kind == "t":
        return f"coalesce(strftime({column}, '%d.%m.%Y %-H:%M:%S'), '01.01.0001 0:00:00')"
    fixed = f"CAST(round(CAST(CAST({column} AS VARCHAR) AS DECIMAL(38, 10)), 4) AS DECIMAL(38, 4))::VARCHAR"
    trimmed = f"rtrim(rtrim({fixed}, '0'), '.')"
    return f"coalesce(replace(CASE WHEN {trimmed} = '-0' THEN '0' ELSE {trimmed} END, '.', ','), '0')"


_FEED_KINDS = {
    "status": ("order_id", "sst"),
    "products": ("line_id", "isssddddddddd"),
    "headers": ("order_id", "ssssssddstssssssssssssssdss"),
    "discounts": ("discount_id", "sissdssdddddddd"),
}
_FEED_COLUMNS = {"status": ex.STATUS_FEED, "products": ex.PRODUCTS_FEED,
                 "headers": ex.HEADERS_FEED, "discounts": ex.DISCOUNTS_FEED}


def _render_feed_select(feed: str, source: str) -> str:
    id_col, kinds = _FEED_KINDS[feed]
    parts = " || ';' || ".join(_render_sql(c, k) for c, k in zip(_FEED_COLUMNS[feed], kinds))
    return f"SELECT '{feed}' AS feed, {id_col} AS source_id, {parts} AS line FROM {source}"


RENDER_FEED_LINES_SQL = (
    DUE_ORDER_ROWS_SQL
    + ", status_rows AS (" + _ORDER_STATUS_FEED_BODY + ")"
    + ", products_rows AS (" + _ORDER_PRODUCTS_FEED_BODY + ")"
    + ", headers_rows AS (" + _ORDER_HEADERS_FEED_BODY + ")"
    + ", discounts_rows AS (" + _ORDER_DISCOUNTS_FEED_BODY + ")\n"
    + "\nUNION ALL\n".join(_render_feed_select(f, f"{f}_rows") for f in ("status", "products", "headers", "discounts"))
)
