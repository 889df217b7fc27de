"""Order-line import jobs over a folder of CRM tables.

``import_line_updates`` is the scheduled job: it takes the newest
``Products`` file (named by the greatest time written in any file name),
classifies its rows, writes the next ``order_lines`` and ``crm_orders``
snapshots and the rejected rows, and logs the run.  The landed file stays in
place.  ``apply_all_line_files`` applies the whole backlog at once, newest
values winning per line.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.functions.names import line_file_name_time
from crmflow.operators import checks
from crmflow.operators import lines as ln
from crmflow.plans.sinks import append_run_log, write_snapshot
from crmflow.sources import landed as ld
from crmflow.session import Tables, materialize, new_run_folder, work_root

UPDATED_SCHEMA = ("line_id bigint, order_id bigint, item_number int, name string, sku string, "
                  "quantity double, in_stock double")


class NoLineFileError(RuntimeError):
    """No order-line file carries the newest time written in the file names."""


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ld.file_manifest(t("landed_files", ["file_id", "folder", "file_name", "landed_at", "n_bytes"]))


def latest_line_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ld.latest_line_file(t("landed_files", ["folder", "file_name"]))


def latest_catalog_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ld.latest_catalog_archive(t("landed_files", ["folder", "file_name"]))


def read_line_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ld.read_line_file(ld.line_files(t("landed_files")))


def landed_file_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.landed_file_checks(t("landed_files"))


def split_lines_once(files: DataFrame, job: str) -> DataFrame:
    """Split the files into lines once and keep the result as Parquet.

    Classification reads the lines several times (to narrow the orders and
    order lines by the keys the files use, then to join back); materialising
    them means each file is decoded and split only once.
    """
    return materialize(ld.read_line_file(files), job, "lines")


def classify_line_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    lines = split_lines_once(ld.line_files(t("landed_files")), "classify_line_updates")
    return ln.classify_line_updates(lines, t("crm_orders", ["id", "number"]), t("order_lines", ["order_id", "item_number"]))


def line_file_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every order-line file per class, to tell partners what was applied and what was rejected.

    One row per (file, class) present: ``file_id, file_name, class, n_rows``.
    """
    t = Tables(spark, tables_dir)
    files = ld.line_files(t("landed_files"))
    lines = split_lines_once(files, "line_file_class_counts")
    classified = ln.classify_line_updates(lines, t("crm_orders", ["id", "number"]),
                                          t("order_lines", ["order_id", "item_number"]))
    counts = classified.groupBy("file_id", "class").agg(F.count("*").alias("n_rows"))
    return counts.join(files.select("file_id", "file_name"), "file_id").select("file_id", "file_name", "class", "n_rows")


def resolve_order_by_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    lines = split_lines_once(ld.line_files(t("landed_files")), "resolve_order_by_number")
    texts = (lines.filter(~((F.col("n_fields") == 1) & (F.get("fields", 0) == F.lit(""))))
             .select(F.get("fields", 0).alias("number_text")).distinct())
    resolved = ln.resolve_order_numbers(texts, t("crm_orders", ["id", "number"]))
    return resolved.select("number_text", F.when(F.col("number_text") != "", F.col("order_id")).alias("order_id"))


def newest_line_file(landed: DataFrame) -> DataFrame:
    """The ``Products`` file the importer takes, with its name time (zero or one row)."""
    chosen = ld.pick_named_file(landed, ld.PRODUCTS, ld.latest_line_file(landed))
    return chosen.withColumn("name_time", line_file_name_time(F.col("file_name")))


@dataclass
class LineImport:
    file_id: int
    file_name: str
    run_ts: datetime
    classified: DataFrame
    updated: DataFrame
    folder: str


def run_line_import(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None,
                    out_folder: str | None = None) -> LineImport:
    """Apply the newest order-line file; fail (logged, nothing written) when it does not exist.

    ``run_ts`` is the upload stamp; by default the time in the file's name,
    so a rerun on the same file writes the same snapshots.
    """
    t = Tables(spark, tables_dir)
    log_path = work_root(spark) + "/run_log"
    folder = out_folder or new_run_folder(spark, "import_line_updates")
    try:
        head = newest_line_file(t("landed_files")).select("file_id", "file_name", "name_time").collect()
        if not head:
            raise NoLineFileError("no Products file carries the newest time written in the file names")
        file_id, file_name, name_time = head[0]
        run_ts = run_ts or name_time
        landed = t("landed_files")
        chosen = landed.filter((F.col("folder") == ld.PRODUCTS) & (F.col("file_id") == F.lit(file_id)))
        classified = materialize(ln.classify_line_updates(
            split_lines_once(chosen, "import_line_updates"), t("crm_orders", ["id", "number"]),
            t("order_lines", ["order_id", "item_number"])
        ), "import_line_updates", "classified")
        winners = ln.winning_updates(classified.filter(F.col("class") == "matched"), ["line_no"])
        order_lines = t("order_lines")
        write_snapshot(ln.apply_line_updates(order_lines, winners), f"{folder}/order_lines")
        write_snapshot(ln.stamp_upload_date(t("crm_orders"), classified, run_ts), f"{folder}/crm_orders")
        write_snapshot(classified.filter(F.col("class") != "matched"), f"{folder}/rejects")
        updated = ln.updated_lines(order_lines, winners).select(
            "line_id", "order_id", "item_number", *ln.UPDATED_COLUMNS)
        write_snapshot(updated, f"{folder}/updated")
    except Exception as err:
        append_run_log(spark, log_path, "import_line_updates", f"{type(err).__name__}: {err}")
        raise
    append_run_log(spark, log_path, "import_line_updates", f"ok {file_name}")
    return LineImport(file_id, file_name, run_ts, classified, spark.read.parquet(f"{folder}/updated"), folder)


def import_line_updates(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Order lines updated by the newest file; no rows when the job fails for want of a file."""
    try:
        return run_line_import(spark, tables_dir, run_ts).updated
    except NoLineFileError:
        return spark.createDataFrame([], UPDATED_SCHEMA)


def stamp_upload_date(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Next ``crm_orders`` snapshot with upload stamps from the newest file, as ``(id, upload_date)``."""
    t = Tables(spark, tables_dir)
    orders = t("crm_orders")
    head = newest_line_file(t("landed_files")).select("file_id", "name_time").collect()
    if not head:
        nxt = orders
    else:
        file_id, name_time = head[0]
        chosen = t("landed_files").filter((F.col("folder") == ld.PRODUCTS) & (F.col("file_id") == F.lit(file_id)))
        classified = ln.classify_line_updates(split_lines_once(chosen, "stamp_upload_date"),
                                              t("crm_orders", ["id", "number"]), t("order_lines", ["order_id", "item_number"]))
        nxt = ln.stamp_upload_date(orders, classified, run_ts or name_time)
    path = write_snapshot(nxt, new_run_folder(spark, "stamp_upload_date") + "/crm_orders")
    return spark.read.parquet(path).select("id", "upload_date")


def dated_line_files(landed: DataFrame) -> DataFrame:
    """``Products`` files whose name holds a valid time, with that time as ``name_time``."""
    files = ld.line_files(landed).withColumn("name_time", line_file_name_time(F.col("file_name")))
    return files.filter(F.col("name_time").isNotNull())


def apply_line_backlog(files: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Lines hit by any matched row of ``files``; the greatest (name time, file, line) wins per line."""
    lines = split_lines_once(files, "apply_line_backlog")
    classified = ln.classify_line_updates(lines, orders.select("id", "number"), order_lines.select("order_id", "item_number"))
    matched = classified.filter(F.col("class") == "matched").join(
        files.select("file_id", "name_time"), "file_id")
    winners = ln.winning_updates(matched.withColumnRenamed("file_id", "source_file_id")
                                 .withColumnRenamed("line_no", "source_line_no"),
                                 ["name_time", "source_file_id", "source_line_no"])
    return ln.updated_lines(order_lines, winners).select(
        "line_id", *ln.UPDATED_COLUMNS, "source_file_id", "source_line_no")


def apply_all_line_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return apply_line_backlog(dated_line_files(t("landed_files")), t("crm_orders"), t("order_lines"))


def relink_line_products(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Repoint order lines to the product their SKU names, after all line files are applied.

    Partner files overwrite a line's SKU but not its product.  Writes the next
    ``order_lines`` snapshot with the files' values and the new links, and
    returns the lines whose product changes.
    """
    t = Tables(spark, tables_dir)
    folder = out_folder or new_run_folder(spark, "relink_line_products")
    order_lines = t("order_lines")
    hits = materialize(apply_all_line_files(spark, tables_dir), "relink_line_products", "hits")
    news = hits.select("line_id", F.struct(*ln.UPDATED_COLUMNS).alias("__new"))
    updated = order_lines.join(news, F.col("id") == F.col("line_id"), "left").select(*[
        F.when(F.col("__new").isNotNull(), F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) if c in ln.UPDATED_COLUMNS else F.col(c)
        for c in order_lines.columns])
    write_snapshot(ln.relinked_lines(updated, t("products", ["id", "code"])), f"{folder}/relinked")
    relinked = spark.read.parquet(f"{folder}/relinked")
    links = relinked.select("line_id", "new_product_id")
    write_snapshot(updated.join(links, F.col("id") == F.col("line_id"), "left").select(*[
        F.coalesce("new_product_id", c).alias(c) if c == "product_id" else F.col(c) for c in order_lines.columns]), f"{folder}/order_lines")
    return relinked


# DuckDB SQL over the tables as views: the same results stated declaratively.
_NAME_TIME = """
  list_max(list_transform(regexp_extract_all({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}_[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}'),
                          lambda m: TRY_STRPTIME(m, '%Y-%m-%d_%H-%M-%S')))"""
_NAME_DATE = """
  list_max(list_transform(regexp_extract_all({name}, '[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}'),
                          lambda m: CAST(TRY_STRPTIME(m, '%Y_%m_%d') AS DATE)))"""

FILE_MANIFEST_SQL = f"""
SELECT file_id, folder, file_name, landed_at, n_bytes,
  CASE WHEN folder = 'Products' THEN {_NAME_TIME.format(name='file_name')}
       WHEN folder = 'Catalogs' THEN CAST({_NAME_DATE.format(name='file_name')} AS TIMESTAMP) END AS name_time
FROM landed_files
"""

LATEST_LINE_FILE_SQL = f"""
WITH t AS (SELECT max({_NAME_TIME.format(name='file_name')}) AS latest_time FROM landed_files WHERE folder = 'Products')
SELECT latest_time, strftime(latest_time, '%Y-%m-%d_%H-%M-%S') || 'Products.csv' AS file_name,
  EXISTS (SELECT 1 FROM landed_files WHERE folder = 'Products'
          AND file_name = strftime(latest_time, '%Y-%m-%d_%H-%M-%S') || 'Products.csv') AS present
FROM t WHERE latest_time IS NOT NULL
"""

LATEST_CATALOG_ARCHIVE_SQL = f"""
WITH t AS (SELECT max({_NAME_DATE.format(name='file_name')}) AS latest_date FROM landed_files WHERE folder = 'Catalogs')
SELECT latest_date, 'RUSH_Catalogs_' || strftime(latest_date, '%Y_%m_%d') || '.zip' AS archive_name,
  EXISTS (SELECT 1 FROM landed_files WHERE folder = 'Catalogs'
          AND file_name = 'RUSH_Catalogs_' || strftime(latest_date, '%Y_%m_%d') || '.zip') AS present
FROM t WHERE latest_date IS NOT NULL
"""

_LINES_OF = """
files AS (
  SELECT file_id, file_name, landed_at, decode(content) AS t0 FROM landed_files
  WHERE folder = 'Products' AND {file_filter}
),
texts AS (SELECT *, CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t FROM files),
arrs AS (SELECT file_id, string_split_regex(t, '\\r?\\n') AS a0 FROM texts),
arrs2 AS (SELECT file_id, CASE WHEN a0[len(a0)] = '' THEN a0[1:len(a0) - 1] ELSE a0 END AS a FROM arrs),
lines AS (
  SELECT file_id, CAST(unnest(range(1, len(a) + 1)) AS INTEGER) AS line_no, unnest(a) AS line FROM arrs2
),
split AS (SELECT file_id, line_no, string_split(line, ';') AS fields, line FROM lines)
"""

_LINES = "WITH" + _LINES_OF.format(file_filter="TRUE")

READ_LINE_FILE_SQL = _LINES + """
SELECT file_id, line_no, CAST(len(fields) AS INTEGER) AS n_fields, fields FROM split
"""

_CLASSIFY_STEPS = """,
rows AS (SELECT file_id, line_no, len(fields) AS n, fields[1] AS f1, fields[2] AS f2, fields[3] AS f3,
                fields[4] AS f4, fields[5] AS f5, fields[6] AS f6 FROM split WHERE line <> ''),
resolved AS (
  SELECT r.*,
    (SELECT min(o.id) FROM crm_orders o WHERE lower(rtrim(o.number)) = lower(rtrim(r.f1)) AND r.f1 <> '') AS order_id,
    CASE WHEN regexp_full_match(r.f2, '[+-]?[0-9]+') THEN TRY_CAST(r.f2 AS INTEGER) END AS item_number
  FROM rows r
),
flags AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = r.order_id AND l.item_number = r.item_number) AS has_line,
    CASE WHEN regexp_full_match(r.f5, '[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)')
         THEN TRY_CAST(replace(r.f5, ',', '.') AS DOUBLE) END AS q,
    CASE WHEN regexp_full_match(r.f6, '[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)')
         THEN TRY_CAST(replace(r.f6, ',', '.') AS DOUBLE) END AS s
  FROM resolved r
),
classified AS (
  SELECT *, CASE
    WHEN f1 = '' THEN 'malformed'
    WHEN order_id IS NULL THEN 'unknown_order'
    WHEN n = 1 THEN 'malformed'
    WHEN f2 = '' THEN 'blank_item'
    WHEN NOT regexp_full_match(f2, '[+-]?[0-9]+') THEN 'malformed'
    WHEN NOT has_line THEN 'no_line'
    WHEN n < 6 OR q IS NULL OR s IS NULL THEN 'malformed'
    ELSE 'matched' END AS class
  FROM flags
)
"""
_CLASSIFIED = _LINES + _CLASSIFY_STEPS

CLASSIFY_LINE_UPDATES_SQL = _CLASSIFIED + """
SELECT file_id, line_no, class, order_id, item_number,
  CASE WHEN class = 'matched' THEN f3 END AS name, CASE WHEN class = 'matched' THEN f4 END AS sku,
  CASE WHEN class = 'matched' THEN q END AS quantity, CASE WHEN class = 'matched' THEN s END AS in_stock
FROM classified
"""

LINE_FILE_CLASS_COUNTS_SQL = _CLASSIFIED + """
SELECT c.file_id, f.file_name, c.class, count(*) AS n_rows
FROM classified c JOIN files f USING (file_id)
GROUP BY c.file_id, f.file_name, c.class
"""

RESOLVE_ORDER_BY_NUMBER_SQL = _LINES + """
SELECT DISTINCT fields[1] AS number_text,
  (SELECT min(o.id) FROM crm_orders o WHERE lower(rtrim(o.number)) = lower(rtrim(fields[1])) AND fields[1] <> '') AS order_id
FROM split WHERE line <> ''
"""

APPLY_ALL_LINE_FILES_SQL = _CLASSIFIED + f""",
dated AS (SELECT file_id, {_NAME_TIME.format(name='file_name')} AS name_time FROM files),
hits AS (
  SELECT l.id AS line_id, c.f3 AS name, c.f4 AS sku, c.q AS quantity, c.s AS in_stock,
         c.file_id AS source_file_id, c.line_no AS source_line_no,
         row_number() OVER (PARTITION BY l.id ORDER BY d.name_time DESC, c.file_id DESC, c.line_no DESC) AS rn
  FROM classified c JOIN dated d ON d.file_id = c.file_id AND d.name_time IS NOT NULL
  JOIN order_lines l ON l.order_id = c.order_id AND l.item_number = c.item_number
  WHERE c.class = 'matched'
)
SELECT line_id, name, sku, quantity, in_stock, source_file_id, source_line_no FROM hits WHERE rn = 1
"""

_NEWEST_FILE = f"""
WITH lt AS (SELECT max({_NAME_TIME.format(name='file_name')}) AS latest_time FROM landed_files WHERE folder = 'Products'),
chosen AS (
  SELECT f.file_id, lt.latest_time FROM landed_files f, lt
  WHERE f.folder = 'Products' AND f.file_name = strftime(lt.latest_time, '%Y-%m-%d_%H-%M-%S') || 'Products.csv'
  ORDER BY f.landed_at DESC, f.file_id DESC LIMIT 1
)
"""

_NEWEST_CLASSIFIED = (_NEWEST_FILE + "," + _LINES_OF.format(file_filter="file_id IN (SELECT file_id FROM chosen)")
                      + _CLASSIFY_STEPS)

IMPORT_LINE_UPDATES_SQL = _NEWEST_CLASSIFIED + """,
hits AS (
  SELECT l.id AS line_id, l.order_id, l.item_number, c.f3 AS name, c.f4 AS sku, c.q AS quantity, c.s AS in_stock,
         row_number() OVER (PARTITION BY l.id ORDER BY c.line_no DESC) AS rn
  FROM classified c JOIN order_lines l ON l.order_id = c.order_id AND l.item_number = c.item_number
  WHERE c.class = 'matched'
)
SELECT line_id, order_id, item_number, name, sku, quantity, in_stock FROM hits WHERE rn = 1
"""

STAMP_UPLOAD_DATE_SQL = _NEWEST_CLASSIFIED + """
SELECT o.id, CASE WHEN o.id IN (SELECT order_id FROM classified WHERE class IN ('matched', 'no_line'))
                  THEN (SELECT latest_time FROM chosen) ELSE o.upload_date END AS upload_date
FROM crm_orders o
"""
