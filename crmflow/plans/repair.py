"""Master-data repair jobs: each writes the next snapshot of the tables it changes.

Dry runs (``count_surplus_contacts``, ``count_alias_references`` and the two
duplicate reports) change nothing.  Jobs that change data write whole new
snapshots under a fresh run folder and log their outcome to the run log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.functions.text import norm_key
from crmflow.operators import repair as rp
from crmflow.operators.lookups import codes_of_kind
from crmflow.plans.sinks import append_run_log, write_snapshot
from crmflow.session import Tables, new_run_folder, work_root

PAY_SYSTEM_TOKEN = "CB"
DEFAULT_PACKAGE = "Orders"
MAINTAINER_SETTING = "Maintainer"
PAY_SYSTEM_REFERRERS = ("contacts", "payments", "linked_records")
ALIAS_REFERRER_ENTITIES = ("lead", "opportunity", "lead_import")


class RepairError(RuntimeError):
    """A repair job refused to change anything."""


def _log(spark: SparkSession, job: str, message: str) -> None:
    append_run_log(spark, work_root(spark) + "/run_log", job, message)


def _product_parts(t: Tables):
    products = t("products", ["id", "code", "name"])
    refs = rp.referenced_ids(t("order_lines", ["product_id"]), "product_id")
    return products, refs


def _contact_parts(t: Tables):
    contacts = t("contacts", ["id", "member_id", "name"])
    refs = rp.referenced_ids(rp.contact_referrers(t("linked_records", ["entity", "contact_id"])), "contact_id")
    return contacts, refs


def _remove_duplicates(spark: SparkSession, t: Tables, job: str, table: str, removed: DataFrame) -> DataFrame:
    """Write the table without ``removed`` (all or nothing) and log the count; return the removed rows."""
    folder = new_run_folder(spark, job)
    try:
        removed_path = write_snapshot(removed, f"{folder}/removed")
        gone = spark.read.parquet(removed_path)
        write_snapshot(rp.drop_rows(t(table), gone), f"{folder}/{table}")
    except Exception as err:
        _log(spark, job, f"{type(err).__name__}: {err}")
        raise
    _log(spark, job, f"removed {gone.count()}")
    return gone


def dedupe_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove unreferenced duplicate products, keeping the smallest id per code."""
    t = Tables(spark, tables_dir)
    products, refs = _product_parts(t)
    removed = rp.surplus_rows(products, norm_key("code"), refs).select("id", "code", "name")
    return _remove_duplicates(spark, t, "dedupe_products", "products", removed)


def duplicate_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    products, refs = _product_parts(t)
    return rp.duplicate_report(products, "code", refs).select(
        "code", F.col("n_rows").alias("n_products"), "n_referenced", "n_removable"
    )


def count_surplus_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: count surplus duplicate contacts and log the count; nothing is deleted."""
    t = Tables(spark, tables_dir)
    contacts, refs = _contact_parts(t)
    result = rp.count_surplus(contacts, norm_key("member_id"), refs)
    n = result.first()["n_surplus"]
    _log(spark, "count_surplus_contacts", str(n))
    return spark.createDataFrame([(n,)], "n_surplus bigint")


def dedupe_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove surplus duplicate contacts, keeping the smallest id per member id."""
    t = Tables(spark, tables_dir)
    contacts, refs = _contact_parts(t)
    removed = rp.surplus_rows(contacts, norm_key("member_id"), refs).select("id", "member_id", "name")
    return _remove_duplicates(spark, t, "dedupe_contacts", "contacts", removed)


def duplicate_contact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    contacts, refs = _contact_parts(t)
    return rp.duplicate_report(contacts, "member_id", refs).select(
        "member_id", F.col("n_rows").alias("n_contacts"), "n_referenced", F.col("n_removable").alias("n_surplus")
    )


def backfill_contact_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the next contacts snapshot with the latest payment details; return the new values."""
    t = Tables(spark, tables_dir)
    nxt = rp.backfill_latest_payment(t("contacts"), t("payments", ["id", "contact_id", "pay_system_id",
                                                                   "payment_account", "created_on"]))
    path = write_snapshot(nxt, new_run_folder(spark, "backfill_contact_payments") + "/contacts")
    return spark.read.parquet(path).select("id", "pay_system_id", "pay_system_account")


def _pay_systems(t: Tables):
    codes = codes_of_kind(t("ref_codes"), "pay_system", "name").select("id", "name")
    return codes, rp.matching_codes(codes, PAY_SYSTEM_TOKEN)


def _alias_referrers(t: Tables) -> dict[str, DataFrame]:
    return {
        "contacts": t("contacts"),
        "payments": t("payments"),
        "linked_records": t("linked_records"),
    }


def count_alias_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: rows of each referring table that point at any CB-like pay system."""
    t = Tables(spark, tables_dir)
    _, matching = _pay_systems(t)
    refs = _alias_referrers(t)
    refs["linked_records"] = refs["linked_records"].filter(F.col("entity").isin(*ALIAS_REFERRER_ENTITIES))
    out = None
    for name in PAY_SYSTEM_REFERRERS:
        part = rp.count_matching_references(refs[name], "pay_system_id", matching).select(
            F.lit(f"{name}.pay_system_id").alias("source"), F.col("n").alias("n_refs"))
        out = part if out is None else out.unionByName(part)
    return out


def consolidate_pay_systems(spark: SparkSession, tables_dir: str, token: str = PAY_SYSTEM_TOKEN) -> DataFrame:
    """Repoint every alias of the canonical pay system to it, then drop the aliases.

    The canonical row is the one pay system named ``token`` (ignoring case
    and trailing spaces); none or several fail before anything is written.
    The three referring tables are written before the pruned ``ref_codes``.
    """
    t = Tables(spark, tables_dir)
    codes = codes_of_kind(t("ref_codes"), "pay_system", "name").select("id", "name")
    matching = rp.matching_codes(codes, token)
    canonical = [r["id"] for r in codes.filter(norm_key("name") == F.lit(token.lower())).select("id").limit(2).collect()]
    if len(canonical) != 1:
        message = f"expected one canonical pay system named {token!r}, found {len(canonical)}"
        _log(spark, "consolidate_pay_systems", message)
        raise RepairError(message)
    canonical_id = canonical[0]
    aliases = matching.filter(F.col("id") != F.lit(canonical_id)).select(F.col("id").alias("alias_id"))
    folder = new_run_folder(spark, "consolidate_pay_systems")
    counts = []
    try:
        for name, df in _alias_referrers(t).items():
            n = rp.count_matching_references(df, "pay_system_id", aliases.select(F.col("alias_id").alias("id"))).first()["n"]
            write_snapshot(rp.remap_references(df, "pay_system_id", aliases, canonical_id), f"{folder}/{name}")
            counts.append((f"{name}.pay_system_id", n))
        ref_codes = t("ref_codes")
        pruned = ref_codes.join(aliases, ref_codes["id"] == aliases["alias_id"], "left_anti")
        write_snapshot(pruned, f"{folder}/ref_codes")
    except Exception as err:
        _log(spark, "consolidate_pay_systems", f"{type(err).__name__}: {err}")
        raise
    _log(spark, "consolidate_pay_systems", "ok")
    return spark.createDataFrame(counts, "source string, n_remapped bigint")


def lock_package(spark: SparkSession, tables_dir: str, package_name: str = DEFAULT_PACKAGE) -> DataFrame:
    """Flag a package and its schema rows as changed and locked, and set its maintainer.

    The package name compares ignoring case and trailing spaces: none changes
    nothing, several fail.  The maintainer is the text of the ``Maintainer``
    setting (null when absent, several fail).  Both tables are written as
    next snapshots.
    """
    t = Tables(spark, tables_dir)
    packages = t("sys_packages")
    items = t("package_items")
    hits = packages.filter(norm_key("name") == norm_key(F.lit(package_name))).select("id").limit(2).collect()
    empty = spark.createDataFrame([], "source string, id bigint, is_changed int, is_locked int, install_type int, maintainer string")
    if not hits:
        return empty
    if len(hits) > 1:
        raise RepairError(f"several packages are named {package_name!r}")
    pid = hits[0]["id"]
    setting = (t("ref_codes").filter((F.col("kind") == "setting") & (F.col("code") == MAINTAINER_SETTING))
               .select("name").limit(2).collect())
    if len(setting) > 1:
        raise RepairError(f"several {MAINTAINER_SETTING} settings")
    maintainer = setting[0]["name"] if setting else None
    is_pkg = F.col("id") == F.lit(pid)
    package_values = {"is_changed": 1, "is_locked": 1, "install_type": 0, "maintainer": maintainer}
    next_packages = packages.select(*[
        F.when(is_pkg, F.lit(package_values[c])).otherwise(F.col(c)).cast(packages.schema[c].dataType).alias(c)
        if c in package_values else F.col(c)
        for c in packages.columns
    ])
    is_item = F.col("package_id") == F.lit(pid)
    next_items = items.select(*[
        F.when(is_item, F.lit(1)).otherwise(F.col(c)).cast(items.schema[c].dataType).alias(c)
        if c in ("is_changed", "is_locked") else F.col(c)
        for c in items.columns
    ])
    folder = new_run_folder(spark, "lock_package")
    write_snapshot(next_packages, f"{folder}/sys_packages")
    write_snapshot(next_items, f"{folder}/package_items")
    pk = spark.read.parquet(f"{folder}/sys_packages").filter(is_pkg).select(
        F.lit("sys_packages").alias("source"), "id", "is_changed", "is_locked", "install_type", "maintainer")
    it = spark.read.parquet(f"{folder}/package_items").filter(is_item).select(
        F.lit("package_items").alias("source"), "id", "is_changed", "is_locked",
        F.lit(None).cast("int").alias("install_type"), F.lit(None).cast("string").alias("maintainer"))
    return pk.unionByName(it)


# DuckDB SQL over the tables as views: the same results stated declaratively.
_PRODUCT_RANKS = """
WITH refd AS (SELECT DISTINCT product_id FROM order_lines WHERE product_id IS NOT NULL),
unref AS (SELECT * FROM products WHERE id NOT IN (SELECT product_id FROM refd)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(code)) ORDER BY id) AS d FROM unref)
"""
DEDUPE_PRODUCTS_SQL = _PRODUCT_RANKS + "SELECT id, code, name FROM ranked WHERE d > 1"

DUPLICATE_PRODUCT_REPORT_SQL = """
WITH refd AS (SELECT DISTINCT product_id FROM order_lines WHERE product_id IS NOT NULL)
SELECT min(code) AS code, count(*) AS n_products,
       count(*) FILTER (WHERE id IN (SELECT product_id FROM refd)) AS n_referenced,
       greatest(count(*) - count(*) FILTER (WHERE id IN (SELECT product_id FROM refd)) - 1, 0) AS n_removable
FROM products GROUP BY lower(rtrim(code)) HAVING count(*) >= 2
"""

_CONTACT_RANKS = """
WITH refd AS (SELECT DISTINCT contact_id FROM linked_records
              WHERE entity IN ('case', 'admin_unit') AND contact_id IS NOT NULL),
unref AS (SELECT * FROM contacts WHERE id NOT IN (SELECT contact_id FROM refd)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(member_id)) ORDER BY id) AS d FROM unref)
"""
COUNT_SURPLUS_CONTACTS_SQL = _CONTACT_RANKS + "SELECT count(*) AS n_surplus FROM ranked WHERE d > 1"
DEDUPE_CONTACTS_SQL = _CONTACT_RANKS + "SELECT id, member_id, name FROM ranked WHERE d > 1"

DUPLICATE_CONTACT_REPORT_SQL = """
WITH refd AS (SELECT DISTINCT contact_id FROM linked_records
              WHERE entity IN ('case', 'admin_unit') AND contact_id IS NOT NULL)
SELECT min(member_id) AS member_id, count(*) AS n_contacts,
       count(*) FILTER (WHERE id IN (SELECT contact_id FROM refd)) AS n_referenced,
       greatest(count(*) - count(*) FILTER (WHERE id IN (SELECT contact_id FROM refd)) - 1, 0) AS n_surplus
FROM contacts GROUP BY lower(rtrim(member_id)) HAVING count(*) >= 2
"""

BACKFILL_CONTACT_PAYMENTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY created_on DESC NULLS LAST, id DESC) AS rn
  FROM payments
)
SELECT c.id, r.pay_system_id, coalesce(substring(r.payment_account, 1, 250), '') AS pay_system_account
FROM contacts c LEFT JOIN ranked r ON r.contact_id = c.id AND r.rn = 1
"""

_CB_CODES = """
WITH pay AS (SELECT id, name FROM ref_codes WHERE kind = 'pay_system'),
matching AS (SELECT id FROM pay WHERE name ILIKE '%CB%'),
canonical AS (SELECT id FROM pay WHERE lower(rtrim(name)) = 'cb'),
aliases AS (SELECT id FROM matching WHERE id NOT IN (SELECT id FROM canonical))
"""
COUNT_ALIAS_REFERENCES_SQL = _CB_CODES + """
SELECT 'contacts.pay_system_id' AS source, count(*) AS n_refs FROM contacts WHERE pay_system_id IN (SELECT id FROM matching)
UNION ALL SELECT 'payments.pay_system_id', count(*) FROM payments WHERE pay_system_id IN (SELECT id FROM matching)
UNION ALL SELECT 'linked_records.pay_system_id', count(*) FROM linked_records
  WHERE entity IN ('lead', 'opportunity', 'lead_import') AND pay_system_id IN (SELECT id FROM matching)
"""
CONSOLIDATE_PAY_SYSTEMS_SQL = _CB_CODES + """
SELECT 'contacts.pay_system_id' AS source, count(*) AS n_remapped FROM contacts WHERE pay_system_id IN (SELECT id FROM aliases)
UNION ALL SELECT 'payments.pay_system_id', count(*) FROM payments WHERE pay_system_id IN (SELECT id FROM aliases)
UNION ALL SELECT 'linked_records.pay_system_id', count(*) FROM linked_records WHERE pay_system_id IN (SELECT id FROM aliases)
"""

LOCK_PACKAGE_SQL = """
WITH pkg AS (SELECT * FROM sys_packages WHERE lower(rtrim(name)) = lower(rtrim('Orders'))),
m AS (SELECT name FROM ref_codes WHERE kind = 'setting' AND code = 'Maintainer')
SELECT 'sys_packages' AS source, id, 1 AS is_changed, 1 AS is_locked, 0 AS install_type,
       (SELECT name FROM m) AS maintainer FROM pkg
UNION ALL
SELECT 'package_items', i.id, 1, 1, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
FROM package_items i WHERE i.package_id IN (SELECT id FROM pkg)
"""
