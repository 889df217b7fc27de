"""Jobs on contacts and products that stand for the same person or article."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.operators import identities as idn
from crmflow.plans.sinks import append_run_log, write_snapshot
from crmflow.session import Tables, materialize, new_run_folder, work_root

# Merged table -> its key, and the columns of other tables that refer to it.
MERGED = {
    "contacts": ("member_id", {"crm_orders": ["contact_id", "owner_id"], "payments": ["contact_id"], "linked_records": ["contact_id"]}),
    "products": ("code", {"order_lines": ["product_id"], "promo_discounts": ["product_id"]}),
}


def link_contact_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the contacts that belong to one person."""
    return idn.link_contact_identities(Tables(spark, tables_dir)("contacts", ["id", *idn.IDENTITY_COLUMNS]))


def merge_duplicate_records(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Merge contacts with one member id and products with one code into the row with the smallest id.

    The referring tables' next snapshots are written first, so no reference
    ever names a row that is gone.  Returns ``entity, removed_id, kept_id,
    n_repointed``.
    """
    t = Tables(spark, tables_dir)
    folder = out_folder or new_run_folder(spark, "merge_duplicate_records")
    try:
        results, merged = [], {}
        for entity, (key, referrers) in MERGED.items():
            merged[entity] = materialize(idn.repeated_rows(t(entity, ["id", key]), key), "merge_duplicate_records", entity)
            named = reduce(DataFrame.union, [t(table, [c]).select(F.col(c).alias("removed_id")) for table, cs in referrers.items() for c in cs])
            counts = named.groupBy("removed_id").agg(F.count("*").alias("n"))
            results.append(merged[entity].join(counts, "removed_id", "left").select(
                F.lit(entity).alias("entity"), "removed_id", "kept_id", F.coalesce("n", F.lit(0)).alias("n_repointed")))
            for table, columns in referrers.items():
                write_snapshot(idn.repoint(t(table), columns, merged[entity]), f"{folder}/{table}")
        for entity, pairs in merged.items():
            gone = pairs.select(F.col("removed_id").alias("id"))
            write_snapshot(t(entity).join(gone, "id", "left_anti").select(t(entity).columns), f"{folder}/{entity}")
        write_snapshot(reduce(DataFrame.union, results), f"{folder}/removed")
        removed = spark.read.parquet(f"{folder}/removed")
        append_run_log(spark, work_root(spark) + "/run_log", "merge_duplicate_records", f"removed {removed.count()}")
    except Exception as err:
        append_run_log(spark, work_root(spark) + "/run_log", "merge_duplicate_records", f"{type(err).__name__}: {err}")
        raise
    return removed


LINK_CONTACT_IDENTITIES_SQL = """
WITH RECURSIVE keys AS (
  SELECT id, kind, lower(rtrim(value, ' ')) AS value FROM (
    SELECT id, 'm' AS kind, member_id AS value FROM contacts UNION ALL SELECT id, 'e', email FROM contacts
    UNION ALL SELECT id, 'c', number_active_card FROM contacts)
  WHERE rtrim(value, ' ') <> ''
),
links AS (
  SELECT DISTINCT k.id AS a, f.b FROM keys k JOIN (SELECT kind, value, min(id) AS b FROM keys GROUP BY ALL) f USING (kind, value)
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (SELECT id AS a, id AS b FROM contacts UNION SELECT r.a, l.b FROM reach r JOIN both_ways l ON r.b = l.a),
person AS (SELECT a AS id, min(b) AS person_id FROM reach GROUP BY a)
SELECT p.id, p.person_id, count(*) OVER w AS n_contacts, s.n_member_ids
FROM person p JOIN (
  SELECT person_id, count(DISTINCT nullif(lower(rtrim(member_id, ' ')), '')) AS n_member_ids
  FROM person JOIN contacts USING (id) GROUP BY person_id) s USING (person_id)
WINDOW w AS (PARTITION BY p.person_id)
"""

MERGE_DUPLICATE_RECORDS_SQL = """
WITH keyed AS (
  SELECT 'contacts' AS entity, id, nullif(lower(rtrim(member_id, ' ')), '') AS k FROM contacts
  UNION ALL SELECT 'products', id, nullif(lower(rtrim(code, ' ')), '') FROM products
),
pairs AS (SELECT entity, id AS removed_id, min(id) OVER (PARTITION BY entity, k) AS kept_id FROM keyed WHERE k IS NOT NULL),
refs AS (
  SELECT 'contacts' AS entity, contact_id AS removed_id FROM crm_orders UNION ALL SELECT 'contacts', owner_id FROM crm_orders
  UNION ALL SELECT 'contacts', contact_id FROM payments UNION ALL SELECT 'contacts', contact_id FROM linked_records
  UNION ALL SELECT 'products', product_id FROM order_lines UNION ALL SELECT 'products', product_id FROM promo_discounts
)
SELECT entity, removed_id, kept_id, coalesce(n, 0) AS n_repointed
FROM pairs LEFT JOIN (SELECT entity, removed_id, count(*) AS n FROM refs GROUP BY ALL) USING (entity, removed_id)
WHERE removed_id > kept_id
"""
