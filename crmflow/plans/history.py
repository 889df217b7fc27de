"""Order history and integrity reports over a folder of CRM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmflow.operators import changes, integrity
from crmflow.operators.export import status_codes
from crmflow.session import Tables, ensure_checkpoint_dir


def latest_order_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changes.latest_order_state(t("order_changes"))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's statuses with the time each was valid."""
    t = Tables(spark, tables_dir)
    changed = t("order_changes", ["order_id", "status_id", "modified_on", "captured_at"])
    return changes.order_status_history(changed, status_codes(t("ref_codes")))


def order_parent_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    return changes.order_parent_roots(t("crm_orders", ["id", "parent_id", "number"]))


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.dangling_references(spark, Tables(spark, tables_dir))


def repeated_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integrity.repeated_line_items(t("order_lines", ["id", "order_id", "item_number"]))


# DuckDB SQL over the tables as views: the same results stated declaratively.
LATEST_ORDER_STATE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY modified_on DESC, captured_at DESC, status_id DESC NULLS LAST, number DESC) AS rn
  FROM order_changes
),
versions AS (SELECT order_id, count(*) AS n_versions
             FROM (SELECT DISTINCT order_id, modified_on, status_id FROM order_changes) GROUP BY order_id)
SELECT r.order_id, r.number, r.status_id, r.modified_on, r.captured_at, v.n_versions
FROM ranked r JOIN versions v USING (order_id) WHERE rn = 1
"""

ORDER_STATUS_HISTORY_SQL = """
WITH moments AS (
  SELECT DISTINCT ON (order_id, modified_on) order_id, modified_on, status_id FROM order_changes
  ORDER BY order_id, modified_on, captured_at DESC, status_id DESC NULLS LAST
),
marked AS (
  SELECT *, lag(status_id) OVER w AS before, row_number() OVER w AS n FROM moments
  WINDOW w AS (PARTITION BY order_id ORDER BY modified_on)
),
starts AS (SELECT * FROM marked WHERE n = 1 OR before IS DISTINCT FROM status_id)
SELECT s.order_id, s.status_id, c.code AS status, s.modified_on AS valid_from,
       lead(s.modified_on) OVER (PARTITION BY s.order_id ORDER BY s.modified_on) AS valid_to
FROM starts s LEFT JOIN ref_codes c ON c.id = s.status_id AND c.kind = 'order_status'
"""

ORDER_PARENT_ROOTS_SQL = """
WITH RECURSIVE walk(order_id, cur, depth) AS (
  SELECT id, id, 0 FROM crm_orders
  UNION ALL
  SELECT w.order_id, o.parent_id, w.depth + 1
  FROM walk w JOIN crm_orders o ON o.id = w.cur
  JOIN crm_orders p ON p.id = o.parent_id
  WHERE w.depth < (SELECT count(*) FROM crm_orders)
),
ends AS (
  SELECT w.order_id, w.cur, w.depth FROM walk w JOIN crm_orders o ON o.id = w.cur
  WHERE o.parent_id IS NULL OR o.parent_id NOT IN (SELECT id FROM crm_orders)
)
SELECT o.id AS order_id, e.cur AS root_id, r.number AS root_number, CAST(e.depth AS INTEGER) AS depth,
       coalesce(r.parent_id IS NOT NULL, false) AS dangling
FROM crm_orders o LEFT JOIN ends e ON e.order_id = o.id LEFT JOIN crm_orders r ON r.id = e.cur
"""

REPEATED_LINE_ITEMS_SQL = """
SELECT order_id, item_number, count(*) AS n_lines, list_sort(list(id)) AS line_ids
FROM order_lines WHERE item_number IS NOT NULL
GROUP BY order_id, item_number HAVING count(*) > 1
"""

DANGLING_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'crm_orders.status_id' AS source, status_id AS ref, 'ref_codes:order_status' AS target FROM crm_orders
  UNION ALL SELECT 'crm_orders.type_id', type_id, 'ref_codes:order_type' FROM crm_orders
  UNION ALL SELECT 'crm_orders.payment_status_id', payment_status_id, 'ref_codes:payment_status' FROM crm_orders
  UNION ALL SELECT 'crm_orders.delivery_service_id', delivery_service_id, 'ref_codes:delivery_service' FROM crm_orders
  UNION ALL SELECT 'crm_orders.delivery_type_id', delivery_type_id, 'ref_codes:delivery_type' FROM crm_orders
  UNION ALL SELECT 'crm_orders.contact_id', contact_id, 'contacts' FROM crm_orders
  UNION ALL SELECT 'crm_orders.owner_id', owner_id, 'contacts' FROM crm_orders
  UNION ALL SELECT 'crm_orders.parent_id', parent_id, 'crm_orders' FROM crm_orders
  UNION ALL SELECT 'order_changes.order_id', order_id, 'crm_orders' FROM order_changes
  UNION ALL SELECT 'order_changes.status_id', status_id, 'ref_codes:order_status' FROM order_changes
  UNION ALL SELECT 'order_lines.order_id', order_id, 'crm_orders' FROM order_lines
  UNION ALL SELECT 'order_lines.product_id', product_id, 'products' FROM order_lines
  UNION ALL SELECT 'promo_discounts.order_id', order_id, 'crm_orders' FROM promo_discounts
  UNION ALL SELECT 'promo_discounts.product_id', product_id, 'products' FROM promo_discounts
  UNION ALL SELECT 'contacts.pay_system_id', pay_system_id, 'ref_codes:pay_system' FROM contacts
  UNION ALL SELECT 'payments.pay_system_id', pay_system_id, 'ref_codes:pay_system' FROM payments
  UNION ALL SELECT 'payments.contact_id', contact_id, 'contacts' FROM payments
  UNION ALL SELECT 'linked_records.pay_system_id', pay_system_id, 'ref_codes:pay_system' FROM linked_records
  UNION ALL SELECT 'linked_records.contact_id', contact_id, 'contacts' FROM linked_records
  UNION ALL SELECT 'package_items.package_id', package_id, 'sys_packages' FROM package_items
),
keys AS (
  SELECT DISTINCT 'ref_codes:' || kind AS target, id FROM ref_codes
  UNION SELECT 'crm_orders', id FROM crm_orders
  UNION SELECT 'contacts', id FROM contacts
  UNION SELECT 'products', id FROM products
  UNION SELECT 'sys_packages', id FROM sys_packages
),
sources AS (SELECT DISTINCT source FROM refs)
SELECT s.source,
  (SELECT count(r.ref) FROM refs r WHERE r.source = s.source) AS n_refs,
  (SELECT count(*) FROM refs r WHERE r.source = s.source AND r.ref IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.target = r.target AND k.id = r.ref)) AS n_dangling
FROM sources s
"""
