"""Referential checks across the CRM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Every foreign-key column: (table, column, target), where a target is a table
# name or "ref_codes:<kind>" for one kind of code.
REFERENCES = [
    ("crm_orders", "status_id", "ref_codes:order_status"),
    ("crm_orders", "type_id", "ref_codes:order_type"),
    ("crm_orders", "payment_status_id", "ref_codes:payment_status"),
    ("crm_orders", "delivery_service_id", "ref_codes:delivery_service"),
    ("crm_orders", "delivery_type_id", "ref_codes:delivery_type"),
    ("crm_orders", "contact_id", "contacts"),
    ("crm_orders", "owner_id", "contacts"),
    ("crm_orders", "parent_id", "crm_orders"),
    ("order_changes", "order_id", "crm_orders"),
    ("order_changes", "status_id", "ref_codes:order_status"),
    ("order_lines", "order_id", "crm_orders"),
    ("order_lines", "product_id", "products"),
    ("promo_discounts", "order_id", "crm_orders"),
    ("promo_discounts", "product_id", "products"),
    ("contacts", "pay_system_id", "ref_codes:pay_system"),
    ("payments", "pay_system_id", "ref_codes:pay_system"),
    ("payments", "contact_id", "contacts"),
    ("linked_records", "pay_system_id", "ref_codes:pay_system"),
    ("linked_records", "contact_id", "contacts"),
    ("package_items", "package_id", "sys_packages"),
]
KEYED_TABLES = ["crm_orders", "contacts", "products", "sys_packages"]


def dangling_references(spark: SparkSession, read) -> DataFrame:
    """``(source, n_refs, n_dangling)`` for every column in ``REFERENCES``.

    ``read(name, columns)`` returns a table.  All references are gathered into
    one ``(source, target, ref)`` relation, counted per distinct value first
    (so a hot key such as a product on a tenth of all lines collapses before
    the shuffle), and matched against one relation of all keys in a single
    join.
    """
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, target in REFERENCES:
        by_table.setdefault(table, []).append((column, target))
    refs = None
    for table, cols in by_table.items():
        df = read(table, [c for c, _ in cols])
        pairs = F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("source"), F.lit(target).alias("target"), F.col(c).cast("long").alias("ref"))
            for c, target in cols
        ])
        part = df.select(F.inline(pairs)).filter(F.col("ref").isNotNull())
        refs = part if refs is None else refs.unionByName(part)
    counted = refs.groupBy("source", "target", "ref").agg(F.count("*").alias("n"))
    keys = read("ref_codes", ["id", "kind"]).select(
        F.concat(F.lit("ref_codes:"), F.col("kind")).alias("k_target"), F.col("id").alias("k_id")
    )
    for table in KEYED_TABLES:
        id_col = "id"
        keys = keys.unionByName(read(table, [id_col]).select(F.lit(table).alias("k_target"), F.col(id_col).alias("k_id")))
    # Ids are unique within each table, so (target, id) is already distinct.
    keys = keys.withColumn("hit", F.lit(True))
    matched = counted.join(keys, (counted["target"] == keys["k_target"]) & (counted["ref"] == keys["k_id"]), "left")
    agg = matched.groupBy("source").agg(
        F.sum("n").alias("n_refs"), F.sum(F.when(F.col("hit").isNull(), F.col("n")).otherwise(0)).alias("n_dangling")
    )
    sources = spark.createDataFrame([(f"{t}.{c}",) for t, c, _ in REFERENCES], "source string")
    return sources.join(agg, "source", "left").select(
        "source", F.coalesce("n_refs", F.lit(0)).cast("long").alias("n_refs"),
        F.coalesce("n_dangling", F.lit(0)).cast("long").alias("n_dangling"),
    )


def repeated_line_items(order_lines: DataFrame) -> DataFrame:
    """Order lines sharing an order and item number, which an update by item number cannot tell apart.

    Groups are counted first; only lines of repeated groups are collected.
    """
    lines = order_lines.select("id", "order_id", "item_number").filter(F.col("item_number").isNotNull())
    repeated = lines.groupBy("order_id", "item_number").agg(F.count("*").alias("n_lines")).filter(F.col("n_lines") > 1)
    ids = lines.join(repeated.select("order_id", "item_number"), ["order_id", "item_number"], "left_semi")
    collected = ids.groupBy("order_id", "item_number").agg(F.array_sort(F.collect_list("id")).alias("line_ids"))
    return repeated.join(collected, ["order_id", "item_number"]).select("order_id", "item_number", "n_lines", "line_ids")
