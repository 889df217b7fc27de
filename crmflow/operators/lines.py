"""Order-line updates from partner files: resolve, classify, apply, stamp.

A ``Products`` file row reads ``order number; item number; name; SKU;
quantity; in stock`` (more fields are ignored).  Each row gets exactly one
class, by the first rule that fits:

1. empty order number: ``malformed``
2. no order with that number: ``unknown_order``
3. only one field: ``malformed``
4. empty item number: ``blank_item``
5. item number not an integer: ``malformed``
6. no order line with that order and item number: ``no_line``
7. under six fields, or quantity / in-stock not a number: ``malformed``
8. otherwise ``matched``.

Matched rows overwrite name, SKU, quantity and in-stock of the order lines
they hit; amounts are not recomputed and nothing is inserted.  The order is
stamped for ``matched`` and ``no_line`` rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.functions.text import is_integer_text, norm_key, parse_decimal_text
from crmflow.operators.spread import spread_join

CLASSES = ("matched", "no_line", "unknown_order", "blank_item", "malformed")
STAMPED_CLASSES = ("matched", "no_line")
UPDATED_COLUMNS = ("name", "sku", "quantity", "in_stock")
#: Stands for a missing item number in joins; greater than any item number, which are 32-bit integers.
NO_ITEM = 1 << 31


def resolve_order_numbers(texts: DataFrame, orders: DataFrame, text_col: str = "number_text") -> DataFrame:
    """``(text, order_id)``: the smallest order id whose number equals the text ignoring case and trailing spaces.

    Orders are first narrowed by a semi join to the keys the texts use, so
    only matching orders are aggregated; empty or unknown text gives null.
    """
    keys = texts.select(F.col(text_col), norm_key(text_col).alias("__k"))
    wanted = keys.select("__k").filter(F.col("__k") != "").distinct()
    cand = orders.select("id", norm_key("number").alias("__k")).join(wanted, "__k", "left_semi")
    best = cand.groupBy("__k").agg(F.min("id").alias("order_id"))
    return keys.join(best, "__k", "left").select(text_col, "order_id")


def classify_line_updates(lines: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Class every non-empty line of ``read_line_file`` output; see the module docstring for the rules.

    Orders and order lines are looked up once for each pair of order number
    and item number that the files name, so the file lines themselves, which
    are much wider, are shuffled only once.

    Output: ``file_id, line_no, class, order_id, item_number, name, sku,
    quantity, in_stock``.
    """
    f1, f2, name, sku, f5, f6 = [F.get("fields", i) for i in range(6)]
    item_number = F.when(is_integer_text(f2), f2.try_cast("int"))
    rows = lines.filter(~((F.col("n_fields") == 1) & (f1 == F.lit("")))).select(
        "file_id", "line_no",
        norm_key(f1).alias("__number"),
        F.coalesce(item_number.cast("long"), F.lit(NO_ITEM)).alias("__item"),
        (f1 == "").alias("__no_number"),
        F.when(F.col("n_fields") == 1, "malformed").when(f2 == "", "blank_item").when(~is_integer_text(f2), "malformed").alias("__item_fault"),
        name.alias("name"), sku.alias("sku"),
        F.when(F.col("n_fields") < 6, None).otherwise(parse_decimal_text(f5)).alias("quantity"),
        parse_decimal_text(f6).alias("in_stock"),
    )
    named = rows.groupBy("__number", "__item").agg(F.count("*").alias("n"))
    rows = spread_join(rows, known_items(named, orders, order_lines), ["__number", "__item"], "left", sizes=named)
    cls = (
        F.when(F.col("__no_number"), F.lit("malformed"))
        .when(F.col("order_id").isNull(), F.lit("unknown_order"))
        .when(F.col("__item_fault").isNotNull(), F.col("__item_fault"))
        .when(F.col("__line_exists").isNull(), F.lit("no_line"))
        .when(F.col("quantity").isNull() | F.col("in_stock").isNull(), F.lit("malformed"))
        .otherwise(F.lit("matched"))
    )
    rows = rows.withColumn("class", cls)
    matched = F.col("class") == "matched"
    return rows.select(
        "file_id", "line_no", "class", "order_id",
        F.when(F.col("__item") != NO_ITEM, F.col("__item").cast("int")).alias("item_number"),
        *[F.when(matched, F.col(c)).alias(c) for c in UPDATED_COLUMNS],
    )


def known_items(named: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """``(__number, __item, order_id, __line_exists)`` for the pairs of ``named`` whose order is known.

    ``__line_exists`` is true if the order has a line with that item number, else null.
    """
    numbers = resolve_order_numbers(named.select("__number").distinct(), orders, "__number").filter(F.col("order_id").isNotNull())
    known = named.select("__number", "__item").join(numbers, "__number")
    existing = (order_lines.select("order_id", F.col("item_number").cast("long").alias("__item"))
                .join(known.select("order_id", "__item"), ["order_id", "__item"], "left_semi")
                .distinct().withColumn("__line_exists", F.lit(True)))
    return known.join(existing, ["order_id", "__item"], "left").select("__number", "__item", "order_id", "__line_exists")


def winning_updates(matched: DataFrame, order_by: list[str]) -> DataFrame:
    """Per ``(order_id, item_number)``, the matched row greatest by ``order_by`` (a struct maximum, pre-aggregated)."""
    best = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in UPDATED_COLUMNS]))
    agg = matched.groupBy("order_id", "item_number").agg(best.alias("__w"))
    return agg.select("order_id", "item_number", *[F.col(f"__w.{c}").alias(c) for c in [*order_by, *UPDATED_COLUMNS]])


def updated_lines(order_lines: DataFrame, winners: DataFrame) -> DataFrame:
    """Order lines hit by a winner, with the new values (every line of a repeated item number is hit)."""
    lines = order_lines.select(F.col("id").alias("line_id"), "order_id", "item_number")
    return lines.join(winners, ["order_id", "item_number"], "inner")


def relinked_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose SKU names other products than the one they link to.

    ``line_id, sku, old_product_id, new_product_id``: the new product is the
    smallest id among those with the SKU as their code.
    """
    def key(column: str):
        return F.nullif(norm_key(column), F.lit(""))

    lines = order_lines.select(F.col("id").alias("line_id"), "sku", F.col("product_id").alias("old_product_id"), key("sku").alias("__k"))
    coded = products.select("id", key("code").alias("__k")).filter(F.col("__k").isNotNull())
    named = lines.filter(F.col("__k").isNotNull()).join(
        coded.groupBy("__k").agg(F.min("id").alias("new_product_id")), "__k")
    # Only lines that link elsewhere need to know whether that product has the code, too.
    others = named.filter(~F.col("old_product_id").eqNullSafe(F.col("new_product_id")))
    right = coded.select(F.col("id").alias("old_product_id"), "__k")
    return others.join(right, ["old_product_id", "__k"], "left_anti").select("line_id", "sku", "old_product_id", "new_product_id")


def apply_line_updates(order_lines: DataFrame, winners: DataFrame) -> DataFrame:
    """Next ``order_lines`` snapshot: hit lines take the winners' four values, all else unchanged."""
    w = winners.select("order_id", "item_number", *[F.col(c).alias(f"__new_{c}") for c in UPDATED_COLUMNS]).withColumn(
        "__hit", F.lit(True))
    joined = order_lines.join(w, ["order_id", "item_number"], "left")
    out = []
    for c in order_lines.columns:
        if c in UPDATED_COLUMNS:
            out.append(F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).cast(order_lines.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def stamp_upload_date(orders: DataFrame, classified: DataFrame, run_ts: datetime) -> DataFrame:
    """Next ``crm_orders`` snapshot: orders with a matched or no_line row get ``upload_date = run_ts``."""
    from crmflow.operators.export import ntz

    touched = (classified.filter(F.col("class").isin(*STAMPED_CLASSES)).select(F.col("order_id").alias("__t"))
               .distinct().withColumn("__hit", F.lit(True)))
    joined = orders.join(touched, orders["id"] == touched["__t"], "left")
    new = F.when(F.col("__hit"), ntz(run_ts)).otherwise(F.col("upload_date"))
    return joined.select(*[new.alias(c) if c == "upload_date" else F.col(c) for c in orders.columns])
