"""Order export: the shifted five-minute window, due orders and the four feeds.

Every five minutes the exchange sends partners the orders whose last change
falls in ``[as_of - offset - lookback, as_of - offset]`` (both ends included,
sub-seconds compared exactly).  An order in the window is *due* when its
status code is 16 and it was never exported (``unload_date`` null: selection
``new``), or its code is 6 or 13 and it was exported before (``unload_date``
not null, the year-one "unset" value included: selection ``followup``).
Orders with a null or unknown status are never due.

The feeds are built for the due orders only; ``render_feed_lines`` turns them
into the exact partner text.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.functions.render import render_line
from crmflow.operators.lookups import codes_of_kind, left_lookup
from crmflow.session import materialize

OFFSET = timedelta(hours=3)
LOOKBACK = timedelta(minutes=5)
# Status codes: 16 marks a new order, 6 and 13 the follow-ups sent after it.
NEW_CODES = (16,)
FOLLOWUP_CODES = (6, 13)
UNSET_STAMP = "0001-01-01 00:00:00"

STATUS_FEED = ["number", "status", "modified_on"]
PRODUCTS_FEED = [
    "item_number", "number", "name", "sku", "quantity", "in_stock", "weight_product", "original_price",
    "price", "discounted_price", "discount_amount", "amount", "amount_price_discount",
]
HEADERS_FEED = [
    "number", "order_type", "usr_id", "status", "owner", "payment_status", "payment_amount", "weight_order",
    "payment_method", "delivery_date", "contact", "email", "contact_number", "number_active_card", "comment",
    "parent", "delivery_service", "delivery_department", "delivery_type", "city", "address", "house", "corps",
    "apartment", "cost_delivery", "city_code", "street_code",
]
DISCOUNTS_FEED = [
    "number", "item_number", "product_name", "sku", "quantity", "rule_id", "rule_name", "price", "amount_price",
    "discount_percent", "discount", "discount_amount", "price_discounted", "amount_price_discounted", "set_id",
]
# Text columns of an order that end up in a feed record.
ORDER_TEXT_FIELDS = [
    "number", "usr_id", "payment_method", "receiver_name", "contact_number", "comment", "delivery_department",
    "city", "address", "house", "corps", "apartment", "city_code", "street_code",
]


def ntz(t: datetime | str):
    """A TIMESTAMP_NTZ literal (no session time zone involved)."""
    text = t if isinstance(t, str) else t.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def export_window(as_of: datetime, offset: timedelta = OFFSET, lookback: timedelta = LOOKBACK) -> tuple[datetime, datetime]:
    hi = as_of - offset
    return hi - lookback, hi


def orders_in_window(orders: DataFrame, as_of: datetime, offset: timedelta = OFFSET, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Orders whose ``modified_on`` lies in the shifted window; a literal range, pushed into the scan."""
    lo, hi = export_window(as_of, offset, lookback)
    return orders.filter(F.col("modified_on").between(ntz(lo), ntz(hi)))


def status_codes(ref_codes: DataFrame) -> DataFrame:
    """``(id, status_code INT, status STRING)`` of the order statuses (a code table the planner broadcasts)."""
    return codes_of_kind(ref_codes, "order_status").select(
        "id", F.col("code").try_cast("int").alias("status_code"), F.col("code").alias("status")
    )


def selection_of(code, stamp):
    """``new``, ``followup`` or null for a status code and first-export stamp."""
    return (
        F.when(code.isin(*NEW_CODES) & stamp.isNull(), F.lit("new"))
        .when(code.isin(*FOLLOWUP_CODES) & stamp.isNotNull(), F.lit("followup"))
    )


def due_order_rows(orders: DataFrame, ref_codes: DataFrame, as_of: datetime, offset: timedelta = OFFSET,
                   lookback: timedelta = LOOKBACK) -> DataFrame:
    """Full order rows of the due orders, with ``status_code``, ``status`` and ``selection``."""
    in_window = orders_in_window(orders, as_of, offset, lookback)
    codes = status_codes(ref_codes)
    joined = in_window.join(codes, in_window["status_id"] == codes["id"], "inner").drop(codes["id"])
    return joined.withColumn("selection", selection_of(F.col("status_code"), F.col("unload_date"))).filter(
        F.col("selection").isNotNull()
    )


def due_orders(orders: DataFrame, ref_codes: DataFrame, as_of: datetime, offset: timedelta = OFFSET,
               lookback: timedelta = LOOKBACK) -> DataFrame:
    return due_order_rows(orders, ref_codes, as_of, offset, lookback).select(
        F.col("id").alias("order_id"), "number", "status_code", "selection", "modified_on"
    )


def order_status_feed(due: DataFrame) -> DataFrame:
    """Status feed rows from due order rows."""
    return due.select(F.col("id").alias("order_id"), "number", "status", "modified_on")


def order_products_feed(due: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per line of a due order; each line carries its order's number and weight."""
    heads = due.select(F.col("id").alias("__order"), "number", F.col("weight").alias("weight_product"))
    lines = order_lines.select(
        "id", "order_id", "item_number", "name", "sku", "quantity", "in_stock", "original_price", "price",
        "discounted_price", "discount_amount", "amount", "amount_price_discount",
    )
    joined = lines.join(heads, lines["order_id"] == heads["__order"], "inner")
    return joined.select(F.col("id").alias("line_id"), *PRODUCTS_FEED)


def order_headers_feed(due: DataFrame, all_orders: DataFrame, contacts: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """One row per due order with buyer details and seven decoded lookups; no lookup drops or multiplies rows."""
    df = due.select(
        F.col("id").alias("order_id"), "number", "type_id", "usr_id", "status", "owner_id", "payment_status_id",
        "payment_amount", F.col("weight").alias("weight_order"), "payment_method", "delivery_date",
        F.col("receiver_name").alias("contact"), "contact_id", "contact_number", "comment", "parent_id",
        "delivery_service_id", "delivery_department", "delivery_type_id", "city", "address", "house", "corps",
        "apartment", "cost_delivery", "city_code", "street_code",
    )
    df = left_lookup(df, "type_id", codes_of_kind(ref_codes, "order_type", "name"), "id", {"order_type": "name"})
    df = left_lookup(df, "payment_status_id", codes_of_kind(ref_codes, "payment_status"), "id",
                     {"payment_status": "code"})
    df = left_lookup(df, "delivery_service_id", codes_of_kind(ref_codes, "delivery_service"), "id",
                     {"delivery_service": "code"})
    df = left_lookup(df, "delivery_type_id", codes_of_kind(ref_codes, "delivery_type"), "id",
                     {"delivery_type": "code"})
    people = contacts.select("id", "name", "email", "number_active_card")
    df = left_lookup(df, "owner_id", people, "id", {"owner": "name"}, narrow=True)
    df = left_lookup(df, "contact_id", people, "id", {"email": "email", "number_active_card": "number_active_card"},
                     narrow=True)
    df = left_lookup(df, "parent_id", all_orders.select("id", "number"), "id", {"parent": "number"}, narrow=True)
    return df.select("order_id", *HEADERS_FEED)


def order_discounts_feed(due: DataFrame, promo_discounts: DataFrame, products: DataFrame) -> DataFrame:
    """One row per discount of a due order, with the product name when the product is known."""
    heads = due.select(F.col("id").alias("__order"), "number")
    disc = promo_discounts.join(heads, promo_discounts["order_id"] == heads["__order"], "inner").drop("__order")
    disc = materialize(disc, "order_discounts_feed", "due")  # few rows, read twice by the lookup below
    disc = left_lookup(disc, "product_id", products.select("id", "name"), "id", {"product_name": "name"}, narrow=True)
    return disc.select(F.col("id").alias("discount_id"), *DISCOUNTS_FEED)


def feed_lines(feed: str, rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``(feed, source_id, line)`` for one feed's rows."""
    return rows.select(
        F.lit(feed).alias("feed"), F.col(id_col).cast("bigint").alias("source_id"),
        render_line(rows.schema, columns).alias("line"),
    )


def render_feed_lines(status: DataFrame, products: DataFrame, headers: DataFrame, discounts: DataFrame) -> DataFrame:
    """Every record of the four feeds as the exact text the partner receives."""
    return (
        feed_lines("status", status, "order_id", STATUS_FEED)
        .unionByName(feed_lines("products", products, "line_id", PRODUCTS_FEED))
        .unionByName(feed_lines("headers", headers, "order_id", HEADERS_FEED))
        .unionByName(feed_lines("discounts", discounts, "discount_id", DISCOUNTS_FEED))
    )


def is_unset_stamp(c):
    return c.isNull() | (c == ntz(UNSET_STAMP))


def stamp_first_export(orders: DataFrame, due_ids: DataFrame, as_of: datetime) -> DataFrame:
    """Next orders snapshot: due orders never stamped (null or year one) get ``as_of``; nothing else changes.

    ``due_ids`` holds one column ``order_id``.  The join is a left join of the
    whole table against the (usually small) due set, so the due side is the
    one AQE may broadcast.
    """
    hit = due_ids.select(F.col("order_id").alias("__due")).distinct().withColumn("__hit", F.lit(True))
    joined = orders.join(hit, orders["id"] == hit["__due"], "left")
    stamped = F.when(F.col("__hit") & is_unset_stamp(F.col("unload_date")), ntz(as_of)).otherwise(F.col("unload_date"))
    cols = [stamped.alias("unload_date") if c == "unload_date" else F.col(c) for c in orders.columns]
    return joined.select(*cols)


def feed_field_violations(orders: DataFrame) -> DataFrame:
    """``(order_id, field, value)`` for order text that holds ';', CR or LF and so breaks an unquoted record."""
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in ORDER_TEXT_FIELDS])
    exploded = orders.select(F.col("id").alias("order_id"), F.inline(pairs))
    return exploded.filter(F.col("value").rlike("[;\\r\\n]"))


def catch_up_runs(orders: DataFrame, ref_codes: DataFrame, grid_start: datetime, grid_end: datetime,
                  offset: timedelta = OFFSET, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Replay the export schedule on the grid ``grid_start + k * lookback`` up to ``grid_end``.

    An order has one modification time, so it lies in the windows of at most
    two runs: the first grid point at or after ``modified_on + offset``, and the
    next one when that point falls exactly on the window's closed end.  The
    replay is therefore a per-row expansion with no shuffle: a new order goes
    out once at its first run (which stamps it, so a second run never sees it
    as new), a follow-up at every run whose window holds it.
    """
    step_us = int(lookback / timedelta(microseconds=1))
    codes = status_codes(ref_codes)
    df = orders.select("id", "number", "status_id", "modified_on", "unload_date").join(
        codes, F.col("status_id") == codes["id"], "inner"
    ).drop(codes["id"])
    start = ntz(grid_start)
    t0 = F.col("modified_on") + F.expr(f"INTERVAL {int(offset.total_seconds())} SECONDS")
    since = F.timestamp_diff("MICROSECOND", start, t0)
    k = F.ceil(since / F.lit(step_us)).cast("long")
    first = F.timestamp_add("MICROSECOND", k * F.lit(step_us), start)
    second = F.timestamp_add("MICROSECOND", F.lit(step_us), first)
    runs = F.when(first == t0, F.array(first, second)).otherwise(F.array(first))
    df = df.select("*", F.posexplode(runs).alias("run_idx", "run_at"))
    df = df.filter((F.col("run_at") >= start) & (F.col("run_at") <= ntz(grid_end)))
    # The first run kept for this order is the only one that can see it as new.
    is_first = (F.col("run_idx") == 0) | (first < start)
    new = F.col("status_code").isin(*NEW_CODES) & F.col("unload_date").isNull() & is_first
    followup = F.col("status_code").isin(*FOLLOWUP_CODES) & F.col("unload_date").isNotNull()
    sel = F.when(new, F.lit("new")).when(followup, F.lit("followup"))
    return df.select("run_at", F.col("id").alias("order_id"), "number", sel.alias("selection")).filter(
        F.col("selection").isNotNull()
    )
