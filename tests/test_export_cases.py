"""Hand-made cases for the export window, due selection, feed text and stamping."""

from datetime import datetime

from crmflow.operators import export as ex
from crmflow.plans.sinks import write_feed

ORDERS_SCHEMA = ("id bigint, number string, status_id bigint, modified_on timestamp_ntz, "
                 "unload_date timestamp_ntz, weight double")
CODES = [(1, "order_status", "16", "New"), (2, "order_status", "6", "Shipped"), (3, "order_status", "13", "Cancelled"),
         (4, "order_status", "1", "Draft")]
CODES_SCHEMA = "id bigint, kind string, code string, name string"


def _ts(s):
    return datetime.fromisoformat(s)


def test_window_bounds_are_inclusive_and_exact(spark):
    rows = [(1, "A", 1, _ts("2024-01-01 08:54:59"), None, 1.0), (2, "B", 1, _ts("2024-01-01 08:55:00"), None, 1.0),
            (3, "C", 1, _ts("2024-01-01 09:00:00"), None, 1.0), (4, "D", 1, _ts("2024-01-01 09:00:00.500000"), None, 1.0)]
    orders = spark.createDataFrame(rows, ORDERS_SCHEMA)
    got = {r.id for r in ex.orders_in_window(orders, _ts("2024-01-01 12:00:00")).collect()}
    assert got == {2, 3}


def test_due_selection(spark):
    t = _ts("2024-01-01 08:57:00")
    stamp = _ts("2024-01-01 00:00:00")
    rows = [(1, "A", 1, t, None, 0.0), (2, "B", 1, t, stamp, 0.0), (3, "C", 2, t, None, 0.0),
            (4, "D", 2, t, stamp, 0.0), (5, "E", 3, t, stamp, 0.0), (6, "F", None, t, None, 0.0),
            (7, "G", 3, t, _ts("0001-01-01 00:00:00"), 0.0), (8, "H", 99, t, None, 0.0)]
    orders = spark.createDataFrame(rows, ORDERS_SCHEMA)
    codes = spark.createDataFrame(CODES, CODES_SCHEMA)
    got = {(r.order_id, r.selection) for r in ex.due_orders(orders, codes, _ts("2024-01-01 12:00:00")).collect()}
    assert got == {(1, "new"), (4, "followup"), (5, "followup"), (7, "followup")}


def test_render_values(spark):
    df = spark.createDataFrame([("A", None, 2.0, 1.5, None)], "a string, b string, c double, d double, e double")
    line = df.select(ex.render_line(df.schema, ["a", "b", "c", "d", "e"]).alias("l")).first().l
    assert line == "A;;2;1,5;0"


def test_render_rounding_times_and_integers(spark):
    df = spark.createDataFrame(
        [(0.12345, -2.5, 1234567.0, None, datetime(2024, 3, 5, 7, 8, 9), None, -0.00001)],
        "a double, b double, c double, i int, t timestamp_ntz, u timestamp_ntz, z double")
    line = df.select(ex.render_line(df.schema, ["a", "b", "c", "i", "t", "u", "z"]).alias("l")).first().l
    assert line == "0,1235;-2,5;1234567;0;05.03.2024 7:08:09;01.01.0001 0:00:00;0"


def test_feed_bytes_are_windows_1251_with_crlf(spark, tmp_path):
    lines = spark.createDataFrame([(1, "Київ中")], "source_id bigint, line string")
    write_feed(lines, str(tmp_path / "feed"), ["source_id"])
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "feed").glob("part-*")))
    assert data == bytes.fromhex("CAE8BFE23F0D0A")
    assert spark.conf.get("spark.sql.legacy.javaCharsets", None) is None


def test_stamp_first_export_only_unset(spark):
    rows = [(1, "A", 1, _ts("2024-01-01 00:00:00"), None, 0.0),
            (2, "B", 2, _ts("2024-01-01 00:00:00"), _ts("0001-01-01 00:00:00"), 0.0),
            (3, "C", 2, _ts("2024-01-01 00:00:00"), _ts("2024-01-01 00:00:00"), 0.0),
            (4, "D", 1, _ts("2024-01-01 00:00:00"), None, 0.0)]
    orders = spark.createDataFrame(rows, ORDERS_SCHEMA)
    due = spark.createDataFrame([(1,), (2,), (3,)], "order_id bigint")
    run = _ts("2024-02-01 10:00:00")
    got = {r.id: r.unload_date for r in ex.stamp_first_export(orders, due, run).collect()}
    assert got == {1: run, 2: run, 3: _ts("2024-01-01 00:00:00"), 4: None}
    again = ex.stamp_first_export(ex.stamp_first_export(orders, due, run), due, run)
    assert {r.id: r.unload_date for r in again.collect()} == got


def test_products_and_discounts_feeds(spark):
    due = spark.createDataFrame([(1, "A", 2.5)], "id bigint, number string, weight double")
    lines = spark.createDataFrame(
        [(10, 1, 1, "Soap", "S1", 2.0, 1.0, 3.0, 3.0, 3.0, 0.0, 6.0, 6.0),
         (11, 2, 1, "Other order", "S2", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0)],
        "id bigint, order_id bigint, item_number int, name string, sku string, quantity double, in_stock double, "
        "original_price double, price double, discounted_price double, discount_amount double, amount double, "
        "amount_price_discount double")
    products = ex.order_products_feed(due, lines).collect()
    assert [(r.line_id, r.number, r.weight_product) for r in products] == [(10, "A", 2.5)]
    disc_schema = ("id bigint, order_id bigint, product_id bigint, item_number int, sku string, quantity double, "
                   "rule_id string, rule_name string, price double, amount_price double, discount_percent double, "
                   "discount double, discount_amount double, price_discounted double, amount_price_discounted double, "
                   "set_id double")
    discounts = spark.createDataFrame(
        [(20, 1, None, 1, "S1", 1.0, "r", "rule", 1.0, 1.0, 5.0, 0.1, 0.1, 0.9, 0.9, 1.0),
         (21, 1, 77, 1, "S1", 1.0, "r", "rule", 1.0, 1.0, 5.0, 0.1, 0.1, 0.9, 0.9, 1.0),
         (22, 3, 77, 1, "S1", 1.0, "r", "rule", 1.0, 1.0, 5.0, 0.1, 0.1, 0.9, 0.9, 1.0)], disc_schema)
    prods = spark.createDataFrame([(77, "Mop")], "id bigint, name string")
    got = {(r.discount_id, r.product_name) for r in ex.order_discounts_feed(due, discounts, prods).collect()}
    assert got == {(20, None), (21, "Mop")}


def test_feed_field_violations(spark):
    cols = ex.ORDER_TEXT_FIELDS
    row = {c: None for c in cols}
    row.update(number="N1", comment="a;b", city="x\ny", address="", house="ok")
    df = spark.createDataFrame([(1, *[row[c] for c in cols])], "id bigint, " + ", ".join(f"{c} string" for c in cols))
    got = {(r.field, r.value) for r in ex.feed_field_violations(df).collect()}
    assert got == {("comment", "a;b"), ("city", "x\ny")}


def test_catch_up_boundary_goes_out_new_once_and_followup_twice(spark):
    on_grid = _ts("2024-01-01 00:10:00")  # + 3 h is exactly a grid point
    rows = [(1, "A", 1, on_grid, None, 0.0), (2, "B", 2, on_grid, _ts("2024-01-01 00:00:00"), 0.0),
            (3, "C", 1, _ts("2024-01-01 00:11:00"), None, 0.0)]
    orders = spark.createDataFrame(rows, ORDERS_SCHEMA)
    codes = spark.createDataFrame(CODES, CODES_SCHEMA)
    got = sorted((r.order_id, r.run_at, r.selection) for r in ex.catch_up_runs(
        orders, codes, _ts("2024-01-01 00:00:00"), _ts("2024-01-01 04:00:00")).collect())
    assert got == [
        (1, _ts("2024-01-01 03:10:00"), "new"),
        (2, _ts("2024-01-01 03:10:00"), "followup"),
        (2, _ts("2024-01-01 03:15:00"), "followup"),
        (3, _ts("2024-01-01 03:15:00"), "new"),
    ]


def test_headers_lookups_never_multiply_or_drop(spark):
    from crmflow.operators.lookups import left_lookup

    df = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id bigint, fk bigint")
    dim = spark.createDataFrame([(10, "x"), (10, "y")], "k bigint, v string")
    got = sorted((r.id, r.v) for r in left_lookup(df, "fk", dim, "k", {"v": "v"}, unique=False).collect())
    assert got == [(1, "x"), (2, None), (3, None)]


def test_rendered_lines_over_the_whole_history_match_sql(spark, sf001):
    """Every feed line of a window as long as the data, rendered by Spark and by DuckDB."""
    from datetime import timedelta

    from crmflow.plans import export
    from crmflow.session import Tables
    from duck_compare import duck_rows, spark_rows

    t = Tables(spark, sf001)
    as_of = export.default_run_time(t("crm_orders"))
    due = ex.due_order_rows(t("crm_orders"), t("ref_codes"), as_of, lookback=timedelta(days=200))
    feeds = export.feeds_for(t, due)
    lines = ex.render_feed_lines(feeds["Status"], feeds["Products"], feeds["Headers"], feeds["Discounts"])
    sql = export.RENDER_FEED_LINES_SQL.replace("INTERVAL 5 MINUTE", "INTERVAL 200 DAY")
    got = spark_rows(lines)
    assert len(got) > 1000
    assert got == duck_rows(sf001, sql)


def test_headers_keep_orders_without_contact_and_find_parents_outside_the_window(spark):
    order_cols = ("id bigint, number string, type_id bigint, usr_id string, status string, owner_id bigint, "
                  "payment_status_id bigint, payment_amount double, weight double, payment_method string, "
                  "delivery_date timestamp_ntz, receiver_name string, contact_id bigint, contact_number string, "
                  "comment string, parent_id bigint, delivery_service_id bigint, delivery_department string, "
                  "delivery_type_id bigint, city string, address string, house string, corps string, apartment string, "
                  "cost_delivery double, city_code string, street_code string")
    base = [None] * 27
    due_row = list(base)
    due_row[0], due_row[1], due_row[4], due_row[15], due_row[12] = 1, "N1", "16", 5, None
    due = spark.createDataFrame([tuple(due_row)], order_cols)
    all_orders = spark.createDataFrame([(1, "N1"), (5, "P5")], "id bigint, number string")
    contacts = spark.createDataFrame([(9, "x", "e@x", "001")], "id bigint, name string, email string, number_active_card string")
    codes = spark.createDataFrame(CODES, CODES_SCHEMA)
    rows = ex.order_headers_feed(due, all_orders, contacts, codes).collect()
    assert [(r.order_id, r.email, r.parent, r.owner) for r in rows] == [(1, None, "P5", None)]
