"""Small cases with answers worked out by hand: identities, merging, status history, relinking and feed files."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from written_tables import write_table
from crmflow.plans import export, history, identities, imports
from crmflow.plans.sinks import join_parts, write_feed

DAY = lambda d, h=0: datetime(2024, 1, d, h)


def test_people_linked_through_different_columns(spark, tables_dir):
    rows = [(1, "M1 ", None, ""), (2, "m1", "A@x", None), (3, None, "a@X", "77"), (4, "M9", None, "77"), (5, "77", "", " "), (6, None, None, None)]
    write_table(spark, tables_dir, "contacts", rows, "id bigint, member_id string, email string, number_active_card string")
    got = sorted(map(tuple, identities.link_contact_identities(spark, tables_dir).collect()))
    assert got == [(1, 1, 4, 2), (2, 1, 4, 2), (3, 1, 4, 2), (4, 1, 4, 2), (5, 5, 1, 1), (6, 6, 1, 0)]


def test_merging_repoints_references_and_is_final(spark, tmp_path):
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_table(spark, tables, "contacts", [(1, "A"), (2, "a "), (3, None), (4, None)], "id bigint, member_id string")
    write_table(spark, tables, "products", [(10, "X"), (11, "x"), (12, "")], "id bigint, code string")
    write_table(spark, tables, "crm_orders", [(100, 2, 2), (101, 99, None)], "id bigint, contact_id bigint, owner_id bigint")
    write_table(spark, tables, "payments", [(200, 2), (201, 1)], "id bigint, contact_id bigint")
    write_table(spark, tables, "linked_records", [(300, None)], "id bigint, contact_id bigint")
    write_table(spark, tables, "order_lines", [(400, 12)], "id bigint, product_id bigint")
    write_table(spark, tables, "promo_discounts", [(500, 10)], "id bigint, product_id bigint")
    removed = identities.merge_duplicate_records(spark, tables, out)
    assert sorted(map(tuple, removed.collect())) == [("contacts", 2, 1, 3), ("products", 11, 10, 0)]
    assert sorted(map(tuple, spark.read.parquet(f"{out}/crm_orders").collect())) == [(100, 1, 1), (101, 99, None)]
    assert sorted(r.id for r in spark.read.parquet(f"{out}/contacts").collect()) == [1, 3, 4]
    for name in os.listdir(out):
        os.rename(f"{out}/{name}", f"{out}/{name}.parquet")
    assert identities.merge_duplicate_records(spark, out, str(tmp_path / "again")).count() == 0


def test_status_periods(spark, tables_dir):
    rows = [(1, 5, DAY(1), DAY(1)), (1, 5, DAY(2), DAY(2)), (1, 6, DAY(3), DAY(9)), (1, 5, DAY(3), DAY(4)), (1, None, DAY(4), DAY(4)),
            (1, None, DAY(5), DAY(5)), (1, 5, DAY(6), DAY(6)), (1, 5, DAY(6), DAY(6)), (2, None, DAY(1), DAY(1))]
    write_table(spark, tables_dir, "order_changes", rows, "order_id bigint, status_id bigint, modified_on timestamp_ntz, captured_at timestamp_ntz")
    write_table(spark, tables_dir, "ref_codes", [(5, "order_status", "16"), (6, "city", "7")], "id bigint, kind string, code string")
    got = sorted(map(tuple, history.order_status_history(spark, tables_dir).collect()), key=lambda r: (r[0], r[3]))
    assert got == [(1, 5, "16", DAY(1), DAY(3)), (1, 6, None, DAY(3), DAY(4)), (1, None, None, DAY(4), DAY(6)), (1, 5, "16", DAY(6), None),
                   (2, None, None, DAY(1), None)]


def test_lines_follow_their_sku(spark, tables_dir):
    write_table(spark, tables_dir, "products", [(10, "A"), (11, "a "), (12, "B")], "id bigint, code string")
    write_table(spark, tables_dir, "crm_orders", [(1, "N1")], "id bigint, number string")
    lines = [(1, 1, 1, "A", 12), (2, 1, 2, "A", 11), (3, 1, 3, "A", None), (4, 1, 4, "zz", 12), (5, 1, 5, None, 12), (6, 1, 6, "A", 10)]
    rows = [(i, o, n, "", s, 1.0, 1.0, p) for i, o, n, s, p in lines]
    write_table(spark, tables_dir, "order_lines", rows, "id bigint, order_id bigint, item_number int, name string, sku string, "
                "quantity double, in_stock double, product_id bigint")
    file = (1, "Products", "2024-01-05_00-00-00Products.csv", DAY(5), 0, bytearray(b"N1;6;New;b ;2;2\n"))
    write_table(spark, tables_dir, "landed_files", [file], "file_id bigint, folder string, file_name string, landed_at timestamp_ntz, "
                "n_bytes bigint, content binary")
    got = sorted(map(tuple, imports.relink_line_products(spark, tables_dir).collect()))
    assert got == [(1, "A", 12, 10), (3, "A", None, 10), (6, "b ", 10, 12)]


def test_feed_files_hold_the_rendered_lines(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    orders = spark.read.parquet(f"{tables}/crm_orders.parquet").select("modified_on").orderBy("modified_on").collect()
    for at in range(0, len(orders), 97):
        as_of = export.grid_point_at_or_after(orders[at].modified_on + export.ex.OFFSET)
        if not export.due_orders(spark, tables, as_of).isEmpty():
            break
    files = {r.feed: r for r in export.export_feed_files(spark, tables, as_of, str(tmp_path)).collect()}
    lines = export.render_feed_lines(spark, tables, as_of).collect()
    assert list(files) == ["status", "products", "headers", "discounts"] and lines
    for feed, row in files.items():
        expected = sorted(r.line.encode("cp1251", "replace") + b"\r\n" for r in lines if r.feed == feed)
        assert sorted(bytes(row.content).splitlines(keepends=True)) == sorted(b"".join(expected).splitlines(keepends=True))
        assert (tmp_path / row.file_name.replace(":", "-")).read_bytes() == bytes(row.content)
        assert row.file_name.startswith(f"{as_of:%Y-%m-%d_%H:%M:%S}")


def test_parts_become_one_file_in_order(spark, tmp_path):
    rows = spark.range(3000).select("id", F.concat(F.lit("Рядок €漢 "), F.lpad("id", 5, "0")).alias("line")).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = write_feed(rows, str(tmp_path / "parts"), ["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "parts").glob("part-*"))) > 1
    join_parts(spark, parts, str(tmp_path / "whole.csv"))
    assert (tmp_path / "whole.csv").read_bytes() == b"".join(f"Рядок €漢 {i:05}\r\n".encode("cp1251", "replace") for i in range(3000))
    write_feed(rows.limit(0), str(tmp_path / "none"), ["id"])
    join_parts(spark, str(tmp_path / "none"), str(tmp_path / "empty.csv"))
    assert (tmp_path / "empty.csv").read_bytes() == b""
