"""Streaming jobs over files that land in several batches, with restarts and replays."""

import glob
import os
import time
from datetime import datetime

import duckdb
from pyspark.sql import functions as F

from crmflow.plans import catalog, imports
from crmflow.plans import buyers as buyer_jobs
from crmflow.streaming import buyers as buyer_stream
from crmflow.streaming import catalog as catalog_stream
from crmflow.streaming import common, line_updates, order_export
from crmflow.streaming.common import StreamSource, run_to_end
from written_tables import write_table
from duck_compare import duck_rows, spark_rows

ONCE = {"availableNow": True}


def _split(table_path, out_dir, order_col, parts, prefix):
    """Write the table's rows as ``parts`` files in ``order_col`` order, one after another."""
    os.makedirs(out_dir, exist_ok=True)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{table_path}'").fetchall()[0][0]
    size = max(1, -(-n // parts))
    for i in range(parts):
        con.execute(f"""COPY (SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (ORDER BY {order_col}) AS rn FROM '{table_path}')
            WHERE rn > {i * size} AND rn <= {(i + 1) * size}) TO '{out_dir}/{prefix}_{i:03d}.parquet' (FORMAT parquet)""")
        time.sleep(0.02)


def test_order_export_stream_over_batches_and_restart(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    _split(f"{sf001}/order_changes.parquet", landing, "captured_at, modified_on, status_id", 6, "changes")
    files = sorted(os.listdir(landing))
    parked = str(tmp_path / "parked")
    os.makedirs(parked)
    for f in files[3:]:
        os.rename(f"{landing}/{f}", f"{parked}/{f}")
    source = StreamSource(landing, "changes_*.parquet", max_files_per_batch=1)
    run_to_end(order_export.start_order_export(spark, source, sf001, out, ONCE))
    for f in files[3:]:
        os.rename(f"{parked}/{f}", f"{landing}/{f}")
        time.sleep(0.02)
    run_to_end(order_export.start_order_export(spark, source, sf001, out, ONCE))
    got = order_export.exported_changes(spark, out)
    assert spark_rows(got) == duck_rows(sf001, order_export.STREAM_ORDER_EXPORT_SQL)
    assert len([d for d in os.listdir(out + "/exports") if d.startswith("batch_id=")]) == 6


def test_order_export_new_then_followup_across_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    codes = [(1, "order_status", "16", "New"), (2, "order_status", "6", "Shipped")]
    write_table(spark, str(tmp_path), "ref_codes", codes, "id bigint, kind string, code string, name string")
    schema = "order_id bigint, number string, status_id bigint, modified_on timestamp_ntz, captured_at timestamp_ntz"
    for i, status in enumerate([1, 1, 2]):
        t = datetime(2024, 1, 1, 10, i)
        spark.createDataFrame([(7, "N7", status, t, t)], schema).coalesce(1).write.parquet(f"{tmp_path}/stage{i}")
        part = [p for p in os.listdir(f"{tmp_path}/stage{i}") if p.endswith(".parquet")][0]
        os.rename(f"{tmp_path}/stage{i}/{part}", f"{landing}/c_{i}.parquet")
        time.sleep(0.02)
    out = str(tmp_path / "out")
    source = StreamSource(landing, "c_*.parquet", max_files_per_batch=1)
    handler_tables = str(tmp_path)
    run_to_end(order_export.start_order_export_codes_only(spark, source, handler_tables, out, ONCE))
    got = sorted((r.modified_on.minute, r.selection) for r in order_export.exported_changes(spark, out).collect())
    assert got == [(0, "new"), (2, "followup")]


def _status_lines(out):
    """All Status lines that a run of the export stream has delivered, over all batches."""
    lines = []
    for folder in glob.glob(f"{out}/feeds/batch_id=*/*Status.csv"):
        for part in glob.glob(f"{folder}/part-*"):
            lines += open(part, encoding="cp1251", newline="").read().split("\r\n")
    return sorted(line for line in lines if line)


def test_every_exported_change_has_one_status_line_for_any_split(spark, sf001, tmp_path):
    delivered = []
    for parts in (1, 4):
        landing, out = str(tmp_path / f"landing{parts}"), str(tmp_path / f"out{parts}")
        _split(f"{sf001}/order_changes.parquet", landing, "captured_at, modified_on, status_id", parts, "changes")
        run_to_end(order_export.start_order_export(spark, StreamSource(landing, "*.parquet", 1), sf001, out, ONCE))
        exported = order_export.exported_changes(spark, out).collect()
        delivered.append(_status_lines(out))
        assert delivered[-1] == sorted(f"{r.number};{r.status_code};{r.modified_on:%d.%m.%Y} {r.modified_on.hour}:{r.modified_on:%M:%S}"
                                       for r in exported)
    assert delivered[0] == delivered[1]


def test_a_change_captured_again_is_not_sent_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "COMPACT_EVERY", 2)
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    write_table(spark, tables, "ref_codes", [(1, "order_status", "16"), (2, "order_status", "6")], "id bigint, kind string, code string")
    schema = "order_id bigint, number string, status_id bigint, modified_on timestamp_ntz, captured_at timestamp_ntz"
    handle = order_export._batch_handler(spark, tables, out, write_feed_files=False)
    new, later = (7, "N", 1, datetime(2024, 1, 1), datetime(2024, 1, 1)), (7, "N", 2, datetime(2024, 1, 2), datetime(2024, 1, 2))
    for batch_id, rows in enumerate([[new, later], [later], [new], [later, new], [later]]):
        handle(spark.createDataFrame(rows, schema), batch_id)
    handle(spark.createDataFrame([new, later], schema), 0)
    assert sorted(r.selection for r in order_export.exported_changes(spark, out).collect()) == ["followup", "new"]


def _split_landed(sf, landing, parts):
    _split(f"{sf}/landed_files.parquet", landing, "landed_at DESC, file_id", parts, "landed")


def test_line_updates_stream_equals_backlog(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    _split_landed(sf001, landing, 3)
    out = str(tmp_path / "out")
    source = StreamSource(landing, "landed_*.parquet", max_files_per_batch=1)
    run_to_end(line_updates.start_line_updates(spark, source, sf001, out, ONCE))
    got = line_updates.current_line_values(spark, out)
    assert spark_rows(got) == spark_rows(imports.apply_all_line_files(spark, sf001))
    run_to_end(line_updates.start_line_updates(spark, source, sf001, out, ONCE))
    assert spark_rows(line_updates.current_line_values(spark, out)) == spark_rows(got)


def test_catalog_and_buyer_streams_equal_batch_jobs(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    _split_landed(sf001, landing, 4)
    source = StreamSource(landing, "landed_*.parquet", max_files_per_batch=1)
    out_c, out_b = str(tmp_path / "cat"), str(tmp_path / "buy")
    run_to_end(catalog_stream.start_catalog_archives(spark, source, out_c, ONCE))
    run_to_end(buyer_stream.start_buyer_staging(spark, source, out_b, ONCE))
    assert spark_rows(catalog_stream.staged_catalog_rows(spark, out_c)) == spark_rows(catalog.catalog_backfill(spark, sf001))
    assert spark_rows(buyer_stream.staged_buyer_rows(spark, out_b)) == spark_rows(
        buyer_jobs.stage_buyers(spark, sf001, str(tmp_path / "batch")))
    logs = {r.batch_id: r.message for r in spark.read.parquet(out_c + "/run_log").collect()}
    assert len(logs) == spark.read.parquet(out_c + "/run_log").count() == 4  # one row for each batch
    members = {r.member for r in catalog_stream.staged_catalog_rows(spark, out_c).select("member").distinct().collect()}
    assert members == {name for message in logs.values() for name in message.split(", ") if name}


def test_late_older_file_never_overwrites_and_replay_changes_nothing(spark, tmp_path):
    tables = str(tmp_path / "tables")
    write_table(spark, tables, "crm_orders", [(1, "A", None), (2, "B", None)], "id bigint, number string, upload_date timestamp_ntz")
    write_table(spark, tables, "order_lines", [(10, 1, 1)], "id bigint, order_id bigint, item_number int")
    schema = "file_id bigint, folder string, file_name string, landed_at timestamp_ntz, n_bytes bigint, content binary"
    newer = (2, "Products", "2024-01-05_00-00-00Products.csv", datetime(2024, 1, 5), 12, bytearray(b"A;1;New;S;2;2\n"))
    older = (1, "Products", "2024-01-01_00-00-00Products.csv", datetime(2024, 1, 6), 12, bytearray(b"A;1;Old;S;1;1\n"))
    undated = (3, "Products", "Products_copy.csv", datetime(2024, 1, 7), 12, bytearray(b"A;1;Copy;S;9;9\n"))
    out = str(tmp_path / "out")
    handle = line_updates._batch_handler(spark, tables, out)
    handle(spark.createDataFrame([newer], schema), 0)
    handle(spark.createDataFrame([older, undated], schema), 1)
    first = spark_rows(line_updates.current_line_values(spark, out))
    handle(spark.createDataFrame([older, undated], schema), 1)
    assert spark_rows(line_updates.current_line_values(spark, out)) == first
    assert [(r[1], r[5]) for r in first] == [("New", 2)]
    for _ in range(2):
        stamped = spark.read.parquet(line_updates.write_stamped_orders(spark, tables, out)).collect()
        assert sorted(map(tuple, stamped)) == [(1, "A", datetime(2024, 1, 6)), (2, "B", None)]
    assert [r.file_id for r in spark.read.parquet(out + "/set_aside").collect()] == [3]


def test_line_updates_from_a_landing_folder(spark, tmp_path):
    from crmflow.sources import landed as ld
    from crmflow.streaming.common import LandingFolderSource

    tables = str(tmp_path / "tables")
    write_table(spark, tables, "crm_orders", [(1, "A"), (2, "B")], "id bigint, number string")
    write_table(spark, tables, "order_lines", [(10, 1, 1), (20, 2, 1)], "id bigint, order_id bigint, item_number int")
    landing = tmp_path / "landing" / "Products"
    landing.mkdir(parents=True)
    out = str(tmp_path / "out")
    source = LandingFolderSource(str(tmp_path / "landing"))
    (landing / "2024-01-02_10-00-00Products.csv").write_bytes("A;1;First;S;1;1\r\nB;1;Only;S;2;2\r\n".encode())
    run_to_end(line_updates.start_line_updates(spark, source, tables, out, ONCE))
    (landing / "2024-01-03_10-00-00Products.csv").write_bytes(b"A;1;Second;S;3;3\n")
    run_to_end(line_updates.start_line_updates(spark, source, tables, out, ONCE))
    got = {r.line_id: (r.name, r.quantity) for r in line_updates.current_line_values(spark, out).collect()}
    assert got == {10: ("Second", 3.0), 20: ("Only", 2.0)}
    batch = ld.landed_from_folder(spark, str(tmp_path / "landing"))
    assert batch.count() == 2
