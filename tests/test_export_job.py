"""The scheduled export end to end: feed files, stamps, and a rerun on the stamped table."""

import os
from datetime import timedelta

from pyspark.sql import functions as F

from crmflow.operators import export as ex
from crmflow.plans import export
from crmflow.session import Tables


def _tables_with(folder, src, replacements):
    """A folder of links to the tables in ``src``, some pointed at new snapshots."""
    os.makedirs(folder)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            target = replacements.get(f[:-8], os.path.join(src, f))
            os.symlink(target, os.path.join(folder, f))
    return folder


def test_export_writes_feeds_then_stamps_and_rerun_sends_no_new(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    as_of = export.default_run_time(t("crm_orders"))
    # A wide window, so that many orders are due in one run.
    wide = timedelta(days=200)
    run = export.run_export(spark, sf001, as_of, str(tmp_path / "run1"), lookback=wide)
    result = export.export_result(run)
    n_new = result.filter(F.col("selection") == "new").count()
    assert n_new > 100
    assert sorted(run.feed_paths) == sorted(export.FEEDS)
    feeds = export.feeds_for(t, run.due)
    for name, path in run.feed_paths.items():
        assert os.path.basename(path) == export.feed_file_name(as_of, name)
        parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
        text = b"".join(open(os.path.join(path, p), "rb").read() for p in parts).decode("cp1251")
        assert text.endswith("\r\n")
        if name != "Headers":  # header comments may hold line breaks, which the unquoted format keeps
            assert text.count("\r\n") == feeds[name].count()
        if name == "Products":
            keys = [(f[1], int(f[0])) for f in (line.split(";") for line in text.split("\r\n")[:-1])]
            assert keys == sorted(keys)
    stamped = spark.read.parquet(run.orders_snapshot)
    assert stamped.count() == t("crm_orders").count()
    new_ids = result.filter(F.col("selection") == "new").select(F.col("order_id").alias("id"))
    assert stamped.join(new_ids, "id", "left_semi").filter(F.col("unload_date") == ex.ntz(as_of)).count() == n_new

    again_dir = _tables_with(str(tmp_path / "tables2"), sf001, {"crm_orders": run.orders_snapshot})
    rerun = export.run_export(spark, again_dir, as_of, str(tmp_path / "run2"), lookback=wide)
    assert export.export_result(rerun).filter(F.col("selection") == "new").count() == 0


def test_no_due_order_writes_nothing(spark, sf001, tmp_path):
    from datetime import datetime

    run = export.run_export(spark, sf001, datetime(2020, 1, 1), str(tmp_path / "run"))
    assert run.feed_paths == {} and run.orders_snapshot is None
    assert not os.path.exists(tmp_path / "run")


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from crmflow.__main__ import main

    out = str(tmp_path / "due")
    main(["due_orders", sf001, "--as-of", "2024-02-01T12:00:00", "--out", out])
    from datetime import datetime

    want = ex.due_orders(Tables(spark, sf001)("crm_orders"), Tables(spark, sf001)("ref_codes"), datetime(2024, 2, 1, 12))
    assert sorted(spark.read.parquet(out).collect()) == sorted(want.collect())
