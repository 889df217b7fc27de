"""Physical plans: no Cartesian products, and Python runs only where ZIP or XML must be read."""

import contextlib
import io
import os

import pytest

from crmflow.__main__ import find_jobs

JOBS = find_jobs()

# Jobs whose plans may run Python on the executors: they open ZIP archives or parse XML.
PYTHON_JOBS = {
    "landed_file_checks", "unzip_archives", "route_catalog_members", "catalog_backfill", "unknown_cities",
    "approx_distinct_buyers_per_city",
}
PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", sorted(JOBS))
def test_plan_shape(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(JOBS[job](spark, folder))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if job not in PYTHON_JOBS:
        assert not any(node in plan for node in PYTHON_NODES), job
