"""Jobs find a folder to write to on any session, and text never depends on the session's time zone."""

import os
import subprocess
import sys
from datetime import datetime

from pyspark.sql import functions as F

from crmflow.functions.names import format_line_file_name, line_file_name_time
from crmflow.functions.render import render_value
from crmflow.functions.text import is_decimal_text, is_integer_text

PLAIN_SESSION = """
import sys
from pyspark.sql import SparkSession
from crmflow.session import materialize, work_root
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
if sys.argv[1]:
    spark.sparkContext.setCheckpointDir(sys.argv[1])
assert materialize(spark.range(3), "job", "rows").count() == 3
assert work_root(spark) == work_root(spark)
print("root", work_root(spark))
"""


def test_sessions_without_a_configured_folder(tmp_path):
    (tmp_path / "conf").mkdir()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": root}
    for folder in ("", str(tmp_path / "own")):
        done = subprocess.run([sys.executable, "-c", PLAIN_SESSION, folder], env=env, capture_output=True, text=True, timeout=300)
        assert done.returncode == 0, done.stderr[-2000:]
        assert folder in done.stdout.split("root ")[1]


def test_times_are_the_same_in_every_zone(spark):
    rows = spark.createDataFrame([(datetime(2024, 3, 31, 3, 30, 5),), (None,)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/Kyiv"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = [tuple(r) for r in rows.select(render_value(F.col("t"), rows.schema["t"].dataType), format_line_file_name(F.col("t"))).collect()]
            assert got == [("31.03.2024 3:30:05", "2024-03-31_03-30-05Products.csv"), ("01.01.0001 0:00:00", None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_second_sixty_and_trailing_line_ends(spark):
    names = spark.createDataFrame([("2024-01-01_10-00-60Products.csv",), ("2024-01-01_10-00-59Products.csv",)], "name string")
    assert [r[0] for r in names.select(line_file_name_time(F.col("name"))).collect()] == [None, datetime(2024, 1, 1, 10, 0, 59)]
    texts = spark.createDataFrame([("5",), ("5\r",), ("5\n",), ("-1,5",)], "x string")
    got = texts.select(is_integer_text(F.col("x")), is_decimal_text(F.col("x"))).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (False, False), (False, True)]
