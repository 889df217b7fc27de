"""Writing: table snapshots, the run log and Windows-1251 partner feeds.

Parquet tables are never updated in place.  A job writes the *next snapshot*
of a table to a new folder and leaves its input untouched; a failed job
therefore leaves the previous snapshot as it was, which stands in for a
rolled-back transaction.
"""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

FEED_CHARSET = "windows-1251"
FEED_LINE_END = "\r\n"


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a full table snapshot to a new folder; refuses to overwrite anything."""
    df.write.mode("errorifexists").parquet(path)
    return path


def append_run_log(spark: SparkSession, log_path: str, job: str, message: str) -> None:
    """Append one ``(job, message, logged_at)`` row: an error text, ``ok``, a count or a list of paths."""
    row = [(job, message, datetime.now().replace(tzinfo=None))]
    spark.createDataFrame(row, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def join_parts(spark: SparkSession, folder: str, path: str) -> None:
    """Copy the part files of ``folder``, in name order, into one new file; refuses to overwrite.

    The bytes pass in small blocks, so the size of the file does not matter.
    """
    hadoop = spark._jvm.org.apache.hadoop
    source, target = hadoop.fs.Path(folder), hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    store = source.getFileSystem(conf)
    parts = sorted(f.getPath().getName() for f in store.listStatus(source) if f.getPath().getName().startswith("part-"))
    out = target.getFileSystem(conf).create(target, False)
    try:
        for name in parts:
            part = store.open(hadoop.fs.Path(source, name))
            try:
                hadoop.io.IOUtils.copyBytes(part, out, 1 << 16, False)
            finally:
                part.close()
    finally:
        out.close()


@contextmanager
def legacy_charsets(spark: SparkSession):
    """Let ``encode``/``decode`` use Java charsets such as Windows-1251 while the block runs.

    Characters the charset cannot hold become '?'.  The previous settings are
    restored afterwards.
    """
    keys = {"spark.sql.legacy.javaCharsets": "true", "spark.sql.legacy.codingErrorAction": "true"}
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def write_feed(lines: DataFrame, path: str, sort_by: list[str] | None, charset: str = FEED_CHARSET,
               mode: str = "errorifexists") -> str:
    """Write feed records as headerless text in ``charset`` with CRLF line ends.

    ``lines`` has a ``line`` column.  Records are range-sorted by
    ``sort_by`` (a unique key last, so a hot value is split over several
    parts); the part files, read in name order, keep the sort order and the
    write stays parallel.  ``sort_by=None`` writes ``lines`` in the order it
    already has.
    """
    spark = lines.sparkSession
    with legacy_charsets(spark):
        ordered = lines.orderBy(*sort_by) if sort_by else lines
        encoded = ordered.select(F.encode("line", charset).cast("string").alias("value"))
        encoded.write.mode(mode).option("lineSep", FEED_LINE_END).text(path)
    return path
