"""Landed partner files: the manifest, choosing the newest file, and splitting lines.

Partners drop whole files into three folders: ``Products`` (order-line
updates), ``Catalogs`` (dated ZIP archives) and ``Files`` (buyer XML).  A
landed file is a row ``(file_id, folder, file_name, landed_at, n_bytes,
content)``; ``landed_from_folder`` builds the same rows from a directory tree
with Spark's ``binaryFile`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmflow.functions.names import (
    catalog_name_date,
    format_catalog_archive_name,
    format_line_file_name,
    line_file_name_time,
)
from crmflow.functions.text import split_fields, split_lines

PRODUCTS = "Products"
CATALOGS = "Catalogs"
FILES = "Files"


def landed_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """Landed-file rows for every file under ``root/<folder>/``, read in parallel.

    The id is a hash of the path; the landing time is the file's modification
    time.  Each file is one row, so a single file must fit in one task.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    parts = F.split(F.col("path"), "/")
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.element_at(parts, -2).alias("folder"),
        F.element_at(parts, -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("length").alias("n_bytes"),
        "content",
    )


def name_time(folder, file_name):
    """The time a file's name carries: a full time for order-line files, a date (at midnight) for catalogs."""
    return (
        F.when(folder == F.lit(PRODUCTS), line_file_name_time(file_name))
        .when(folder == F.lit(CATALOGS), catalog_name_date(file_name).cast("timestamp_ntz"))
    )


def file_manifest(landed: DataFrame) -> DataFrame:
    """Every landed file without its content, with the time carried by its name."""
    return landed.select(
        "file_id", "folder", "file_name", "landed_at", "n_bytes",
        name_time(F.col("folder"), F.col("file_name")).alias("name_time"),
    )


def latest_line_file(landed: DataFrame) -> DataFrame:
    """``(latest_time, file_name, present)``: the newest time in any ``Products`` name and the name rebuilt from it.

    The rebuilt name need not exist (``present`` tells); no valid time gives no row.
    """
    names = landed.filter(F.col("folder") == PRODUCTS).select("file_name")
    latest = names.agg(F.max(line_file_name_time(F.col("file_name"))).alias("latest_time")).filter(
        F.col("latest_time").isNotNull()
    )
    return _with_presence(latest.withColumn("file_name", format_line_file_name(F.col("latest_time"))), names)


def latest_catalog_archive(landed: DataFrame) -> DataFrame:
    """``(latest_date, archive_name, present)`` for the ``Catalogs`` folder, archives or not."""
    names = landed.filter(F.col("folder") == CATALOGS).select("file_name")
    latest = names.agg(F.max(catalog_name_date(F.col("file_name"))).alias("latest_date")).filter(
        F.col("latest_date").isNotNull()
    )
    built = latest.withColumn("file_name", format_catalog_archive_name(F.col("latest_date")))
    return _with_presence(built, names).withColumnRenamed("file_name", "archive_name")


def _with_presence(latest: DataFrame, names: DataFrame) -> DataFrame:
    present = names.distinct().withColumn("present", F.lit(True))
    return latest.join(present, "file_name", "left").select(
        *[c for c in latest.columns], F.coalesce("present", F.lit(False)).alias("present")
    )


def pick_named_file(landed: DataFrame, folder: str, chosen: DataFrame, name_col: str = "file_name") -> DataFrame:
    """The landed file named as ``chosen`` says; of several, the latest landed, then the greatest id.

    Choosing a single file is the point here, so the top-1 is the feature.
    """
    files = landed.filter(F.col("folder") == folder)
    named = files.join(chosen.select(F.col(name_col).alias("file_name")), "file_name", "left_semi")
    return named.orderBy(F.col("landed_at").desc(), F.col("file_id").desc()).limit(1)


def decode_utf8(content) -> object:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD rather than failing the job."""
    return F.make_valid_utf8(content.cast("string"))


def read_line_file(files: DataFrame) -> DataFrame:
    """``(file_id, line_no, n_fields, fields)`` for every line of every file, in file order.

    Lines are numbered from 1 before anything is dropped; empty lines stay
    (their only field is ``''``).  Each file is split inside the task that
    holds it; the rows spread out at the next shuffle.
    """
    text = decode_utf8(F.col("content"))
    exploded = files.select("file_id", F.posexplode(split_lines(text)).alias("pos", "line"))
    fields = split_fields(F.col("line"))
    return exploded.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("line_no"), F.size(fields).cast("int").alias("n_fields"),
        fields.alias("fields"),
    )


def line_files(landed: DataFrame) -> DataFrame:
    return landed.filter(F.col("folder") == PRODUCTS)


def read_line_files_split(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``read_line_file`` for files in a folder, without holding any file in one task.

    The text source splits each file into blocks that are read in parallel;
    each line keeps its block and its position in the block's partition.  A
    small aggregate counts the lines of every block, a running sum over the
    blocks of a file gives each block's first line number, and that table is
    joined back, so line numbers are exact file positions however large a
    file is.  ``file_id`` is the hash of the path, as in ``landed_from_folder``.
    Lines end at LF; a CR before it is dropped, and one leading byte-order
    mark is skipped by the reader.
    """
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.regexp_replace(F.make_valid_utf8(F.col("value")), r"\r$", "").alias("line"),
    )
    from crmflow.session import materialize

    # Positions come from the read itself, so they are fixed once, before any re-use.
    raw = materialize(raw, "read_line_files_split", "lines")
    blocks = raw.groupBy("file_id", "block").agg(F.count("*").alias("n"), F.min("pos").alias("first_pos"))
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    lines = raw.join(blocks.select("file_id", "block", "offset", "first_pos"), ["file_id", "block"])
    fields = split_fields(F.col("line"))
    return lines.select(
        "file_id", (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).cast("int").alias("line_no"),
        F.size(fields).cast("int").alias("n_fields"), fields.alias("fields"),
    )
