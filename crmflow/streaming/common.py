"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

LANDED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

DEFAULT_TRIGGER = {"processingTime": "5 minutes"}


@dataclass
class StreamSource:
    """A folder of Parquet files that grows as rows land; ``pattern`` picks the files of one table."""

    folder: str
    pattern: str = "*.parquet"
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", self.pattern)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.folder)


def table_source(tables_dir: str, name: str) -> StreamSource:
    """A table of ``tables_dir`` as a stream, whether it is one Parquet file or a folder of them.

    The stream reader takes a plain path for a folder only; a pattern, here one
    that fits just the table's own name, may stand for either.
    """
    return StreamSource(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}"


# After so many batches their rows are also written as one folder, so that later batches open few.
COMPACT_EVERY = 100


def earlier_batches(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """The rows that all batches before ``batch_id`` have written to ``folder``.

    Every hundredth batch first writes the rows of all batches before it as one
    folder beside ``folder``.  A replayed batch writes the same rows again.
    """
    start = batch_id // COMPACT_EVERY * COMPACT_EVERY

    def read(first: int, last: int) -> DataFrame:
        paths = [batch_path(folder, i) for i in range(first, last)]
        if first:
            paths.append(f"{folder}_compact/until={first}")
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    if start and start == batch_id:
        read(start - COMPACT_EVERY, start).write.mode("overwrite").parquet(f"{folder}_compact/until={start}")
    return read(start, batch_id)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batch folders under ``folder``; an empty frame when no batch wrote any."""
    try:
        return spark.read.parquet(folder)
    except Exception as err:  # an empty output folder has no files to infer a schema from
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


@dataclass
class LandingFolderSource:
    """Raw partner files dropped under ``root/<folder>/``, read as a stream of landed-file rows.

    Each new file becomes one row shaped like the ``landed_files`` table:
    the id is a hash of the path, the landing time the file's modification
    time.  Files are never moved or deleted; the checkpoint remembers which
    were read.
    """

    root: str
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        from pyspark.sql import functions as F

        reader = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
                  .schema("path string, modificationTime timestamp, length bigint, content binary"))
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        parts = F.split(F.col("path"), "/")
        return reader.load(self.root).select(
            F.xxhash64("path").alias("file_id"),
            F.element_at(parts, -2).alias("folder"),
            F.element_at(parts, -1).alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
            F.col("length").alias("n_bytes"),
            "content",
        )
