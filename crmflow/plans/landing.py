"""Take partner files from a drop folder into the table of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.session import materialize, new_run_folder

#: Local files are read without looking for checksum files beside them, which fails on names with a colon.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
LANDED_SCHEMA = "file_id long, folder string, file_name string, landed_at timestamp_ntz, n_bytes long, content binary"
SAME_FILE = ["folder", "file_name", "n_bytes", "landed_at"]


class DropFolder:
    """A folder whose subfolders partners drop files into, on any store that Spark can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.hadoop = spark, root, spark._jvm.org.apache.hadoop
        self.conf = self.hadoop.conf.Configuration(spark._jsc.hadoopConfiguration())
        for key, value in PLAIN_LOCAL_FILES.items():
            self.conf.set(key, value)
        self.store = self.hadoop.fs.Path(root).getFileSystem(self.conf)

    def files(self) -> DataFrame:
        """``SAME_FILE`` and ``path`` of every file.  Only names, sizes and times pass through the driver, which lists them."""
        rows = []
        for folder in self.store.listStatus(self.hadoop.fs.Path(self.root)):
            for status in self.store.listStatus(folder.getPath()) if folder.isDirectory() else ():
                if status.isFile():
                    path = status.getPath()
                    rows.append((folder.getPath().getName(), path.getName(), status.getLen(), status.getModificationTime(), path.toString()))
        listed = self.spark.createDataFrame(rows, "folder string, file_name string, n_bytes long, modified long, path string")
        return listed.withColumn("landed_at", F.timestamp_millis("modified").cast("timestamp_ntz"))

    def read(self, files: DataFrame, copies: str) -> DataFrame:
        """Add ``content`` to rows of :meth:`files`.

        Spark's readers skip empty files and names that start with '.' or '_'.
        Such files are few; the driver copies each, as a stream, under a plain
        name into the folder ``copies``, from which executors read it.
        """
        skipped = F.col("file_name").rlike("^[._]") | F.col("folder").rlike("^[._]")
        plain, empty = files.filter(~skipped & (F.col("n_bytes") > 0)), files.filter("n_bytes = 0")
        found = empty.withColumn("content", F.lit(b""))
        oldest = plain.agg(F.min("modified")).first()[0]
        if oldest is not None:  # the reader opens no file older than the oldest new one
            contents = self.spark.read.format("binaryFile").options(recursiveFileLookup=True, **PLAIN_LOCAL_FILES).load(self.root)
            contents = contents.filter(F.col("modificationTime") >= F.timestamp_millis(F.lit(oldest))).select("path", "content")
            found = found.unionByName(plain.join(contents, "path"))
        copied = []
        for row in files.filter(skipped & (F.col("n_bytes") > 0)).select("path").collect():
            copy = self.hadoop.fs.Path(f"{copies}/{len(copied)}")
            self.hadoop.fs.FileUtil.copy(self.store, self.hadoop.fs.Path(row.path), copy.getFileSystem(self.conf), copy, False, self.conf)
            copied.append((row.path, str(len(copied))))
        if copied:
            contents = self.spark.read.format("binaryFile").load(copies).select(F.element_at(F.split("path", "/"), -1).alias("copy"), "content")
            copied = self.spark.createDataFrame(copied, "path string, copy string")
            found = found.unionByName(files.join(copied, "path").join(contents, "copy").drop("copy"))
        return found


def land_files(spark: SparkSession, root: str, landed_path: str) -> DataFrame:
    """Append every new file at ``root/<folder>/<name>`` to the Parquet table ``landed_path``, whole and once.

    A file is new if the table has none of its folder, name, size and time, and
    if its bytes differ from the last file landed under that name.  ``file_id``
    is a hash of all of these, and rows are added in one commit, so a failed run
    can be repeated.  ``landed_at`` is the file's modification time in the
    session's time zone.  Dropped files are only read.  One run at a time may
    write to a table.  Returns the rows that this run has added.
    """
    table = spark._jvm.org.apache.hadoop.fs.Path(landed_path)
    exists = table.getFileSystem(spark._jsc.hadoopConfiguration()).exists(table)
    landed = spark.read.schema(LANDED_SCHEMA).parquet(landed_path) if exists else spark.createDataFrame([], LANDED_SCHEMA)

    folder = DropFolder(spark, root)
    unseen = materialize(folder.files().join(landed.select(*SAME_FILE), SAME_FILE, "left_anti"), "land_files", "unseen")
    new = folder.read(unseen, new_run_folder(spark, "land_files") + "/copies").withColumn("digest", F.sha2("content", 256))
    new = materialize(new, "land_files", "new")
    # Only files whose name has come before are read again from the table.
    last = (landed.join(new.select("folder", "file_name").distinct(), ["folder", "file_name"], "left_semi")
            .groupBy("folder", "file_name").agg(F.max(F.struct("landed_at", "file_id", F.sha2("content", 256).alias("digest"))).alias("last"))
            .select("folder", "file_name", F.col("last.digest").alias("digest")))
    added = new.join(last, ["folder", "file_name", "digest"], "left_anti").select(
        F.xxhash64("folder", "file_name", "landed_at", "digest").alias("file_id"), *SAME_FILE[:2], "landed_at", "n_bytes", "content")
    added = materialize(added, "land_files", "added")
    added.write.mode("append").parquet(landed_path)
    return added
