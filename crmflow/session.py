"""Session helpers: where jobs put what they write, and how tables are read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder this session writes snapshots and logs under.

    That is ``spark.checkpoint.dir``, else the folder set with
    ``SparkContext.setCheckpointDir``.  On a cluster one of them must name
    storage that every executor can reach.  A local session that has neither
    gets a private folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crmflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or reuse one."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one Parquet table of the CRM, optionally only some columns.

    Selecting the columns right at the scan lets Parquet read only those
    column chunks; filters written later are pushed into the same scan.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


class Tables:
    """The CRM tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def __call__(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.dir, name, columns)

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}.parquet"


def materialize(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh run folder and read it back.

    This cuts lineage like ``DataFrame.checkpoint()`` and survives lost
    executors, and unlike a checkpoint the result carries file-size
    statistics, so the planner can broadcast it when it is small.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)
