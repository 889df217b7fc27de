"""Checks on landed files before any job reads them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from crmflow.functions.names import valid_dates_in, valid_times_in
from crmflow.sources.archives import archive_is_readable
from crmflow.sources.buyers_xml import CONTROL_ESCAPE, document_is_well_formed
from crmflow.sources.landed import CATALOGS, FILES, PRODUCTS


def _container_ok(folder: str, content: bytes | None) -> bool:
    if content is None:
        return False
    if folder == CATALOGS:
        return archive_is_readable(content)
    if folder == FILES:
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            return False
        return document_is_well_formed(text.replace(CONTROL_ESCAPE, ""))
    return False


def _readable_batch(folder: pd.Series, content: pd.Series) -> pd.Series:
    return pd.Series([_container_ok(f, c) for f, c in zip(folder, content)], dtype=bool)


def container_readable(folder, content):
    """Archives must open and every member decompress; XML must be well-formed once cleaned (Arrow-batched)."""
    return pandas_udf(_readable_batch, "boolean")(folder, content)


def landed_file_checks(landed: DataFrame) -> DataFrame:
    """``size_ok``, ``readable``, ``dated`` and ``ok`` for every landed file.

    Text files are checked with Spark's own UTF-8 validation; only archives
    and XML documents go through Python (other rows send it no content).
    """
    folder = F.col("folder")
    size_ok = F.col("n_bytes") == F.octet_length("content")
    readable = (
        F.when(folder == PRODUCTS, F.is_valid_utf8(F.col("content").cast("string")))
        .when(folder.isin(CATALOGS, FILES),
              container_readable(folder, F.when(folder.isin(CATALOGS, FILES), F.col("content"))))
        .otherwise(F.lit(False))
    )
    dated = (
        F.when(folder == PRODUCTS, F.size(valid_times_in(F.col("file_name"))) > 0)
        .when(folder == CATALOGS, F.size(valid_dates_in(F.col("file_name"))) > 0)
        .when(folder == FILES, F.lit(True))
        .otherwise(F.lit(False))
    )
    out = landed.select("file_id", "folder", "file_name", size_ok.alias("size_ok"), readable.alias("readable"),
                        dated.alias("dated"))
    return out.withColumn("ok", F.col("size_ok") & F.col("readable") & F.col("dated"))
