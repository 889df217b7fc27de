"""ZIP archives held in a binary column, unpacked on the executors.

Spark has no ZIP codec for whole archives, so this is the one place Python
runs per row: ``mapInPandas`` opens each archive in memory with ``zipfile``
and emits one row per member.  Archives are independent, so the work spreads
over as many tasks as there are partitions of archives.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_COLUMNS = ["archive_id", "archive_name", "member", "n_bytes", "top_level"]
MEMBER_SCHEMA = "archive_id bigint, archive_name string, member string, n_bytes bigint, top_level boolean"
FEED_COLUMNS = ["archive_id", "archive_name", "feed", "member", "text"]
FEED_SCHEMA = "archive_id bigint, archive_name string, feed string, member string, text string"
# What zipfile raises for files that are no archive, damaged, encrypted or packed in a way it does not know.
UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, OSError, EOFError, ValueError, RuntimeError)


def list_members(content: bytes) -> list[tuple[str, int, bool]] | None:
    """Path, size and whether it is at the top level for every file member; None if this is no ZIP archive."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            return [(i.filename, i.file_size, "/" not in i.filename) for i in z.infolist() if not i.is_dir()]
    except UNREADABLE:
        return None


def read_feeds(content: bytes, tokens: list[str], charset: str) -> dict[str, tuple[str, str]] | None:
    """The winning member of each feed and its text; None unless every member decompresses with a good checksum.

    A top-level member belongs to a feed when its name holds the feed's token;
    of several the greatest name wins.  Only one other member is held at a time.
    """
    found: dict[str, tuple[str, str]] = {}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for info in z.infolist():
                data = z.read(info)
                if info.is_dir() or "/" in info.filename:
                    continue
                for token in tokens:
                    if token in info.filename and info.filename >= found.get(token, ("",))[0]:
                        found[token] = (info.filename, data.decode(charset, errors="replace"))
    except UNREADABLE:
        return None
    return found


def archive_is_readable(content: bytes) -> bool:
    """True when ``content`` is a ZIP whose every member decompresses with a good checksum."""
    return read_feeds(content, [], "utf-8") is not None


def explode_archives(files: DataFrame) -> DataFrame:
    """One row per file member of every ZIP in ``files`` (``file_id, file_name, content``); only its directory is read."""
    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(fid, name, *m) for fid, name, content in zip(batch["file_id"], batch["file_name"], batch["content"])
                    for m in list_members(content) or ()]
            yield pd.DataFrame(rows, columns=MEMBER_COLUMNS)

    return files.select("file_id", "file_name", "content").mapInPandas(members, MEMBER_SCHEMA)


def explode_feeds(files: DataFrame, tokens: list[str], charset: str) -> DataFrame:
    """One row per feed of every readable archive in ``files``, with the winning member and its text.

    An archive that is not readable gives one row with a null ``feed``.
    """
    def feeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One output frame per archive, so only one archive's texts are held at a time.
        for batch in batches:
            for fid, name, content in zip(batch["file_id"], batch["file_name"], batch["content"]):
                found = read_feeds(content, tokens, charset)
                rows = [(fid, name, None, None, None)] if found is None else [(fid, name, f, *m) for f, m in found.items()]
                yield pd.DataFrame(rows, columns=FEED_COLUMNS)

    return files.select("file_id", "file_name", "content").mapInPandas(feeds, FEED_SCHEMA)


def unzip_archives(catalog_files: DataFrame) -> DataFrame:
    """``(archive_id, archive_name, member, n_bytes, top_level)`` of every readable archive."""
    return explode_archives(catalog_files)


def member_lines(members: DataFrame) -> DataFrame:
    """Split member text at CRLF or LF into numbered lines; empty lines are dropped after numbering.

    A row without text stays as one row without a line.
    """
    from crmflow.functions.text import split_fields, split_lines

    exploded = members.select("*", F.posexplode_outer(split_lines(F.col("text"))).alias("pos", "line")).drop("text")
    kept = exploded.filter((F.col("line") != "") | F.col("feed").isNull())
    return kept.withColumn("line_no", (F.col("pos") + 1).cast("int")).withColumn(
        "fields", split_fields(F.col("line"))
    ).drop("pos", "line")
