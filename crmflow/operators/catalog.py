"""Catalog archives: route members to the five partner feeds and stage their rows.

An archive ``RUSH_Catalogs_yyyy_MM_dd.zip`` holds one member per feed; a
member belongs to a feed when its name contains the feed's token
(case-sensitively).  Only top-level members count, and of several members of
one feed the greatest name wins.  The feeds' columns are undocumented, so
rows are staged raw: Windows-1251 text split into numbered lines and
';'-separated fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.functions.names import catalog_name_date
from crmflow.sources.archives import explode_feeds, member_lines

# The five feed tokens a catalog member name can carry.
FEED_TOKENS = ["RUSH_Buyers", "RUSH_InActivCards", "RUSH_Ours", "RUSH_Prods", "RUSH_Schedule"]
CATALOG_CHARSET = "cp1251"


def route_members(members: DataFrame, tokens: list[str] = FEED_TOKENS) -> DataFrame:
    """``(archive_id, archive_name, feed, member)``: the winning top-level member per archive and feed."""
    feeds = F.array_compact(F.array(*[F.when(F.col("member").contains(tok), F.lit(tok)) for tok in tokens]))
    routed = members.filter(F.col("top_level")).select("archive_id", "archive_name", "member", F.explode(feeds).alias("feed"))
    return routed.groupBy("archive_id", "archive_name", "feed").agg(F.max("member").alias("member"))


def read_archives(archives: DataFrame, tokens: list[str] = FEED_TOKENS, charset: str = CATALOG_CHARSET) -> DataFrame:
    """Staged rows of ``archives`` (``file_id, file_name, content``), and a row with a null feed for each unreadable one.

    Each archive is unpacked once, and its winning members' lines are the only
    text that leaves the reader.
    """
    rows = member_lines(explode_feeds(archives, tokens, charset))
    return rows.select("archive_id", "archive_name", catalog_name_date(F.col("archive_name")).alias("archive_date"),
                       "feed", "member", "line_no", "fields")


def stage_archives(archives: DataFrame, tokens: list[str] = FEED_TOKENS, charset: str = CATALOG_CHARSET) -> DataFrame:
    """Staged rows of every readable archive in ``archives``."""
    return read_archives(archives, tokens, charset).filter(F.col("feed").isNotNull())
