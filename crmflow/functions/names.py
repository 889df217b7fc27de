"""Dates and times written into landed file names.

Partners name files by the time they were cut: order-line files as
``yyyy-MM-dd_HH-mm-ss`` + ``Products.csv`` and catalog archives as
``RUSH_Catalogs_yyyy_MM_dd.zip``.  A name may carry several such texts or an
impossible one (30 February, month 13, hour 24); only valid calendar values
count, and the greatest wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-width look-ahead, so overlapping candidates are all seen.
TIME_CANDIDATES = r"(?=([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}))"
DATE_CANDIDATES = r"(?=([0-9]{4}_[0-9]{2}_[0-9]{2}))"


def _part(s: Column, start: int, length: int) -> Column:
    return F.substring(s, start, length).cast("int")


def valid_times_in(name: Column) -> Column:
    """All valid ``yyyy-MM-dd_HH-mm-ss`` times in ``name`` as TIMESTAMP_NTZ values."""
    found = F.regexp_extract_all(name, F.lit(TIME_CANDIDATES), 1)
    parsed = F.transform(
        F.filter(found, lambda s: _part(s, 18, 2) < 60),  # second 60 would roll over into the next minute
        lambda s: F.try_make_timestamp_ntz(
            _part(s, 1, 4), _part(s, 6, 2), _part(s, 9, 2), _part(s, 12, 2), _part(s, 15, 2), _part(s, 18, 2)
        ),
    )
    return F.filter(parsed, lambda t: t.isNotNull())


def valid_dates_in(name: Column) -> Column:
    """All valid ``yyyy_MM_dd`` dates in ``name`` as DATE values."""
    found = F.regexp_extract_all(name, F.lit(DATE_CANDIDATES), 1)
    parsed = F.transform(
        found,
        lambda s: F.try_make_timestamp_ntz(_part(s, 1, 4), _part(s, 6, 2), _part(s, 9, 2), F.lit(0), F.lit(0), F.lit(0)),
    )
    return F.transform(F.filter(parsed, lambda t: t.isNotNull()), lambda t: t.cast("date"))


def line_file_name_time(name: Column) -> Column:
    """Greatest valid time in an order-line file name, or null."""
    return F.array_max(valid_times_in(name))


def catalog_name_date(name: Column) -> Column:
    """Greatest valid date in a catalog file name, or null."""
    return F.array_max(valid_dates_in(name))


def format_line_file_name(t: Column) -> Column:
    """The order-line file name rebuilt from its time."""
    text = F.translate(F.substring(t.cast("timestamp_ntz").cast("string"), 1, 19), " :", "_-")
    return F.concat(text, F.lit("Products.csv"))


def format_catalog_archive_name(d: Column) -> Column:
    """The catalog archive name rebuilt from its date."""
    return F.concat(F.lit("RUSH_Catalogs_"), F.date_format(d, "yyyy_MM_dd"), F.lit(".zip"))
