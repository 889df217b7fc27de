"""Partner feed text: how each value of a feed record is written.

Feeds are headerless, unquoted and ';'-separated.  Text goes as is and null
text is empty; numbers use a decimal comma, at most four decimals (rounded
half away from zero), no trailing zeros and no grouping, and null reads as
``0``; times are ``dd.MM.yyyy H:mm:ss`` and a null time is the year-one
minimum.  Values holding ';' or a line break are written unchanged, as the
partner expects; ``operators.export.feed_field_violations`` finds them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TIME_TEXT = "01.01.0001 0:00:00"
FEED_SEPARATOR = ";"


def render_double(c: Column) -> Column:
    # A four-decimal fixed text always has a '.', so trimming zeros then the
    # mark leaves the integer part intact ("10.0000" -> "10").
    fixed = F.round(c, 4).try_cast("decimal(38,4)").cast("string")
    trimmed = F.rtrim(F.rtrim(fixed, F.lit("0")), F.lit("."))
    text = F.when(trimmed == F.lit("-0"), F.lit("0")).otherwise(trimmed)
    return F.coalesce(F.translate(text, ".", ","), F.lit("0"))


def render_time(c: Column) -> Column:
    """``dd.MM.yyyy H:mm:ss``, taken from the value's own digits: no time zone can shift it."""
    text = c.cast("timestamp_ntz").cast("string")
    day = F.concat_ws(".", F.substring(text, 9, 2), F.substring(text, 6, 2), F.substring(text, 1, 4))
    return F.concat(day, F.lit(" "), F.substring(text, 12, 2).cast("int").cast("string"), F.substring(text, 14, 6))


def render_value(c: Column, dtype: T.DataType) -> Column:
    """Feed text of one value of type ``dtype``."""
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return render_double(c.cast("double"))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.coalesce(c.cast("string"), F.lit("0"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.coalesce(render_time(c), F.lit(NULL_TIME_TEXT))
    return F.coalesce(c.cast("string"), F.lit(""))


def render_line(df_schema: T.StructType, columns: list[str]) -> Column:
    """One feed record: the listed columns rendered and joined with ';'."""
    fields = {f.name: f.dataType for f in df_schema.fields}
    parts = [render_value(F.col(name), fields[name]) for name in columns]
    return F.array_join(F.array(*parts), FEED_SEPARATOR)
