"""Text rules: business-key comparison, line and field splitting, number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Optional sign, digits, at most one ',' or '.' decimal mark, at least one digit.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)\z"
BOM = "\ufeff"


def norm_key(c: Column | str) -> Column:
    """Business keys compare ignoring case and trailing spaces (leading spaces count)."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def split_lines(text: Column) -> Column:
    """Split text at CRLF or LF.

    One leading byte-order mark is dropped, and the empty piece after a final
    line break is not a line (so empty text has no lines); other empty lines
    stay, in file order.
    """
    no_bom = F.when(F.startswith(text, F.lit(BOM)), F.substring(text, 2, 2147483647)).otherwise(text)
    pieces = F.split(no_bom, r"\r?\n", -1)
    return F.when(
        F.element_at(pieces, -1) == F.lit(""), F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)


def split_fields(line: Column) -> Column:
    """Split a line at every ';', keeping empty fields (trailing ones too); no quoting."""
    return F.split(line, ";", -1)


def is_integer_text(c: Column) -> Column:
    return F.coalesce(c.rlike(INTEGER_PATTERN), F.lit(False))


def is_decimal_text(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal_text(c: Column) -> Column:
    """Parse a number written with ',' or '.' as the decimal mark; null when it is not one."""
    return F.when(is_decimal_text(c), F.regexp_replace(c, ",", ".").try_cast("double"))
