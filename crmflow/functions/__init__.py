"""Column expressions shared by the operators (all built-in Spark functions)."""

from crmflow.functions.text import (
    is_decimal_text,
    is_integer_text,
    norm_key,
    parse_decimal_text,
    split_fields,
    split_lines,
)
from crmflow.functions.names import catalog_name_date, line_file_name_time, valid_dates_in, valid_times_in
from crmflow.functions.render import render_line, render_value

__all__ = [
    "catalog_name_date",
    "is_decimal_text",
    "is_integer_text",
    "line_file_name_time",
    "norm_key",
    "parse_decimal_text",
    "render_line",
    "render_value",
    "split_fields",
    "split_lines",
    "valid_dates_in",
    "valid_times_in",
]
