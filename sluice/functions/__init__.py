"""Column expressions shared by the jobs. All are built-in Spark SQL
functions, so they run inside whole-stage code generation."""

from sluice.functions.dates import (
    extract_year,
    format_date,
    month_start,
    strict_date,
    utc_date,
    whole_days_between,
)
from sluice.functions.text import (
    csv_field_count,
    csv_fields,
    digits_text,
    is_blank,
    trim_upper,
)
from sluice.functions.casting import cast_to_schema, scale_column

__all__ = [
    "cast_to_schema",
    "csv_field_count",
    "csv_fields",
    "digits_text",
    "extract_year",
    "format_date",
    "is_blank",
    "month_start",
    "scale_column",
    "strict_date",
    "trim_upper",
    "utc_date",
    "whole_days_between",
]
