"""Text expressions: CSV field splitting, digit text, normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote handling of the CSV files we read: double quotes, doubled inside a
# quoted field to escape them.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_fields(line: Column | str, names: Sequence[str]) -> Column:
    """Split one CSV line into a struct of string fields.

    Commas inside double quotes do not split, the quotes are removed, empty
    fields and missing trailing fields are null, extra fields are ignored.
    """
    ddl = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    return F.from_csv(_col(line), ddl, CSV_OPTIONS)


def csv_field_count(line: Column | str) -> Column:
    """Number of fields of a CSV line, splitting on commas outside quotes."""
    unquoted = F.regexp_replace(_col(line), r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def digits_text(c: Column | str) -> Column:
    """A whole number as its decimal digits, or null."""
    return _col(c).cast("string")


def trim_upper(c: Column | str) -> Column:
    """Text trimmed of surrounding spaces and upper-cased."""
    return F.upper(F.trim(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True for null or text that is empty after trimming."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")
