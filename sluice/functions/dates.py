"""Date and time expressions.

Calendar fields are computed in the session time zone; the jobs set it to
UTC (``sluice.session.use_utc``) because the tables hold UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """Text in exact ``yyyy-MM-dd`` form naming a real day, else null.

    Other formats, impossible days, padding, empty text and 'NULL' all give
    null; nothing raises, so one bad value never fails a job.
    """
    c = _col(c)
    return F.when(
        (F.length(c) == 10) & c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd")
    )


def utc_date(c: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down, as int."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def format_date(c: Column | str, pattern: str = "yyyy") -> Column:
    """Format a date as text; ``yyyy`` gives the year as a string."""
    return F.date_format(_col(c), pattern)


def extract_year(c: Column | str) -> Column:
    """The year of a date as an integer."""
    return F.year(_col(c))
