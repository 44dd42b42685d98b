"""Date and time expressions: months, time-of-day removal, ledger time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-first ledger time text: month/day/year hour:minute, one or two digits
# for month, day and hour, four-digit year, two-digit minutes, one blank between.
MONTH_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"


# ISO time text: date, one blank, hours and minutes, and seconds if any.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d)(?::([0-5]\d))?\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_of(col: str | Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp (NULL stays NULL)."""
    return F.date_format(_c(col), "yyyy-MM")


def month_start(month: str) -> Column:
    """First instant of a ``yyyy-MM`` month as a timestamp_ntz literal."""
    return F.lit(f"{month}-01 00:00:00").cast("timestamp_ntz")


def drop_time(col: str | Column) -> Column:
    """Date part of a timestamp, dropping the time of day."""
    return _c(col).cast("date")


def parse_month_first(col: str | Column) -> Column:
    """Parse month-first ``M/D/YYYY H:MM`` text to ``timestamp_ntz`` (seconds zero).

    Padded (``01/05/2024 09:07``) and unpadded (``1/5/2024 9:07``) forms parse.
    Text that does not match the form exactly, an impossible calendar date,
    hour 24 or more, or minute 60 or more give NULL instead of failing.
    """
    text = _c(col)

    def part(i: int) -> Column:
        return F.regexp_extract(text, MONTH_FIRST_PATTERN, i).try_cast("int")

    return F.when(
        text.rlike(MONTH_FIRST_PATTERN),
        F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0)),
    )


def parse_iso(col: str | Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM`` or ``YYYY-MM-DD HH:MM:SS`` text to ``timestamp_ntz``.

    Any other text, or a date or time that doesn't exist, gives NULL.
    """
    text = _c(col)
    parts = [F.regexp_extract(text, ISO_PATTERN, i).try_cast("int") for i in range(1, 7)]
    return F.when(text.rlike(ISO_PATTERN),
                  F.try_make_timestamp_ntz(*parts[:5], F.coalesce(parts[5], F.lit(0))))
