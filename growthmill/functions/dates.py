"""Date and time expressions. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    hour,
    lit,
    make_dt_interval,
    month,
    raise_error,
    trunc,
    try_to_date,
    when,
    year,
)

# Accepted date formats: each Spark datetime pattern maps to the regex the input must fully match.
DATE_FORMAT_PATTERNS = {
    "MMMM d, yyyy": r"[A-Za-z]+ \d{1,2}, (?!0000)\d{4}",
    "yyyy-MM-dd": r"(?!0000)\d{4}-\d{2}-\d{2}",
}

# yyyy-MM-dd HH:mm:ss with optional fractional seconds of one to six digits.
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def _null_unless_matches(text: Column, regex: str) -> Column:
    return when(text.rlike(rf"\A{regex}\z"), text)


def parse_date(text: Column, forms: Mapping[str, str] = DATE_FORMAT_PATTERNS) -> Column:
    """Parse a date in any of the formats in ``forms``. Return null for other formats and invalid dates."""
    return coalesce(
        *(
            try_to_date(_null_unless_matches(text, regex), fmt)
            for fmt, regex in forms.items()
        )
    )


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse a full timestamp. Malformed input returns null, or fails the job if ``strict`` is set.

    A plain cast is too lenient: it also accepts partial timestamps such as ``2024-03-16 10``.
    """
    parsed = _null_unless_matches(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")
    if not strict:
        return parsed
    return when(
        text.isNotNull(),
        coalesce(parsed, raise_error(concat(lit("Unreadable time: "), text))),
    )


def start_of_day(day: dt.date) -> Column:
    """Return the start of a day as a timestamp literal, which allows predicate pushdown."""
    return lit(day).cast("timestamp_ntz")


def month_start(time: Column) -> Column:
    """Return the first day of the month."""
    return trunc(time.cast("date"), "month")


def week_start(time: Column) -> Column:
    """Return the Monday of the week."""
    return trunc(time.cast("date"), "week")


def hour_start(time: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which depends on the session time zone and its DST transitions."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def year_month(time: Column) -> Column:
    """Format the year and month as a string such as ``2024-03``."""
    return date_format(time.cast("date"), "yyyy-MM")


def months_since(time: Column, start: Column) -> Column:
    """Count calendar months from ``start`` to ``time``, so 31 January to 1 February is one month."""
    return (year(time) - year(start)) * 12 + month(time) - month(start)


def add_days(time: Column, days: Column) -> Column:
    """Add a number of 24-hour days, keeping the time of day."""
    return time + make_dt_interval(days)
