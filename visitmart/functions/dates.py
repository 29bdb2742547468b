"""Parse timezone-naive dates and timestamps and extract their components.

Spark's parsers, ``date_trunc`` and ``timestampdiff`` all use the session time zone, which shifts
timestamps that fall in a daylight-saving gap. This module avoids that by parsing strings as UTC
and using timezone-naive types from then on.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    timestamp_add,
    trim,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
    year,
)

# Source feed formats for address dates, ownership dates and visit timestamps.
DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "d-MMM-yyyy")
COMPACT_DATE_FORMAT = "yyyyMMdd"
VISIT_TIME_FORMAT = "M/d/yyyy H:m"

# Validation regex for each format field, since Spark's parser also accepts signs and extra digits.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMM": r"[A-Za-z]{3}",
    **dict.fromkeys(("MM", "dd", "HH", "mm", "ss"), r"\d\d"),
    **dict.fromkeys(("M", "d", "H", "m", "s"), r"\d\d?"),
}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text: Column, layout: str = VISIT_TIME_FORMAT) -> Column:
    """Parse a timestamp, ignoring surrounding spaces; return null if malformed or out of range."""
    pattern = re.sub(
        "|".join(_FIELD_PATTERNS),
        lambda match: _FIELD_PATTERNS[match[0]],
        re.escape(layout),
    )
    utc_timestamp = try_to_timestamp(concat(trim(text), lit(" Z")), lit(f"{layout} X"))
    ntz_timestamp = timestamp_add("SECOND", unix_seconds(utc_timestamp), expr(_EPOCH))
    return when(text.rlike(rf"\A *{pattern} *\z"), ntz_timestamp)


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching format in ``formats``; return null if none match."""
    return coalesce(*(parse_timestamp(text, fmt) for fmt in formats)).cast("date")


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` date; return null for any other input."""
    return parse_date(text, [COMPACT_DATE_FORMAT])


def date_key(time: Column) -> Column:
    """Return the date as an integer key, such as 20240305."""
    date = time.cast("date")
    return (year(date) * 10_000 + month(date) * 100 + dayofmonth(date)).cast("long")


def date_parts(time: Column) -> list[Column]:
    """Extract the ``year``, ``month`` (1 to 12) and ``quarter`` (1 to 4) columns."""
    date = time.cast("date")
    extractors = {"year": year, "month": month, "quarter": quarter}
    return [
        extract(date).cast("long").alias(name) for name, extract in extractors.items()
    ]


def day_of_week(time: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (dayofweek(time.cast("date")) - 1).cast("long")


def first_of_month(time: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(time.cast("date"), "month")


def month_start(time: Column) -> Column:
    """Truncate a timestamp to midnight on the first day of the month."""
    return first_of_month(time).cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(time: Column) -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(expr(_EPOCH), time)
