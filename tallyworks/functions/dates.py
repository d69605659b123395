"""Strict date and timestamp parsing, and reporting week helpers.

All timestamps are ``timestamp_ntz`` values in UTC, so the session time zone has no effect.
Spark's casts accept far more than the supported formats, so input is validated with a regex first.
"""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR, UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.numbers import integer_divide
from tallyworks.functions.text import anchor_padded_pattern, anchor_pattern
from tallyworks.functions.values import let

SPREADSHEET_EPOCH = date(1899, 12, 30)
MONDAY, FRIDAY = 0, 4

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DAY_FIRST_DATE_PATTERN = r"(\d\d?)/(\d\d?)/((?!0000)\d{4})"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS_PATTERN = r":[0-5]\d"
_ISO_TIMESTAMP_PATTERN = anchor_pattern(
    rf"{_ISO_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN}(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"
)
_DAY_FIRST_TIMESTAMP_PATTERN = anchor_pattern(
    rf"{_DAY_FIRST_DATE_PATTERN}((?: {_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?)?)"
)
_SECONDS_PER_HUNDREDTH_DAY = 864


def to_iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date; return null if invalid."""
    return F.when(text.rlike(anchor_pattern(_ISO_DATE_PATTERN)), text.try_cast("date"))


def to_export_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date with optional padding and time of day; return null if invalid."""
    date_text = F.regexp_extract(
        text,
        anchor_padded_pattern(
            rf"({_ISO_DATE_PATTERN})(?: {_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN})?"
        ),
        1,
    )
    return date_text.try_cast("date")


def to_sheet_date(text: Column) -> Column:
    """Parse a manually entered date: YYYY-MM-DD, D/M/YYYY or a five-digit spreadsheet serial."""
    day_first_pattern = anchor_pattern(_DAY_FIRST_DATE_PATTERN)
    return (
        F.when(
            text.rlike(anchor_pattern(r"\d{5}")),
            F.date_add(F.lit(SPREADSHEET_EPOCH), text.cast("int")),
        )
        .when(
            text.rlike(day_first_pattern),
            F.regexp_replace(text, day_first_pattern, "$3-$2-$1").try_cast("date"),
        )
        .otherwise(to_iso_date(text))
    )


def to_utc_time(text: Column) -> Column:
    """Parse an ISO (zone optional) or D/M/YYYY timestamp to whole UTC seconds; null if invalid."""
    has_seconds = text.substr(17, 1) == ":"
    suffix = text.substr(-6, 6)
    local_text = F.when(has_seconds, text.substr(1, 19)).otherwise(text.substr(1, 16))
    local_ts = local_text.try_cast("timestamp_ntz")
    utc_ts = local_ts - suffix.cast("interval hour to minute")
    # Applying an offset on the first or last supported date can push the year out of range.
    valid_utc_ts = let(
        utc_ts, lambda ts: F.when(F.year(ts).between(MINYEAR, MAXYEAR), ts)
    )
    has_offset = suffix.substr(1, 1).isin("+", "-") & suffix.contains(":")
    year_first_text = F.regexp_replace(text, _DAY_FIRST_TIMESTAMP_PATTERN, "$3-$2-$1$4")
    iso_ts = F.when(has_offset, valid_utc_ts).otherwise(local_ts)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), iso_ts).when(
        text.rlike(_DAY_FIRST_TIMESTAMP_PATTERN),
        year_first_text.try_cast("timestamp_ntz"),
    )


def format_canonical_timestamp(timestamp: Column, text: Column) -> Column:
    """Format a timestamp for key hashing: ISO seconds, plus 'Z' if the raw ``text`` had a zone."""
    zone_suffix = F.when(
        text.rlike(rf"(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"), "Z"
    ).otherwise("")
    return F.concat(F.translate(timestamp.cast("string"), " ", "T"), zone_suffix)


def truncate_to_seconds(timestamp: Column) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return F.substring_index(timestamp.cast("string"), ".", 1).cast("timestamp_ntz")


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC; naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, truncated to seconds."""
    return to_naive_utc(datetime.now(UTC)).replace(microsecond=0)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, independent of the system time zone."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def week_start_date(weekday: int, timestamp: Column) -> Column:
    """Return the date of the latest ``weekday`` (0 is Monday) on or before a date or timestamp."""
    day = timestamp.cast("date")
    return F.date_sub(day, (F.weekday(day) + (7 - weekday)) % 7)


def calendar_days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days between two timestamps, ignoring the time of day."""
    return F.datediff(end.cast("date"), start.cast("date"))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``, or 0 if negative."""
    return F.greatest((end - start).cast("bigint"), F.lit(0))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return days from ``start`` to ``end``, rounded half up to two decimals, or 0 if negative."""
    adjusted_seconds = elapsed_seconds(start, end) + _SECONDS_PER_HUNDREDTH_DAY // 2
    hundredths = integer_divide(adjusted_seconds, _SECONDS_PER_HUNDREDTH_DAY)
    return (hundredths.cast("decimal(15,0)") * F.expr("0.01")).cast("decimal(18,2)")


def format_week_label(start: Column | str, end: Column | str) -> Column:
    """Format a date range as a report label, e.g. '07 Mar - 13 Mar 2025'."""
    return F.concat_ws(
        " - ", F.date_format(start, "dd MMM"), F.date_format(end, "dd MMM yyyy")
    )
