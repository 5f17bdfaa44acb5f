"""Hire timestamp expressions. Values are UTC TIMESTAMP_NTZ, independent of session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_sub,
    expr,
    lit,
    nullif,
    regexp_extract,
    translate,
    unix_micros,
    unix_timestamp,
    weekday,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET_PATTERN = "[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00)"
_PADDING_PATTERN = r"[ \t\r\n]*"

_STANDARD_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"
_TIME_PART_PATTERN = (
    rf"[Tt ]({_TIME_PATTERN})(?:\.[0-9]+)?(?:[Zz]|({_OFFSET_PATTERN}))?"
)
_REPAIRABLE_PATTERN = rf"\A{_PADDING_PATTERN}({_DATE_PATTERN})(?:{_TIME_PART_PATTERN})?{_PADDING_PATTERN}\z"


def parse_hire_timestamp(text: Column) -> Column:
    """Parse a timestamp in exactly ``YYYY-MM-DDTHH:MM:SSZ`` format; return null otherwise."""
    return when(text.rlike(_STANDARD_PATTERN), text.substr(1, 19)).try_cast(
        "timestamp_ntz"
    )


def normalize_timestamp_text(text: Column) -> Column:
    """Normalize an unambiguous timestamp string to the standard format; return null otherwise.

    Accepts surrounding whitespace, lowercase letters, a space instead of T, date-only values,
    fractional seconds and UTC offsets. Slash-separated dates are rejected because the day and
    month order is ambiguous.
    """
    date_part, time_part, offset = (
        nullif(regexp_extract(text, _REPAIRABLE_PATTERN, group), lit(""))
        for group in (1, 2, 3)
    )
    local_text = concat(date_part, lit(" "), coalesce(time_part, lit("00:00:00")))
    offset_interval = coalesce(offset, lit("00:00")).cast("interval hour to minute")
    utc_timestamp = local_text.try_cast("timestamp_ntz") - offset_interval
    normalized = concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z"))
    return when(year(utc_timestamp).between(1, 9999), normalized)


def to_epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole seconds since the Unix epoch."""
    return unix_timestamp(timestamp_ntz)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return _from_epoch_ticks(seconds, "1")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return _from_epoch_ticks(unix_micros(timestamp), "0.000001")


def week_start(timestamp_ntz: Column) -> Column:
    """Return the Monday of the week containing the timestamp."""
    day = timestamp_ntz.cast("date")
    return date_sub(day, weekday(day))


def _from_epoch_ticks(ticks: Column, seconds_per_tick: str) -> Column:
    tick_interval = expr(f"INTERVAL '{seconds_per_tick}' SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + tick_interval * ticks
