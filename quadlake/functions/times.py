"""Helpers for UTC timestamps stored as ``timestamp_ntz``, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadlake.settings import as_utc

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

_EPOCH = datetime(1970, 1, 1)
_MAX_OFFSET_MINUTES = 18 * 60


def utc_literal(moment: datetime) -> Column:
    """Return ``moment`` as a UTC timestamp literal."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a date formatted exactly like 2020-03-01; null if invalid."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_dates(texts: Column) -> Column:
    """Apply ``parse_date`` to each element. Well-formed arrays need only one regex match."""
    is_well_formed = F.array_join(texts, "|").rlike(
        rf"\A{DATE_PATTERN}(?:\|{DATE_PATTERN})*+\z"
    )
    parsed_elements = F.transform(texts, parse_date)
    return F.when(is_well_formed, texts.try_cast("array<date>")).otherwise(
        parsed_elements
    )


def parse_utc_time(text: Column) -> Column:
    """A real time shaped exactly like 2020-03-01T09:30:00Z, else null."""
    return F.when(
        text.rlike(rf"\A{DATE_PATTERN}T{TIME_PATTERN}Z\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_plain_time(text: Column) -> Column:
    """A real time shaped exactly like 2020-03-01 09:30:00, else null."""
    return F.when(
        text.rlike(rf"\A{DATE_PATTERN} {TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_offset_time(text: Column) -> Column:
    """Parse a timestamp like 2020-04-29 03:10:00.123456-0400 into UTC; null if invalid."""
    pattern = rf"\A({DATE_PATTERN} {TIME_PATTERN}\.[0-9]{{1,6}})([+-])([0-9]{{2}})([0-5][0-9])\z"
    local_time, sign, hours, minutes = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3, 4)
    )
    offset_minutes = hours.try_cast("int") * 60 + minutes.try_cast("int")
    utc_offset = (
        F.when(sign == "-", -offset_minutes)
        .otherwise(offset_minutes)
        .cast("interval minute")
    )
    return F.when(
        offset_minutes <= _MAX_OFFSET_MINUTES,
        local_time.try_cast("timestamp_ntz") - utc_offset,
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp, rounding down to a whole second."""
    return utc_literal(_EPOCH) + F.floor(seconds).cast("interval second")


def to_epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down."""
    return F.floor(_interval_to_seconds(time - utc_literal(_EPOCH))).cast("bigint")


def to_instant(time: Column) -> Column:
    """Convert to the equivalent time-zone-aware timestamp, as required for watermarks."""
    return F.timestamp_seconds(_interval_to_seconds(time - utc_literal(_EPOCH)))


def interval_to_microseconds(interval: Column) -> Column:
    """Convert a day-time interval to microseconds."""
    return (_interval_to_seconds(interval) * 1_000_000).cast("bigint")


def week_start(time: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = time.cast("date")
    return F.date_sub(day, F.weekday(day))


def minute_start(time: Column) -> Column:
    """Truncate ``time`` to the minute."""
    return from_epoch_seconds(F.floor(to_epoch_seconds(time) / 60) * 60)


def hour_text(time: Column) -> Column:
    """The hour that holds ``time``, like 2020-03-08 02."""
    return F.substring(time.cast("string"), 1, len("2020-03-08 02"))


def duration_text(seconds: Column) -> Column:
    """Format whole seconds as HH:MM:SS. Hours may exceed 24."""
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(20,6)")
