"""Timestamp parsing, formatting and bucketing. All times are UTC; unparseable input gives null."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tocsin.functions.text import null_if_empty

TimestampLike = datetime | str

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MIN_DATETIME = datetime.min.replace(tzinfo=UTC)
_MAX_DATETIME = datetime.max.replace(tzinfo=UTC)

_ISO_DATETIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_RFC_WEEKDAY = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), *"
_RFC_DATETIME = r"\A\d\d? [A-Z][a-z]{2} (?!0000)\d{4} \d\d:\d\d:\d\d"


def to_utc(value: TimestampLike | None = None) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are UTC; ``None`` is now."""
    if value is None:
        return datetime.now(UTC)
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // MICROSECOND


def timestamp_literal(value: TimestampLike) -> Column:
    """Return ``value`` as a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(to_utc(value) - _EPOCH)))


def lookback_bounds(
    as_of: TimestampLike | None, duration: timedelta, floor: bool = False
) -> tuple[datetime, datetime]:
    """Return the bounds of the window ending at ``as_of``, truncated to the minute if ``floor``."""
    end = to_utc(as_of)
    if floor:
        end = end.replace(second=0, microsecond=0)
    return end - duration, end


def iso_to_utc(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss`` with optional fractional seconds and UTC offset.

    A plain cast is too lenient: it interprets a bare time of day as today, and a timestamp
    without an offset as local time.
    """
    with_offset = F.when(text.rlike(rf"{_ISO_DATETIME}{_ISO_ZONE}\z"), text).when(
        text.rlike(rf"{_ISO_DATETIME}\z"), F.concat(text, F.lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def rfc822_to_utc(text: Column) -> Column:
    """Read ``[Sat, ]20 Jan 2024 07:00:00[ GMT| -0500]``. The weekday is not checked."""
    date_text = F.regexp_replace(text, _RFC_WEEKDAY, "")
    with_offset = F.when(
        date_text.rlike(rf"{_RFC_DATETIME} [+-]\d{{4}}\z"), date_text
    ).when(
        date_text.rlike(rf"{_RFC_DATETIME}(?: GMT)?\z"),
        F.concat(F.replace(date_text, F.lit(" GMT")), F.lit(" +0000")),
    )
    return F.try_to_timestamp(with_offset, F.lit("d MMM yyyy HH:mm:ss Z"))


def parse_feed_date(published: Column, updated: Column) -> Column:
    """Parse a feed entry's date. Use ``updated`` if ``published`` is missing, not if malformed."""
    text = F.coalesce(null_if_empty(published), updated)
    return F.coalesce(rfc822_to_utc(text), iso_to_utc(text))


def utc_to_iso(time: Column) -> Column:
    """Write the wire form ``2024-01-20T12:00:00[.ffffff]+00:00``, for the years 1 to 9999."""
    micros = F.pmod(F.unix_micros(time), F.lit(to_micros(SECOND)))
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    text = F.concat(
        F.overlay(format_utc_timestamp(time), F.lit("T"), 11),
        F.when(micros > 0, fraction).otherwise(""),
        F.lit("+00:00"),
    )
    return F.when(
        time.between(
            timestamp_literal(_MIN_DATETIME), timestamp_literal(_MAX_DATETIME)
        ),
        text,
    )


def epoch_to_iso(seconds: Column) -> Column:
    """Serialize epoch seconds to the wire format, rounded to the nearest microsecond."""
    # Scale the fractional part separately, since a double of this magnitude would lose precision.
    whole = F.floor(seconds)
    micros = whole * to_micros(SECOND) + F.rint(
        (seconds - whole) * to_micros(SECOND)
    ).cast("long")
    in_range = F.abs(seconds) <= _MAX_DATETIME.timestamp()
    return utc_to_iso(F.when(in_range, F.timestamp_micros(micros)))


def format_utc_timestamp(time: Column | str) -> Column:
    """Format ``time`` as ``YYYY-MM-DD hh:mm:ss`` in UTC."""
    epoch_ntz = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch_ntz)
    return F.substring(utc_ntz.cast("string"), 1, 19)


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round ``time`` down to the start of its epoch-aligned bucket of length ``interval``."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def shift_time(time: Column | str, step: timedelta, steps: Column | int = 1) -> Column:
    """Shift ``time`` by ``steps * step`` of elapsed time."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(to_micros(step)).cast("long") * steps
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(time) / HOUR.total_seconds()), F.lit(24)).cast(
        "int"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds elapsed from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(SECOND)
