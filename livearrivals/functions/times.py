"""Time handling: feed time text to UTC instants, and London wall-clock time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from livearrivals.schema import DISPLAY_TZ


def strip_zulu(text: Column) -> Column:
    """Remove every upper-case ``Z`` from a time text; NULL stays NULL."""
    return F.replace(text, F.lit("Z"), F.lit(""))


def parse_instant(text: Column) -> Column:
    """Read ISO date-time text as a UTC instant, truncated to milliseconds.

    Text without an offset is read in the session zone, which the jobs pin to
    UTC; an explicit offset such as ``+00:00`` is honoured. Unreadable text, or
    text without a whole date and a time, gives NULL instead of failing the job
    (ANSI mode stays on elsewhere).
    Millisecond precision matches what the JSON wire form can carry, so rows
    are equal with or without a trip through the clean topic.
    """
    dated = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}")
    return F.date_trunc("millisecond", F.when(dated, F.try_to_timestamp(text)))


def feed_time(text: Column) -> Column:
    """A feed time text (``...Z``) as a UTC instant with millisecond precision."""
    return parse_instant(strip_zulu(text))


def seconds_to_minutes(seconds: Column) -> Column:
    """Whole minutes, truncated toward zero: -59 s is 0 and -61 s is -1.

    The cast truncates toward zero, unlike ``floor``; for 32-bit seconds the
    double quotient is never close enough to an integer to round across it.
    """
    return (seconds / F.lit(60)).cast("int")


def local_time(instant: Column, tz: str = DISPLAY_TZ) -> Column:
    """Wall-clock time of a UTC instant in ``tz``, daylight saving applied.

    Returns TIMESTAMP_NTZ. In the repeated autumn hour two instants map to one
    local value, so compare instants and convert only for display.
    """
    # With the source zone left to the session, the instant is read as the
    # session's wall clock and converted from that zone, so the result does
    # not depend on which zone the session uses.
    return F.convert_timezone(None, F.lit(tz), instant)


def clock_text(local: Column) -> Column:
    """``HH:mm:ss`` on a 24-hour clock with leading zeros."""
    return F.date_format(local, "HH:mm:ss")


def as_of_literal(as_of=None) -> Column:
    """An instant as a Column: a Column, an ISO text, an aware datetime, or now.

    ``None`` means the query's current time, fixed once per query, so a purge
    and a board built in one plan agree on "now".
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            raise ValueError("as_of must carry a time zone")
        as_of = as_of.astimezone(dt.timezone.utc).isoformat()
    return F.lit(str(as_of)).cast("timestamp")
