"""Event-time buckets aligned to the Unix epoch, and their flattened bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_bucket(ts: Column, length: str, slide: str | None = None) -> Column:
    """``[start, start + length)`` buckets; overlapping ones when ``slide`` is shorter."""
    if slide is None or slide == length:
        return F.window(ts, length)
    return F.window(ts, length, slide)


UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_seconds(length: str) -> int:
    """Seconds in a duration such as ``"2 minutes"`` or ``"1 hour"``."""
    amount, unit = length.split()
    return int(amount) * UNIT_SECONDS[unit.lower().rstrip("s")]


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``; NULL stays NULL."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def bucket_starts(ts: Column, length_seconds: int, slide_seconds: int) -> Column:
    """Starts of every ``[start, start + length)`` window holding ``ts``, one per slide.

    ``length_seconds`` must be a multiple of ``slide_seconds``; NULL gives NULL.
    """
    step = slide_seconds * 1_000_000
    micros = F.unix_micros(ts)
    latest = micros - F.pmod(micros, F.lit(step))
    count = length_seconds // slide_seconds
    starts = [F.timestamp_micros(latest - F.lit(k * step)) for k in range(count)]
    return F.when(ts.isNotNull(), F.array(*starts))


def end_of(start: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(seconds * 1_000_000))


def flatten_window(df: DataFrame, column: str = "window") -> DataFrame:
    """Replaces a window struct with trailing ``start_time`` and ``end_time`` columns."""
    return df.withColumns(
        {"start_time": F.col(f"{column}.start"), "end_time": F.col(f"{column}.end")}
    ).drop(column)


def utc_date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of an instant in UTC, independent of the session time zone."""
    days = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_hour(ts: Column) -> Column:
    """Hour of day (0 to 23) of an instant in UTC."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)
