"""Epoch-aligned time buckets and timestamp formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
UTC = "UTC"
SEOUL = "Asia/Seoul"


def to_bucket_index(timestamp: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the index ``k`` of a timestamp's bucket, ``[k * bucket_seconds, (k + 1) * bucket_seconds)``."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def to_bucket_start(bucket_index: Column, bucket_seconds: Column | int) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return F.timestamp_seconds(bucket_index * bucket_seconds)


def floor_time(timestamp: Column | str, bucket_seconds: Column | int) -> Column:
    """Round a timestamp down to the start of its bucket."""
    return to_bucket_start(to_bucket_index(timestamp, bucket_seconds), bucket_seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def stamp(timestamp: Column | str, pattern: str, zone: str = UTC) -> Column:
    """Format a timestamp in a time zone. ``date_format`` is twice as fast, but only supports the session zone."""
    fallback = F.to_csv(
        F.struct(timestamp), {"timestampFormat": pattern, "timeZone": zone}
    )
    return F.when(
        F.current_timezone().isin(zone, f"Etc/{zone}"),
        F.date_format(timestamp, pattern),
    ).otherwise(fallback)


def parse_time(text: Column, regex: str, pattern: str) -> Column:
    """Parse a timestamp, returning null if the text does not match ``regex`` or is not a valid time."""
    return F.when(
        text.rlike(rf"\A(?!0000){regex}\z"), F.try_to_timestamp(text, F.lit(pattern))
    )
