"""Timestamp parsing, UTC date parts and time buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HALF_HOUR = 1800
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# A date, optionally with a time and an offset. Spark's own cast would also accept '2025' and '14:30'.
_ISO_INSTANT = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?)?\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-style timestamp. Return null for malformed text or an invalid date.

    Text without an offset is interpreted in the session time zone, which `session.configure` sets to UTC.
    """
    # The cast only accepts an offset if seconds are present.
    with_seconds = F.regexp_replace(text, r"(?<=[ T]\d\d:\d\d)(?=[Z+-])", ":00")
    normalized = F.when(
        F.octet_length(text) > len("yyyy-MM-dd HH:mm"), with_seconds
    ).otherwise(text)
    return F.when(text.rlike(_ISO_INSTANT), normalized.try_cast("timestamp"))


def time_bucket_index(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing `instant`, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def time_bucket_start(instant: Column | str, bucket_seconds: int) -> Column:
    return F.timestamp_seconds(
        time_bucket_index(instant, bucket_seconds) * bucket_seconds
    )


def time_bucket_end(instant: Column | str, bucket_seconds: int) -> Column:
    return F.timestamp_seconds(
        (time_bucket_index(instant, bucket_seconds) + 1) * bucket_seconds
    )


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    return F.pmod(time_bucket_index(instant, HOUR), F.lit(24)).cast("int")


def utc_weekday(instant: Column | str) -> Column:
    """Return the UTC day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(utc_date(instant)) - 1
