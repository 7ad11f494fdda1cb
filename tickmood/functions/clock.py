"""Arithmetic on timezone-naive UTC timestamps (``TIMESTAMP_NTZ``).

``date_trunc`` and ``unix_micros`` convert naive timestamps using the session time zone,
which shifts times that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, translate

from tickmood.functions.columns import ColumnOrName, column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)

# Earlier than any ingestion time, but far enough above datetime.min to subtract from safely.
MIN_TIMESTAMP = datetime(1000, 1, 1)


def floor_time(timestamp: datetime, width: timedelta) -> datetime:
    """Truncate a ``datetime`` to the start of its time bucket."""
    return timestamp - (timestamp - EPOCH) % width


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC ``datetime`` to a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    divisor_col = lit(divisor)
    return call_function(
        "div", column(dividend) - pmod(dividend, divisor_col), divisor_col
    )


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function(
        "div", column(timestamp) - time_literal(EPOCH), lit(MICROSECOND)
    )


def from_epoch_micros(micros: Column | int) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return bucket_start(lit(micros), MICROSECOND)


def bucket_number(timestamp: ColumnOrName, width: timedelta = MINUTE) -> Column:
    """Return the index of the bucket containing ``timestamp``; adjacent buckets differ by one."""
    return floor_div(to_epoch_micros(timestamp), duration_to_micros(width))


def bucket_start(bucket_index: ColumnOrName, width: timedelta = MINUTE) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return time_literal(EPOCH) + lit(width) * column(bucket_index)


def time_bucket(timestamp: ColumnOrName, width: timedelta = MINUTE) -> Column:
    """Truncate ``timestamp`` to the start of its time bucket."""
    return bucket_start(bucket_number(timestamp, width), width)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return column(timestamp).cast("date")


def period_label(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the partition label for a timestamp's bucket. Labels sort chronologically."""
    if width == DAY:
        return to_utc_date(timestamp).cast("string")
    return translate(time_bucket(timestamp, width).cast("string"), " :", "T")
