"""UTC time arithmetic. Time series are indexed by `epoch_hour`, the number of whole hours since the Unix epoch."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the epoch hour that contains a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def to_epoch_hour(date_col: str, hour_col: str) -> Column:
    """Combine a date column and an hour-of-day column into an epoch hour."""
    return F.unix_date(date_col).cast("bigint") * 24 + F.col(hour_col)


def hour_start(hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.timestamp_seconds(hour * SECONDS_PER_HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day (0 to 23) of a timestamp."""
    return F.pmod(epoch_hour(timestamp), 24).cast("int")


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Return the time dimension columns derived from a date column."""
    return {
        "day_of_week": F.date_format(date_col, "EEEE"),
        "is_weekend": F.weekday(date_col) >= 5,
        "month": F.month(date_col),
        "year": F.year(date_col),
    }
