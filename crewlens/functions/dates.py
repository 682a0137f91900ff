"""Date arithmetic that does not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    lit,
    month,
    unix_seconds,
    year,
)

EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_number(date_col: Column | str) -> Column:
    """Convert a date to months since January 1970, for month arithmetic and ranges."""
    return (year(date_col) - EPOCH.year) * 12 + month(date_col) - 1


def month_start(month_index: Column | str) -> Column:
    """Convert a `month_number` value to the first day of that month."""
    return add_months(lit(EPOCH), month_index)
