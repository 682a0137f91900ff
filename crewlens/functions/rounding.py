"""Exact rounding and formatting of integer ratios.

Rounding a floating-point quotient gets ties wrong: 57 / 200 is stored just below 0.285. These
helpers use decimal division with a scale of 18, which distinguishes exact ties from near ties when
rounding to at most three decimal places with a denominator below 10^14.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    count,
    count_if,
    format_number,
    lit,
    try_divide,
    try_mod,
)


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int, *, half_even: bool = False
) -> Column:
    """Return the decimal quotient, rounded HALF_UP or HALF_EVEN; null if the denominator is 0."""
    num = numerator.cast("decimal(38,0)")
    denom = denominator.cast("decimal(19,0)")
    # Subtracting an even integer part leaves a small quotient that rounds the same way.
    remainder = try_mod(num, denom + denom)
    even_part = try_divide(num - remainder, denom)
    residual = try_divide(remainder, denom)
    return even_part.cast("decimal(32,0)") + (bround if half_even else F.round)(
        residual, scale
    )


def percent(part: Column, total: Column, scale: int) -> Column:
    """Return 100 * part / total as a double, rounded HALF_UP (ties away from zero)."""
    return rounded_ratio(part * 100, total, scale).cast("double")


def percent_of_rows(condition: Column, scale: int) -> Column:
    """Aggregate function: return the percentage of rows in a group that match the condition."""
    return percent(count_if(condition), count("*"), scale)


def rounded_mean(column: str, scale: int, *, half_even: bool = False) -> Column:
    """Aggregate function: return the rounded mean of an int column as a double, ignoring nulls."""
    mean = rounded_ratio(F.sum(column), count(column), scale, half_even=half_even)
    return mean.cast("double")


def integer_mean(column: str, *, half_even: bool = False) -> Column:
    """Aggregate function: round a bigint column's mean to a long. The sum may exceed 64 bits."""
    total = F.sum(col(column).cast("decimal(28,0)"))
    return rounded_ratio(total, count(column), 0, half_even=half_even).cast("long")


def format_percent(condition: Column) -> Column:
    """Aggregate function: format the percentage of rows that match the condition, e.g. '12.3%'."""
    percentage = rounded_ratio(count_if(condition) * 100, count("*"), 1, half_even=True)
    return concat(percentage.cast("string"), lit("%"))


def format_mean_dollars(column: str) -> Column:
    """Aggregate function: format a column's mean in whole dollars, e.g. '$61,250'."""
    return concat(lit("$"), format_number(integer_mean(column, half_even=True), 0))


def format_mean(column: str, scale: int) -> Column:
    """Aggregate function: format an int column's mean to `scale` decimal places, e.g. '2.50'."""
    return rounded_ratio(F.sum(column), count(column), scale, half_even=True).cast(
        "string"
    )
