"""Strict casting of strings to declared data types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

from crewlens.schemas import DATE, DOUBLE, INT, LONG

# Valid format for each type. A plain cast would also accept ' 7', '+7', '1e3', 'NaN' or '2025-1'.
_PATTERNS_BY_TYPE = {
    INT: "-?[0-9]+",
    LONG: "-?[0-9]+",
    DOUBLE: r"-?[0-9]+(\.[0-9]+)?",
    DATE: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to a number or date, returning null if it is malformed or out of range."""
    value = when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[data_type]}\z"), text.try_cast(data_type)
    )
    return null_if_infinite(value) if data_type == DOUBLE else value


def null_if_infinite(value: Column) -> Column:
    """Return the value, or null if it overflowed to infinity."""
    return when(F.abs(value) < float("inf"), value)
