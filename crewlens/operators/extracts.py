"""Filtered extracts of a source table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count


def build_extract(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply the equality filters and add the matching row count as `total_records`.

    Filters with a None or empty value are ignored. The count comes from a separate scan of the
    filter columns, which avoids moving the rows to a single partition.
    """
    for column, value in filters.items():
        if value:
            df = df.where(col(column) == value)
    return df.withColumn("total_records", df.select(count("*")).scalar())
