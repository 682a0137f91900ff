"""Helpers that prepare document DataFrames as operator input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from crewlens.runtime.scratch import materialize_table


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` (null as empty) and `extra_cols`, to avoid name collisions."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is a simple scan with only projections and filters.

    The result is cheap to re-read, and retried tasks see the same rows in the same order.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return df if plan.children().isEmpty() else materialize_table(df)
