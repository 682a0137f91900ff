"""Deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as determined by the `order_by` columns.

    Uses an aggregate instead of a window: partial aggregation keeps one row per key in each task
    before the shuffle, so a key with millions of versions does not cause skew.
    """
    record = struct(*(name for name in df.columns if name not in keys))
    latest = max_by(record, struct(*order_by)).alias("_newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_newest.*")
