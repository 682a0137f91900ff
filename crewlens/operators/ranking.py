"""Exact ranks and running totals without a single-partition sort."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    posexplode,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from crewlens.runtime.scratch import checkpoint_table

HISTOGRAM_BITS = 10


def with_preceding_totals(
    df: DataFrame,
    order_by: Column | str,
    totals: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum (over all preceding rows) for each expression in `totals`.

    `order_by` must be unique within a `partition_by` group. Rows are range-partitioned and summed
    in parallel; only one subtotal per range and group is combined to compute offsets. Joining the
    offsets back shares a shuffle with the window sums, so no broadcast is needed.
    """
    partitioned = checkpoint_table(
        df.withColumns(dict(totals))
        .repartitionByRange(*partition_by, order_by)
        .withColumn("_range", spark_partition_id())
    )
    range_keys = [*partition_by, "_range"]
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy(*partition_by).orderBy("_range").rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*range_keys).orderBy(order_by).rowsBetween(*frame_bounds)
    )
    offsets = partitioned.groupBy(*range_keys).agg(
        struct(
            *(F.sum(F.sum(name)).over(preceding_ranges).alias(name) for name in totals)
        ).alias("_offset")
    )
    prefix_sums = {
        name: zeroifnull(col(f"_offset.{name}"))
        + zeroifnull(F.sum(name).over(preceding_rows))
        for name in totals
    }
    return (
        partitioned.join(offsets, range_keys)
        .withColumns(prefix_sums)
        .drop("_range", "_offset")
    )


def find_values_at_ranks(
    df: DataFrame,
    value: Column,
    targets: Sequence[tuple[Column, int]],
    within: tuple[int, int] = (-(2**63), 2**63 - 1),
) -> list[int]:
    """Return the rank-th smallest bigint `value` among matching rows for each (condition, rank).

    Ranks are 1-based and must not exceed the matching row count. Each pass narrows every search to
    one of about a thousand histogram buckets, so a trillion uniformly distributed values take five
    scans and no input rows are shuffled. Passing known value bounds as `within` saves a pass or two.
    """
    searches = [
        _RankSearchState(condition, rank, *within) for condition, rank in targets
    ]
    while pending := [search for search in searches if search.low < search.high]:
        buckets = array(*(search.bucket(value) for search in pending))
        bucket_stats = (
            df.select(
                value.alias("value"), posexplode(buckets).alias("search", "bucket")
            )
            .where(col("bucket").isNotNull())
            .groupBy("search", "bucket")
            .agg(
                count("*").alias("size"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
        )
        histograms = defaultdict(list)
        for bucket in bucket_stats.collect():
            histograms[bucket.search].append(bucket)
        for index, search in enumerate(pending):
            search.narrow(histograms[index])
    return [search.low for search in searches]


@dataclass
class _RankSearchState:
    """Current bounds on the target value, and its rank within those bounds."""

    condition: Column
    rank: int
    low: int
    high: int

    def bucket(self, value: Column) -> Column:
        shift = max(0, (self.high - self.low).bit_length() - HISTOGRAM_BITS)
        in_range = self.condition & value.between(self.low, self.high)
        return when(in_range, shiftright(value, shift))

    def narrow(self, histogram: list[Row]) -> None:
        for bucket in sorted(histogram, key=lambda b: b.low):
            if self.rank <= bucket.size:
                self.low, self.high = bucket.low, bucket.high
                return
            self.rank -= bucket.size
        raise ValueError("a rank exceeds the number of matching rows")
