"""Count text features and sum their costs using lookup tables of any size.

A cost is a negative log probability in integer COST_UNITs, so sums are exact in any order. A cost
table has a hashed `key`, its `uses` and an array of `costs`. The most frequent rows (the head) are
broadcast as sorted hash arrays of bounded size. The rest (the tail) are looked up with a join.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    zip_with,
)

from crewlens.llm.arrays import SortedHashIndex, sizes_to_offsets, segment_sums
from crewlens.llm.texts import to_list_array
from crewlens.runtime.scratch import materialize_table

COST_UNIT = 1e-4
MAX_HEAD_BYTES = 64 << 20
MAX_PREAGGREGATION_ROWS = 1_000_000


class BroadcastCostTable(NamedTuple):
    """The head of a cost table, broadcast to every executor."""

    shared: Broadcast

    @classmethod
    def of(cls, head: DataFrame, width: int) -> Self:
        keys, costs = _collect_sorted_costs(head, width)
        return cls(
            head.sparkSession.sparkContext.broadcast((*SortedHashIndex.of(keys), costs))
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and each key's costs, with zeros for missing keys."""
        *index, costs = self.shared.value
        positions = SortedHashIndex(*index).find(keys)
        return positions >= 0, costs.take(positions, axis=0)


def cost(probability: Column) -> Column:
    """Return the negative log probability, rounded to integer COST_UNITs."""
    return F.round(-log(probability) / COST_UNIT).cast("int")


def preaggregate(
    parts: Iterable[pa.Table], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Compute map-side partial sums of the non-key columns by `keys`, using bounded memory."""

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables)
        sum_cols = [name for name in table.column_names if name not in keys]
        groups = table.group_by(keys, use_threads=False)
        return groups.aggregate([(name, "sum") for name in sum_cols]).rename_columns(
            keys + sum_cols
        )

    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(map(len, buffer)) > MAX_PREAGGREGATION_ROWS:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > MAX_PREAGGREGATION_ROWS * 2 // 3:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from sum_by_key(buffer).to_batches()


def split_head_and_tail(
    table: DataFrame, width: int, max_bytes: int
) -> tuple[BroadcastCostTable, DataFrame | None]:
    """Split a materialized cost table by frequency so that the head fits in `max_bytes`."""
    # Most rows share the few lowest counts, so break ties by key to fill the head.
    tier = 16 * floor(8 * log2("uses")) + pmod("key", lit(16))
    # Each entry stores its key, up to four directory slots and its costs.
    capacity = max_bytes // (8 + 16 + 4 * width)
    for level, n_rows in sorted(table.groupBy(tier).count().collect(), reverse=True):
        if (capacity := capacity - n_rows) < 0:
            return BroadcastCostTable.of(table.where(tier > level), width), table.where(
                tier <= level
            )
    return BroadcastCostTable.of(table, width), None


def get_missed_keys(
    keys: np.ndarray, miss_mask: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return the keys of each text that still need to be looked up in the tail."""
    return to_list_array(
        keys[miss_mask].view(np.int64),
        sizes_to_offsets(segment_sums(miss_mask, offsets)),
    )


def add_tail_costs(df: DataFrame, tail: DataFrame | None, width: int) -> DataFrame:
    """Look up each row's `missed` keys in the tail and add their costs to the row's `costs`."""
    if tail is None:
        return df.drop("missed")
    # Materialize the generated row IDs so they stay stable across task retries.
    df = materialize_table(df.withColumn("row", monotonically_increasing_id()))
    matches = df.select("row", explode("missed").alias("key")).join(tail, "key")
    totals = array(*(F.sum(col("costs")[i]) for i in range(width)))
    df = df.join(matches.groupBy("row").agg(totals.alias("more")), "row", "left")
    costs = coalesce(zip_with("costs", "more", lambda x, y: x + y), "costs")
    return df.withColumn("costs", costs).drop("row", "missed", "more")


def _collect_sorted_costs(head: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted keys and their costs plus a final zero row, copying one batch at a time."""
    table = head.select("key", "costs").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    positions = np.empty(len(keys), np.int32)
    positions[np.argsort(keys)] = np.arange(len(keys), dtype=np.int32)
    costs = np.zeros((len(keys) + 1, width), np.int32)
    for batch in table["costs"].chunks:
        batch_positions, positions = np.split(positions, [len(batch)])
        costs[batch_positions] = batch.flatten().to_numpy().reshape(-1, width)
    return np.sort(keys), costs
