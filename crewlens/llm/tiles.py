"""Find connected components within arbitrarily large groups using bounded-size tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from crewlens.llm.texts import chunks
from crewlens.operators.components import connected_components
from crewlens.operators.joins import lookup_join
from crewlens.runtime.scratch import materialize_table

BLOCK_BYTES = 8 << 20
# About this many members of an oversized group are replicated to all its blocks to connect them.
BRIDGES = 32

# Takes the payloads, tiles and `joined` flags of a batch of members. Returns, for each member, the
# index of the representative of its connected component within its tile.
ConnectFn = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]
# Takes payloads, tiles and block ids, and yields the indices of each linked pair once.
PairsFn = Callable[[pa.Array, np.ndarray, np.ndarray], Iterator[tuple[int, int]]]


def connect_groups(
    members: DataFrame,
    payloads: DataFrame,
    connect_fn: ConnectFn,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each `node` linked by `connect_fn` in any group to the smallest id in its component.

    `members` has `group`, `id` and `weight` (bytes); `payloads` has `id` and `payload`. A group
    that fits in `block_bytes` is a single tile. Larger groups are first salted into blocks that
    share a few members, which connects most of a large near-duplicate cluster in linear time. Only
    members outside the group's largest component are then compared with all others, block by
    block, so no link is missed.
    """

    def find_edges(tiled: DataFrame) -> DataFrame:
        with_payloads = _join_payloads(tiled, payloads)
        return with_payloads.mapInArrow(
            lambda batches: _find_links(batches, connect_fn), "id long, other long"
        )

    members = materialize_table(members)
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    oversized_groups = materialize_table(group_sizes.where(col("blocks") > 1))
    members = lookup_join(members, oversized_groups, "group", spread_by="id")
    roots = connected_components(
        materialize_table(find_edges(_build_salted_tiles(members)))
    )
    if oversized_groups.isEmpty():
        return roots
    components = members.where(col("blocks") > 1).join(
        roots.toDF("id", "root"), "id", "left"
    )
    components = components.select(
        "group", "id", "weight", coalesce("root", "id").alias("family")
    )
    remaining_edges = find_edges(
        _build_cross_tiles(materialize_table(components), block_bytes)
    )
    return connected_components(materialize_table(roots.union(remaining_edges)))


def count_neighbours(
    members: DataFrame,
    payloads: DataFrame,
    pairs_fn: PairsFn,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Sum the `copies` of all neighbours of each linked `id`.

    Unlike `connect_groups`, this must check every candidate pair. The work is distributed over all
    pairs of a group's blocks, and tasks emit only partial sums.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            copies, blocks, partner_blocks = (
                batch[name].to_numpy() for name in ("copies", "own", "partner")
            )
            counts = np.zeros(len(batch), np.int64)
            for left, right in pairs_fn(
                batch["payload"], batch["tile"].to_numpy(), blocks
            ):
                if partner_blocks[left] == blocks[right]:
                    counts[left] += copies[right]
                    counts[right] += copies[left]
            yield pa.record_batch({"id": batch["id"], "partners": counts})

    members = materialize_table(members)
    group_sizes = members.groupBy("group").agg(
        ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    tiled = (
        lookup_join(members, materialize_table(group_sizes), "group", spread_by="id")
        .withColumn("own", _block_id(col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .select(_tile_id(col("own")), "id", "copies", "own", "partner")
    )
    partial_counts = _join_payloads(tiled, payloads).mapInArrow(
        count_partition, "id long, partners long"
    )
    return partial_counts.groupBy("id").agg(F.sum("partners").alias("partners"))


def _join_payloads(tiled: DataFrame, payloads: DataFrame) -> DataFrame:
    return (
        tiled.join(payloads, "id")
        .distinct()
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _tile_id(block: Column) -> Column:
    return xxhash64("group", least(block, "partner"), greatest(block, "partner")).alias(
        "tile"
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("id"), n_blocks)


def _build_salted_tiles(members: DataFrame) -> DataFrame:
    n_blocks = coalesce("blocks", lit(1))
    is_replicated = pmod(xxhash64("id", "group"), col("size")) < BRIDGES
    target_blocks = when(is_replicated, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_block_id(n_blocks))
    )
    return members.withColumn("block", explode(target_blocks)).select(
        xxhash64("group", "block").alias("tile"), "id", lit(False).alias("joined")
    )


def _build_cross_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each block outside a group's largest component with every block in the group."""
    component_sizes = members.groupBy("group", "family").agg(
        F.sum("weight").alias("weight")
    )
    layout = component_sizes.groupBy("group").agg(
        F.max(struct("weight", "family"))["family"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("strays"),
        ceil(F.max("weight") / block_bytes).alias("settled"),
    )
    layout = materialize_table(layout.where(col("strays") > 0))
    n_other_blocks = col("strays")
    n_largest_blocks = col("settled")
    in_largest = col("family") == col("largest")
    block = when(in_largest, n_other_blocks + _block_id(n_largest_blocks)).otherwise(
        _block_id(n_other_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(in_largest, n_other_blocks).otherwise(n_other_blocks + n_largest_blocks)
        - 1,
    )
    return (
        lookup_join(members, layout, "group", "inner", spread_by="id")
        .withColumn("partner", explode(partner_blocks))
        .select(_tile_id(block), "id", in_largest.alias("joined"))
    )


def _find_links(
    batches: Iterator[pa.RecordBatch], connect_fn: ConnectFn
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        ids = batch["id"].to_numpy()
        preconnected = batch["joined"].to_numpy(zero_copy_only=False)
        labels = connect_fn(batch["payload"], batch["tile"].to_numpy(), preconnected)
        min_ids = ids.copy()
        np.minimum.at(min_ids, labels, ids)
        is_non_root = ids != min_ids[labels]
        yield pa.record_batch(
            {"id": ids[is_non_root], "other": min_ids[labels][is_non_root]}
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches without splitting any tile."""
    buffered, current_tile = [], None
    for chunk in chunks(batches, "payload"):
        tiles = chunk["tile"].to_numpy()
        if buffered and tiles[-1] != current_tile:
            split_index = np.searchsorted(tiles, tiles[-1])
            yield pa.concat_batches([*buffered, chunk.slice(0, split_index)])
            buffered, chunk = [], chunk.slice(split_index)
        buffered.append(chunk)
        current_tile = tiles[-1]
    if buffered:
        yield pa.concat_batches(buffered)
