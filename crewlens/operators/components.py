"""Connected components of a graph with bigint nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from crewlens.operators.joins import lookup_join
from crewlens.runtime.scratch import materialize_table, tracked_scratch

# About 100 MB of working memory per task.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    links: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each linked `node` to its `root`, the smallest node in its connected component.

    `links` is a two-column edge list. Root nodes get no row of their own. Each iteration hooks
    every node to its smallest neighbour and shortcuts one level (Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components"), so path lengths halve and no task has to hold a
    whole component. Each iteration is materialized to shared storage and replaces the previous one.
    """
    with tracked_scratch(links.sparkSession) as release_scratch:
        edges = materialize_table(
            _collapse_neighbourhoods(_canonicalize_edges(links), edges_per_chunk)
        )
        while not _is_star_forest(edges):
            edges = materialize_table(_hook_and_shortcut(edges))
            release_scratch(keep=1)
    return edges.toDF("node", "root")


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Orient edges from the `high` to the `low` node, dropping self-loops and duplicates."""
    node_columns = links.columns
    edges = links.select(
        greatest(*node_columns).alias("high"), least(*node_columns).alias("low")
    )
    return edges.where(col("high") != col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every edge points to a root, i.e. no `high` node appears in another edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("n")
    )
    return nodes.where((col("points") == 1) & (col("n") > 1)).isEmpty()


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low"))
    hooked = lookup_join(edges, parents.toDF("high", "parent"), "high", spread_by="low")
    hooked = lookup_join(
        hooked, parents.toDF("low", "above"), "low", spread_by="high", keys_like=edges
    )
    source = when(col("low") == col("parent"), col("high")).otherwise(col("parent"))
    target = coalesce("above", "low")
    return _canonicalize_edges(
        hooked.select(source.alias("source"), target.alias("target"))
    )


def _collapse_neighbourhoods(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Replace each chunk of sorted edges with a star forest that has the same components.

    Linked records tend to have nearby ids, so this resolves most paths before the first iteration.
    Sorting by both endpoints distributes the edges of a high-degree node across many tasks.
    """

    def build_star_forest(chunk: list[np.ndarray]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(np.hstack(chunk), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        is_non_root = nodes != nodes[root]
        return pa.record_batch(
            {"high": nodes[is_non_root], "low": nodes[root][is_non_root]}
        )

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(np.stack(batch.columns))
            num_edges += batch.num_rows
            if num_edges >= edges_per_chunk:
                yield build_star_forest(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield build_star_forest(chunk)

    return (
        edges.orderBy("low", "high")
        .mapInArrow(collapse_partition, "high long, low long")
        .distinct()
    )
