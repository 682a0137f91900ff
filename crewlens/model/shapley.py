"""Exact Shapley values of a boosted model's log-odds, computed in batches on the executors.

Absent features are marginalized along the trees by training weight, as in Lundberg et al., "From
local explanations to global understanding with explainable AI for trees". Each leaf contributes its
value times one factor per feature on its path. For a present feature, the factor is 1 if the row
satisfies the path's conditions on it and 0 otherwise. For an absent feature, it is the fraction of
training weight that satisfies them. The Shapley values of such a product are integrals of a
polynomial (Owen, "Multilinear extensions of games"). They depend only on which conditions a row
satisfies, so they are precomputed in lookup tables, each covering as many leaves as an 8-bit mask
of split tests can distinguish.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from crewlens.runtime import files
from crewlens.runtime.scratch import create_scratch_dir

# The number of lookup tables doubles with each level, and a leaf's path must fit in one table.
MAX_DEPTH = 6
_TESTS_PER_TABLE = 8
# The margin of a Spark GBT model is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2.0

# A path's condition on one feature, low < value <= high, as (low, high, training weight fraction).
Condition = tuple[float, float, float]
_ALWAYS_TRUE: Condition = (-math.inf, math.inf, 1.0)
# A leaf's value and its path conditions, keyed by feature.
Leaf = tuple[float, dict[int, Condition]]

# Gauss-Legendre quadrature on [-1, 1], exact for the polynomial of the longest path.
_POINTS, _POINT_WEIGHTS = np.polynomial.legendre.leggauss(math.ceil(MAX_DEPTH / 2))


def with_contributions(df: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """Add `base_value` and the Shapley `contributions` of `features`, which sum to the log-odds."""
    if model.getMaxDepth() > MAX_DEPTH:
        raise ValueError(f"only trees up to depth {MAX_DEPTH} can be explained")
    base_value, tables = 0.0, []
    for weight, nodes in zip(
        model.treeWeights, load_tree_nodes(df.sparkSession, model), strict=True
    ):
        leaves = list(_iter_leaves(nodes, nodes[0], _LOG_ODDS_PER_MARGIN * weight, {}))
        base_value += sum(
            v * math.prod(frac for *_, frac in path.values()) for v, path in leaves
        )
        if len(leaves) > 1:
            tables += map(_tabulate, _batch_leaves(leaves))
    # Broadcast size depends only on the tree parameters: at most 10 MB for 300 trees of depth 4.
    broadcast_tables = df.sparkSession.sparkContext.broadcast(tables)
    num_features = model.numFeatures

    @arrow_udf("array<double>")
    def compute_contributions(features: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(
            features.flatten().to_numpy().reshape(-1, num_features).T
        )
        total = np.zeros_like(values)
        for tests, shap_values in broadcast_tables.value:
            bitmasks = np.zeros(len(features), np.uint8)
            for feature, threshold in reversed(tests):
                bitmasks += bitmasks + (values[feature] <= threshold).view(np.uint8)
            indices = bitmasks.astype(np.intp)
            for feature, lookup in shap_values.items():
                total[feature] += lookup.take(indices)
        return pa.ListArray.from_arrays(
            np.arange(0, total.size + 1, num_features), total.T.ravel()
        )

    return df.withColumns(
        {
            "base_value": lit(base_value),
            "contributions": compute_contributions("features"),
        }
    )


def load_tree_nodes(
    spark: SparkSession, model: GBTClassificationModel
) -> list[dict[int, Row]]:
    """Load each tree's nodes by id from the model's saved form, which includes training weights."""
    model_dir = files.child(create_scratch_dir(spark), "model")
    model.save(model_dir)
    trees = defaultdict(dict)
    for tree_id, node in spark.read.parquet(files.child(model_dir, "data")).collect():
        trees[tree_id][node.id] = node
    return [trees[tree_id] for tree_id in sorted(trees)]


def _iter_leaves(
    nodes: Mapping[int, Row], node: Row, scale: float, path: dict[int, Condition]
) -> Iterator[Leaf]:
    """Yield the scaled value and per-feature path conditions of each leaf under `node`."""
    if node.leftChild < 0:
        yield scale * node.prediction, path
        return
    feature, (threshold,) = (
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold,
    )
    low, high, frac = path.get(feature, _ALWAYS_TRUE)
    left = nodes[node.leftChild]
    right = nodes[node.rightChild]
    left_frac = left.impurityStats[0] / (left.impurityStats[0] + right.impurityStats[0])
    for child, condition in (
        (left, (low, min(high, threshold), frac * left_frac)),
        (right, (max(low, threshold), high, frac * (1 - left_frac))),
    ):
        yield from _iter_leaves(nodes, child, scale, {**path, feature: condition})


def _batch_leaves(leaves: list[Leaf]) -> Iterator[list[Leaf]]:
    """Yield batches of consecutive leaves that each fit in one lookup table."""
    batch: list[Leaf] = []
    for leaf in leaves:
        if len(_get_split_tests([*batch, leaf])) > _TESTS_PER_TABLE:
            yield batch
            batch = []
        batch.append(leaf)
    yield batch


def _get_split_tests(leaves: list[Leaf]) -> list[tuple[int, float]]:
    """Return the distinct (feature, threshold) pairs used in the leaves' path conditions."""
    conditions = (item for _, path in leaves for item in path.items())
    bounds = {
        (feature, bound)
        for feature, (low, high, _) in conditions
        for bound in (low, high)
    }
    return sorted(test for test in bounds if math.isfinite(test[1]))


def _tabulate(
    leaves: list[Leaf],
) -> tuple[list[tuple[int, float]], dict[int, np.ndarray]]:
    """Return the split tests and each feature's Shapley values, indexed by test result bitmask."""
    tests = _get_split_tests(leaves)
    shap_values = defaultdict(float)
    bitmasks = np.arange(1 << len(tests))
    presence_prob = (_POINTS[:, None, None] + 1) / 2
    goes_left = {test: (bitmasks >> bit) & 1 for bit, test in enumerate(tests)}
    for value, path in leaves:
        satisfied = np.array(
            [
                goes_left.get((feature, high), 1)
                * (1 - goes_left.get((feature, low), 0))
                for feature, (low, high, _) in path.items()
            ]
        )
        fracs = np.array([[frac] for *_, frac in path.values()])
        factors = presence_prob * satisfied + (1 - presence_prob) * fracs
        leave_one_out = factors.prod(axis=1, keepdims=True) / factors
        integral = np.average(leave_one_out, axis=0, weights=_POINT_WEIGHTS)
        for feature, contribution in zip(
            path, value * (satisfied - fracs) * integral, strict=True
        ):
            shap_values[feature] += contribution
    return tests, dict(shap_values)
