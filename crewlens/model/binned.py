"""Histogram-based gradient boosting for datasets on which `GBTClassifier` is too slow.

Produces the same model as `GBTClassifier`: the same split candidates, gains, leaves and stopping
rule. Spark's implementation handles each row as several objects at every tree level. Here rows stay
on the executors as one byte per feature plus a margin, and jobs aggregate their histograms with
vectorized operations. Histogram size depends on the tree settings, not on the row count.

One job computes histograms for all levels of the tree predicted by `HistogramEstimator`. A subtree
needs another job only if the exact histograms select a different split, so a tree never takes more
jobs than it has levels.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import ArrayType

from crewlens.model import histograms
from crewlens.model.forecast import HistogramEstimator, Path
from crewlens.model.histograms import RESIDUAL_UNIT, Levels, BoostingStep
from crewlens.runtime import files
from crewlens.runtime.frames import create_literal_df
from crewlens.runtime.scratch import ensure_checkpoint_root, create_scratch_dir
from crewlens.schemas import DOUBLE, INT, LONG, STRING, build_schema

MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 4_000_000
# Above this many tasks, histograms are merged on the executors first, using `treeReduce`.
MAX_DIRECT_RESULTS = 128
TREES_PER_UPDATE = 5
TREES_PER_CHECKPOINT = 50
# The sample size that `GBTClassifier` uses to find split candidates.
CANDIDATE_ROWS = 10_000
# Gains below this are floating-point noise.
MIN_GAIN = 1e-15

_SPLIT_SCHEMA = build_schema(
    featureIndex=INT, leftCategoriesOrThreshold=ArrayType(DOUBLE), numCategories=INT
)
_NODE_SCHEMA = build_schema(
    id=INT,
    prediction=DOUBLE,
    impurity=DOUBLE,
    impurityStats=ArrayType(DOUBLE),
    rawCount=LONG,
    gain=DOUBLE,
    leftChild=INT,
    rightChild=INT,
    split=_SPLIT_SCHEMA,
)


@dataclass
class _Node:
    """A tree node with its training row count, total weight, weighted residual and split."""

    path: Path
    rows: float
    weight: float
    residual: float
    gain: float = -1.0
    split: tuple[int, int] | None = None


def fit(learner: GBTClassifier, examples_df: DataFrame) -> GBTClassificationModel:
    """Fit the same model as `learner.fit`, given materialized examples weighted only by class.

    Feature values are read from the `features` array column. Ties in gain go to the first split,
    whereas in `learner.fit` they depend on floating-point rounding.
    """
    early_stopping = learner.isSet(learner.validationIndicatorCol)
    is_validation = (
        col(learner.getValidationIndicatorCol()) if early_stopping else lit(False)
    )
    df = examples_df.select(
        col(learner.getLabelCol()).cast("int").alias("label"),
        col(learner.getWeightCol()).alias("weight"),
        "features",
        is_validation.alias("watched"),
    )
    label_stats = np.zeros((2, 3))
    aggregations = F.max("weight"), count_if(~col("watched")), count_if("watched")
    for label, *stats in df.groupBy("label").agg(*aggregations).collect():
        label_stats[label] = stats
    weights, train_counts, validation_counts = label_stats.T
    thresholds, histogram_estimator = _sampled(
        df.where("NOT watched"), train_counts, weights, learner
    )

    trees, rates, best_loss = [], [], math.inf
    with closing(
        _CachedBlocks(df, train_counts.sum() + validation_counts.sum(), thresholds)
    ) as blocks:
        while early_stopping or len(trees) < learner.getMaxIter():
            # The first tree fits the labels as -1 and 1, which is half the residual at margin 0.
            scale, rate = (1.0, learner.getStepSize()) if trees else (0.5, 1.0)
            tree = _Tree(histogram_estimator, weights, scale * RESIDUAL_UNIT, learner)
            losses = tree.count(blocks)
            if early_stopping and trees:
                loss = (
                    RESIDUAL_UNIT * (losses @ weights) / (validation_counts @ weights)
                )
                if best_loss - loss < learner.getValidationTol() * max(loss, 0.01):
                    del trees[-1], rates[-1]
                    break
                best_loss = loss
            if len(trees) == learner.getMaxIter():
                break
            while tree.uncounted:
                tree.count(blocks)
            trees.append(tree.nodes)
            rates.append(rate)
            step = _to_boosting_step(tree.nodes, tree.levels, rate)
            blocks.add(step)
            histogram_estimator.advance(tree.upper_histograms(), step)
    return _to_spark_model(examples_df.sparkSession, learner, trees, rates, thresholds)


class _CachedBlocks:
    """Blocks of binned rows and their margins, cached on the executors.

    The latest few trees are sent with each job, which is cheaper than recaching margins per tree.
    """

    def __init__(
        self, df: DataFrame, num_rows: float, thresholds: Sequence[np.ndarray]
    ) -> None:
        ensure_checkpoint_root(df.sparkSession)
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_waves = math.ceil(num_rows / num_cores / MAX_ROWS_PER_TASK)
        binned_df = (
            df.select("label", "watched", "features")
            .coalesce(
                min(num_cores * num_waves, math.ceil(num_rows / MIN_ROWS_PER_TASK))
            )
            .mapInArrow(
                partial(histograms.binned, thresholds), histograms.BINNED_ROWS_SCHEMA
            )
        )
        self._sizes = [len(edges) + 1 for edges in thresholds]
        self._steps: tuple[BoostingStep, ...] = ()
        self._trees = 0
        self._cached: list[RDD] = []
        self._cache(binned_df.rdd.map(partial(histograms.first_block, thresholds)))

    def totals(
        self, levels: Levels, node_ids: Sequence[int], with_loss: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate `histograms.totals` over all rows, by node, statistic, label, feature and bin."""
        partition_fn = partial(
            histograms.totals, self._sizes, self._steps, levels, node_ids, with_loss
        )
        partials_rdd = self._cached[-1].mapPartitions(partition_fn)
        reduce_fn = (
            partials_rdd.reduce
            if partials_rdd.getNumPartitions() <= MAX_DIRECT_RESULTS
            else partials_rdd.treeReduce
        )
        packed, losses = reduce_fn(lambda acc, x: (acc[0] + x[0], acc[1] + x[1]))
        self.close(keep=1)
        bin_mask = np.greater.outer(self._sizes, range(max(self._sizes)))
        padded = np.zeros((*packed.shape[:-1], *bin_mask.shape), np.int64)
        padded[..., bin_mask] = packed
        return padded, losses

    def add(self, step: BoostingStep) -> None:
        """Add a fitted tree's predictions to the margins."""
        self._steps += (step,)
        self._trees += 1
        if self._trees % TREES_PER_UPDATE == 0:
            self._cache(self._cached[-1].map(partial(histograms.advanced, self._steps)))
            self._steps = ()
            if self._trees % TREES_PER_CHECKPOINT == 0:
                self._cached[-1].checkpoint()

    def close(self, keep: int = 0) -> None:
        """Unpersist all but the latest `keep` cached versions of the blocks."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _cache(self, blocks_rdd: RDD) -> None:
        # Every job has to decompress a serialized cache, so cache updated blocks deserialized.
        level = (
            StorageLevel.MEMORY_AND_DISK_DESER
            if self._trees
            else StorageLevel.MEMORY_AND_DISK
        )
        self._cached.append(blocks_rdd.persist(level))


class _Tree:
    """A tree under construction. Its splits are speculative until `uncounted` is empty."""

    def __init__(
        self,
        histogram_estimator: HistogramEstimator,
        weights: np.ndarray,
        residual_unit: float,
        learner: GBTClassifier,
    ) -> None:
        self._forecast = histogram_estimator
        self._weights = weights
        self._unit = residual_unit
        self._depth = learner.getMaxDepth()
        self._min_rows = learner.getMinInstancesPerNode()
        self._counted: dict[Path, np.ndarray] = {}
        self._grow()

    def count(self, blocks: _CachedBlocks) -> np.ndarray:
        """Compute exact histograms for the speculative subtrees in one job, then regrow the tree.

        Under a node with an exact histogram, the leaf with the most rows is derived by histogram
        subtraction. Only the first call computes the returned losses.
        """
        leaves_by_ancestor = defaultdict(list)
        for leaf in sorted(
            self.uncounted, key=lambda node_id: -self.nodes[node_id].rows
        ):
            ancestor = leaf
            while ancestor and self.nodes[ancestor].path not in self._counted:
                ancestor //= 2
            leaves_by_ancestor[ancestor].append(leaf)
        leaves_to_scan = [
            leaf
            for ancestor, leaves in leaves_by_ancestor.items()
            for leaf in (leaves[1:] if ancestor else leaves)
        ]
        num_levels = max(leaves_to_scan).bit_length()
        last_level_ids = [
            leaf << (num_levels - leaf.bit_length()) for leaf in leaves_to_scan
        ]
        totals, losses = blocks.totals(
            self.levels[: num_levels - 1], last_level_ids, not self._counted
        )
        leaf_histograms = dict(zip(leaves_to_scan, totals, strict=True))
        for ancestor, leaves in leaves_by_ancestor.items():
            if ancestor:
                leaf_histograms[leaves[0]] = self._counted[
                    self.nodes[ancestor].path
                ] - sum(map(leaf_histograms.get, leaves[1:]))
            for leaf in leaves:
                for depth in range(ancestor.bit_length(), leaf.bit_length()):
                    path = self.nodes[leaf].path[:depth]
                    self._counted[path] = (
                        self._counted.get(path, 0) + leaf_histograms[leaf]
                    )
        self._grow()
        return losses

    def upper_histograms(self) -> dict[Path, np.ndarray]:
        """Return the exact histograms above the last split level, which needs no estimates."""
        return {
            path: hist
            for path, hist in self._counted.items()
            if len(path) + 1 < self._depth
        }

    def _grow(self) -> None:
        root_stats = self._measures(self._histogram(())[:, :, 0].sum(axis=-1))
        self.nodes, self.levels, frontier = {1: _Node((), *root_stats)}, [], [1]
        self.uncounted = set() if self._counted else {1}
        for depth in range(1, self._depth + 1):
            for node_id in frontier:
                if self.nodes[node_id].path not in self._counted:
                    self.uncounted.add(node_id)
                if depth < self._depth or node_id not in self.uncounted:
                    self._split(node_id)
            if not (
                level := {
                    n: self.nodes[n].split for n in frontier if self.nodes[n].split
                }
            ):
                break
            self.levels.append(level)
            self.uncounted -= set(level)
            frontier = [2 * node_id + side for node_id in level for side in (0, 1)]

    def _split(self, node_id: int) -> None:
        node = self.nodes[node_id]
        cumulative = self._histogram(node.path).cumsum(axis=-1)
        left = self._measures(cumulative)
        right = self._measures(cumulative[..., -1:] - cumulative)
        gains = _compute_split_gains(left, right, self._min_rows)
        best_split = divmod(int(gains.argmax()), gains.shape[1])
        if gains[best_split] > MIN_GAIN:
            node.gain, node.split = gains[best_split], best_split
            self.nodes[2 * node_id] = _Node(
                (*node.path, (*best_split, False)), *left[:, *best_split]
            )
            self.nodes[2 * node_id + 1] = _Node(
                (*node.path, (*best_split, True)), *right[:, *best_split]
            )

    def _histogram(self, path: Path) -> np.ndarray:
        return (
            self._counted[path]
            if path in self._counted
            else self._forecast.histogram(path)
        )

    def _measures(self, histogram: np.ndarray) -> np.ndarray:
        (neg_counts, pos_counts), (neg_residuals, pos_residuals) = histogram
        weight = self._weights[0] * neg_counts + self._weights[1] * pos_counts
        residual = self._unit * (
            self._weights[1] * pos_residuals - self._weights[0] * neg_residuals
        )
        return np.array([neg_counts + pos_counts, weight, residual])


def _sampled(
    training: DataFrame,
    label_counts: np.ndarray,
    weights: np.ndarray,
    learner: GBTClassifier,
) -> tuple[list[np.ndarray], HistogramEstimator]:
    """Build per-feature split candidates and a histogram estimator from `learner.fit`'s sample."""
    spark = training.sparkSession
    bins = min(learner.getMaxBins(), int(label_counts.sum()))
    fraction = min(1.0, max(bins * bins, CANDIDATE_ROWS) / float(label_counts.sum()))
    if fraction < 1:
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            learner.getSeed()
        ).nextInt()
        java_sample = training._jdf.javaRDD().sample(False, fraction, seed)
        java_sample = spark._jsparkSession.createDataFrame(
            java_sample, training._jdf.schema()
        )
        training = DataFrame(java_sample, spark)
    sample = training.collect()
    columns = np.array([row.features for row in sample]).T
    row_weights = np.array([row.weight for row in sample])
    total_weight = fraction * (label_counts @ weights)
    thresholds = [
        _compute_quantile_thresholds(column, row_weights, total_weight, bins)
        for column in columns
    ]
    labels = np.array([row.label for row in sample])
    bins_per_feature = [len(edges) + 1 for edges in thresholds]
    return thresholds, HistogramEstimator(
        labels,
        histograms.assign_bins(thresholds, columns),
        bins_per_feature,
        label_counts,
    )


def _compute_quantile_thresholds(
    column: np.ndarray, weights: np.ndarray, total: float, bins: int
) -> np.ndarray:
    """Return midpoint thresholds for equal-weight bins, assigning the rest of `total` to value 0."""
    column, weights = column[column != 0], weights[column != 0]
    if (remaining_weight := total - weights.sum()) > 100 * len(column) * np.finfo(
        float
    ).eps:
        column = np.append(column, 0.0)
        weights = np.append(weights, remaining_weight)
    values, value_indices = np.unique(column, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cumulative_weights = np.bincount(value_indices, weights).cumsum()
    target = total / bins
    split_indices = []
    for i in range(len(midpoints)):
        if abs(cumulative_weights[i] - target) < abs(
            cumulative_weights[i + 1] - target
        ):
            split_indices.append(i)
            target += total / bins
    return midpoints[split_indices]


def _compute_split_gains(
    left: np.ndarray, right: np.ndarray, min_rows: int
) -> np.ndarray:
    """Return each split's residual variance reduction, or 0 if a child has under `min_rows` rows."""
    counts, weights, residuals = np.stack([left, right], axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        weight_fractions = weights / weights.sum(axis=0)
        means = residuals / weights
    return np.where(
        counts.min(axis=0) >= min_rows,
        weight_fractions.prod(axis=0) * np.subtract(*means) ** 2,
        0,
    )


def _to_boosting_step(
    tree: dict[int, _Node], levels: Levels, learning_rate: float
) -> BoostingStep:
    leaf_values = np.zeros(2 << len(levels))
    for node_id, node in tree.items():
        if not node.split:
            remaining_depth = len(levels) + 1 - node_id.bit_length()
            leaf_values[node_id << remaining_depth] = learning_rate * (
                node.residual / node.weight
            )
    return levels, leaf_values


def _to_spark_model(
    spark: SparkSession,
    learner: GBTClassifier,
    trees: Sequence[dict[int, _Node]],
    rates: Sequence[float],
    thresholds: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Write the trees in Spark ML's model format and load them. Variances are unknown, so are NaN."""

    def build_metadata_json(class_name: str, param_map: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "sparkVersion": spark.version,
        }
        params = {"uid": learner.uid, "paramMap": param_map, "defaultParamMap": {}}
        return json.dumps({**header, "timestamp": 0, **params, **extra})

    def serialize_node(node_id: int, node: _Node, spark_ids: dict[int, int]) -> tuple:
        split_fields = (-1, -1, (-1, [], -1))
        if node.split:
            feature, split_bin = node.split
            split = (feature, [thresholds[feature][split_bin]], -1)
            split_fields = (spark_ids[2 * node_id], spark_ids[2 * node_id + 1], split)
        prediction = node.residual / node.weight
        impurity_stats = [node.weight, node.residual, math.nan]
        return (
            spark_ids[node_id],
            prediction,
            math.nan,
            impurity_stats,
            int(node.rows),
            node.gain,
            *split_fields,
        )

    node_rows = []
    model_dir = create_scratch_dir(spark)
    for tree_id, tree in enumerate(trees):
        spark_ids = {node_id: index for index, node_id in enumerate(sorted(tree))}
        node_rows += [
            (tree_id, serialize_node(node_id, node, spark_ids))
            for node_id, node in tree.items()
        ]
    tree_metadata = build_metadata_json("regression.DecisionTreeRegressionModel", {})
    tree_rows = [(tree_id, tree_metadata, rate) for tree_id, rate in enumerate(rates)]
    for name, df in (
        (
            "data",
            create_literal_df(
                spark, node_rows, build_schema(treeID=INT, nodeData=_NODE_SCHEMA)
            ),
        ),
        (
            "treesMetadata",
            create_literal_df(
                spark, tree_rows, build_schema(_1=INT, _2=STRING, _3=DOUBLE)
            ),
        ),
    ):
        df.coalesce(1).write.parquet(files.child(model_dir, name))
    param_map = {
        param.name: value for param, value in learner.extractParamMap().items()
    }
    extra_metadata = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    model_metadata = build_metadata_json(
        "classification.GBTClassificationModel", param_map, **extra_metadata
    )
    files.create_file(
        spark, files.child(model_dir, "metadata", "part-00000"), model_metadata
    )
    return GBTClassificationModel.load(model_dir)
