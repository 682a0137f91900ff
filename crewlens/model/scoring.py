"""Vectorized batch scoring of a gradient-boosted model on the executors.

`GBTClassificationModel.transform` traverses every tree one row at a time. Here each split is a
single comparison over a whole batch, which gives the same scores up to floating-point rounding.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import arrow_udf, exp

from crewlens.model.histograms import BoostingStep, update_margins
from crewlens.model.shapley import load_tree_nodes


def risk_score(spark: SparkSession, model: GBTClassificationModel) -> Column:
    """Return the model's predicted probability for the `features` array column."""
    trees = zip(load_tree_nodes(spark, model), model.treeWeights, strict=True)
    steps = [_to_boosting_step(nodes, weight) for nodes, weight in trees]
    num_features = model.numFeatures

    @arrow_udf("double")
    def predict_margin(features: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy().reshape(-1, num_features).T.copy()
        # Spark's trees route NaN to the right child.
        values[np.isnan(values)] = np.inf
        return pa.array(update_margins(steps, values, np.zeros(len(features))))

    return 1 - 1 / (1 + exp(2 * predict_margin("features")))


def _to_boosting_step(nodes: Mapping[int, Row], weight: float) -> BoostingStep:
    """Convert a saved tree to a `BoostingStep` that splits on thresholds instead of bin indices."""
    levels, frontier = [], {1: nodes[0]}
    while splits := {
        n: node.split for n, node in frontier.items() if node.leftChild >= 0
    }:
        levels.append(
            {
                n: (s.featureIndex, *s.leftCategoriesOrThreshold)
                for n, s in splits.items()
            }
        )
        right = {2 * n + 1: nodes[frontier[n].rightChild] for n in splits}
        frontier = {
            2 * n: nodes.get(node.leftChild, node) for n, node in frontier.items()
        } | right
    leaf_values = np.zeros(2 << len(levels))
    leaf_values[list(frontier)] = [
        weight * node.prediction for node in frontier.values()
    ]
    return levels, leaf_values
