"""Gradient-boosted PII span classifier with calibrated thresholds, compiled to a SQL expression."""

from typing import NamedTuple

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, explode, expr, lit, pmod, when, xxhash64

from crewlens.llm.pii_candidates import KINDS, find_candidates
from crewlens.runtime.scratch import checkpoint_table

NUM_TREES = 12
MAX_DEPTH = 6
LEARNING_RATE = 0.3
MIN_ROWS_PER_LEAF = 8
MAX_CANDIDATES = 200_000
# Texts are split into this many folds; one is held out from training for calibration.
CALIBRATION_FOLDS = 4
# Cost of a missed span relative to a false positive (an unnecessary redaction).
FALSE_NEGATIVE_COST = 4


class SpanModel(NamedTuple):
    """SQL expression for the probability that `candidate` is PII, with a threshold per kind."""

    probability_sql: str
    thresholds: dict[str, float]

    def accepted(self, column: str) -> Column:
        """Return the spans in the candidate array `column` that meet their kind's threshold."""
        cases = " ".join(
            f"WHEN '{kind}' THEN {threshold}D"
            for kind, threshold in self.thresholds.items()
        )
        predicate = f"{self.probability_sql} >= CASE candidate.span.kind {cases} END"
        return expr(f"filter({column}, candidate -> {predicate}).span")


def train_span_model(
    labelled: DataFrame, max_candidates: int = MAX_CANDIDATES
) -> SpanModel:
    """Train a span classifier on `text` and its ground-truth `spans` (`kind`, `start`, `end`).

    A candidate is positive if it overlaps a ground-truth span of the same kind. At most
    `max_candidates` are sampled by hash. Raises ValueError unless the training and calibration
    sets each contain both positive and negative candidates.
    """
    candidate = explode(find_candidates(col("text"))).alias("candidate")
    samples = labelled.select(xxhash64("text").alias("draw"), "spans", candidate)
    kind, start, end = (
        col(f"candidate.span.{name}") for name in ("kind", "start", "end")
    )
    is_positive = exists(
        "spans",
        lambda span: (span.kind == kind) & (span.start < end) & (start < span.end),
    )
    samples = samples.select(
        "draw", "candidate", when(is_positive, 1.0).otherwise(0.0).alias("label")
    )
    samples = checkpoint_table(
        samples.orderBy("draw", "candidate").limit(max_candidates)
    )
    held_out = pmod("draw", lit(CALIBRATION_FOLDS)) == 0
    if samples.select(held_out, "label").distinct().count() < 4:
        raise ValueError("the labelled texts give too few right or wrong candidates")

    classifier = GBTClassifier(
        maxIter=NUM_TREES,
        maxDepth=MAX_DEPTH,
        stepSize=LEARNING_RATE,
        minInstancesPerNode=MIN_ROWS_PER_LEAF,
        seed=0,
    )
    features = array_to_vector(col("candidate.features")).alias("features")
    model = classifier.fit(samples.where(~held_out).select(features, "label"))
    roots = (tree._java_obj.rootNode() for tree in model.trees)
    margin_sql = " + ".join(map(_tree_to_sql, roots, model.treeWeights))
    calibration_rows = (
        samples.where(held_out).select(kind, expr(margin_sql), "label").collect()
    )
    kinds, margins, labels = map(np.array, zip(*calibration_rows))
    slope, intercept = _fit_platt_scaling(margins, labels)
    probs = 1 / (1 + np.exp(-(slope * margins + intercept)))
    return SpanModel(
        f"1 / (1 + exp(-({slope}D * ({margin_sql}) + {intercept}D)))",
        {
            name: _select_threshold(probs[kinds == name], labels[kinds == name] == 1)
            for name in KINDS
        },
    )


def _tree_to_sql(node: JavaObject, weight: float) -> str:
    if node.numDescendants() == 0:
        return f"{weight * node.prediction()}D"
    split = node.split()
    left = _tree_to_sql(node.leftChild(), weight)
    right = _tree_to_sql(node.rightChild(), weight)
    condition = f"candidate.features[{split.featureIndex()}] <= {split.threshold()}D"
    return f"IF({condition}, {left}, {right})"


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a sigmoid's slope and intercept to Platt's smoothed labels using Newton's method."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return weights.tolist()


def _select_threshold(probs: np.ndarray, is_positive: np.ndarray) -> float:
    """Select the lowest-cost threshold on held-out spans; ties favour the theoretical optimum."""

    def cost(threshold: float) -> tuple[int, float]:
        errors = FALSE_NEGATIVE_COST * np.sum(
            is_positive & (probs < threshold)
        ) + np.sum(~is_positive & (probs >= threshold))
        return errors, abs(threshold - 1 / (1 + FALSE_NEGATIVE_COST))

    return min((step / 20 for step in range(1, 20)), key=cost)
