"""Gradient-boosted risk models: training, scoring, explanation and persistence."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    avg,
    col,
    element_at,
    exp,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from crewlens.functions.bands import attrition_label, risk_segment
from crewlens.model import binned, scoring, shapley, splits
from crewlens.model.features import ATTRITION_FEATURES, FeatureEncoder
from crewlens.runtime import files
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import checkpoint_table
from crewlens.runtime.session import run_concurrently
from crewlens.runtime.sizes import repartition_if_small

log = logging.getLogger(__name__)

# Every tree level is one Spark job, so tasks must be large enough to amortize scheduling overhead.
# Partitioning determines the split candidates, so it depends only on the data, never the cluster.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_SMALL_TASKS = 128
TREES_PER_CHECKPOINT = 10
# At or above this row count, histogram-based training outweighs the Python task startup cost.
MIN_BINNED_ROWS = 200_000

# Each fold's model validates on one in `VALIDATION_PARTS` rows, and stops early once the relative
# improvement in validation loss drops below `MIN_RELATIVE_GAIN`.
VALIDATION_PARTS = 8
MIN_RELATIVE_GAIN = 1e-3

_EXPLANATION_COLUMNS = (
    "risk_score",
    "risk_segment",
    "base_value",
    "contributions",
    "top_driver",
)


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Positives (leavers) are always weighted to balance the classes."""

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    min_leaf_rows: int = 10
    bins: int = 64

    def __post_init__(self) -> None:
        if self.depth > shapley.MAX_DEPTH:
            raise ValueError(
                f"only trees up to depth {shapley.MAX_DEPTH} can be explained"
            )


DEFAULT_TREE_SETTINGS = TreeSettings()
# The defaults with a higher learning rate, since each fold uses early stopping.
CV_TREE_SETTINGS = TreeSettings(learning_rate=0.2)


@dataclass(frozen=True)
class RiskModel:
    """A fitted tree ensemble and the feature encoder it was trained with."""

    encoder: FeatureEncoder
    trees: GBTClassificationModel

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModel:
        """Load a model written by `save`."""
        gbt_model = GBTClassificationModel.load(files.child(folder, "trees"))
        return cls(FeatureEncoder.load(spark, folder), gbt_model)

    def save(self, folder: str) -> None:
        """Write the trees and the category codes into a new folder."""
        self.trees.save(files.child(folder, "trees"))
        self.encoder.save(folder)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `risk_score` and `risk_segment`. Nulls and unseen categories count as missing."""
        score = scoring.risk_score(df.sparkSession, self.trees)
        scored_df = self._encoded(df).select("*", score.alias("risk_score"))
        return scored_df.withColumn("risk_segment", risk_segment()).drop("features")

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the score, its SHAP `contributions` relative to `base_value`, and the `top_driver`.

        The top driver is the feature that raises the log-odds most; null if none raises them.
        """
        encoded_df = self._encoded(repartition_if_small(df, "employee_id"))
        max_contribution = array_max("contributions")
        max_position = array_position("contributions", max_contribution).cast("int")
        top_driver = when(
            max_contribution > 0,
            element_at(lit(list(self.encoder.features)), max_position),
        )
        # The base value and contributions sum to the log-odds, which avoids a second tree traversal.
        contributions = (
            get("contributions", index) for index in range(len(self.encoder.features))
        )
        score = 1 - 1 / (1 + exp(sum(contributions, col("base_value"))))
        return (
            shapley.with_contributions(encoded_df, self.trees)
            .withColumn("risk_score", score)
            .withColumns({"risk_segment": risk_segment(), "top_driver": top_driver})
            .select(
                *df.drop("features", *_EXPLANATION_COLUMNS).columns,
                *_EXPLANATION_COLUMNS,
            )
        )

    def importance(self, df: DataFrame) -> DataFrame:
        """Rank the features by mean absolute SHAP value over `df`."""
        importance_structs = (
            struct(
                (-zeroifnull(avg(F.abs(get("contributions", index))))).alias("negated"),
                lit(name).alias("feature"),
            )
            for index, name in enumerate(self.encoder.features)
        )
        return (
            self.explain(df)
            .agg(sort_array(array(*importance_structs)).alias("impacts"))
            .select(posexplode("impacts").alias("place", "impact"))
            .select(
                "impact.feature",
                F.abs("impact.negated").alias("mean_abs_shap"),
                (col("place") + 1).alias("importance_rank"),
            )
        )

    def _encoded(self, df: DataFrame) -> DataFrame:
        return df if "features" in df.columns else self.encoder.with_features(df)


@dataclass(frozen=True)
class TrainingResult:
    """A trained model and all input rows, with `label`, `is_train` and `features` columns."""

    model: RiskModel
    rows: DataFrame

    @property
    def holdout(self) -> DataFrame:
        """The rows held out from training."""
        return self.rows.where(~col("is_train"))


def train_attrition_model(
    analytics_df: DataFrame, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> TrainingResult:
    """Fit the attrition model on a stratified 80% split of a materialized analytics-ready table."""
    labelled_df = analytics_df.select("*", attrition_label())
    encoder = FeatureEncoder.fit(labelled_df, ATTRITION_FEATURES)
    holdout = splits.stratified_holdout(labelled_df)
    encoded_df = encoder.with_features(
        labelled_df.withColumn("is_train", holdout.is_train)
    )
    train_df = _prepare_examples(encoded_df.where("is_train"), holdout.training)
    return TrainingResult(
        RiskModel(encoder, _fit_model(train_df, settings)), encoded_df
    )


def cross_validated_scores(
    analytics_df: DataFrame, settings: TreeSettings = CV_TREE_SETTINGS
) -> DataFrame:
    """Return out-of-fold scores for a materialized analytics-ready table, using five folds."""
    labelled_df = analytics_df.select("*", attrition_label())
    label_counts = splits.count_labels(labelled_df)
    encoded_df = FeatureEncoder.fit(labelled_df, ATTRITION_FEATURES).with_features(
        labelled_df
    )
    fold = splits.assign_stratified_fold(labelled_df, label_counts).alias("fold")
    is_validation = (pmod(F.hash("employee_id"), lit(VALIDATION_PARTS)) == 0).alias(
        "watched"
    )
    examples_df = _prepare_examples(encoded_df, label_counts, fold, is_validation)

    def score_fold(fold_id: int) -> DataFrame:
        train_df = examples_df.where(col("fold") != fold_id)
        if train_df.select("watched").distinct().count() == 2:
            early_stopping_params = {
                "validationIndicatorCol": "watched",
                "validationTol": MIN_RELATIVE_GAIN,
            }
            gbt_model = _run_boosting(
                _build_classifier(settings).setParams(**early_stopping_params), train_df
            )
        else:
            # Too few rows for a validation split to justify more trees, so fit only one.
            gbt_model = _fit_model(train_df, replace(settings, trees=1))
        predictions_df = gbt_model.transform(examples_df.where(col("fold") == fold_id))
        return predictions_df.select("employee_id", "label", "fold", _risk_score())

    fold_tasks = [
        partial(score_fold, fold_id) for fold_id in range(1, splits.FOLDS + 1)
    ]
    scores_df = union_by_name(run_concurrently(analytics_df.sparkSession, fold_tasks))
    return scores_df.withColumn("risk_segment", risk_segment())


def _prepare_examples(
    df: DataFrame, label_counts: splits.LabelCounts, *kept: Column
) -> DataFrame:
    """Checkpoint `employee_id`, `label`, `kept` and `features`; add `vector` and a class `weight`.

    Spark samples split candidates per partition, so fixed partitioning makes training reproducible.
    """
    weight = label_counts.balancing_weight() if label_counts.negatives else lit(1.0)
    checkpointed_df = checkpoint_table(
        df.select("employee_id", "label", *kept, "features")
        .repartition(_choose_task_count(label_counts.total), "employee_id")
        .sortWithinPartitions("employee_id")
    )
    return checkpointed_df.withColumns(
        {"vector": array_to_vector("features"), "weight": weight}
    )


def _fit_model(
    examples_df: DataFrame, settings: TreeSettings
) -> GBTClassificationModel:
    """Fit the boosted trees. For empty input, return a single-leaf model that always scores 0.5."""
    if not examples_df.isEmpty():
        return _run_boosting(_build_classifier(settings), examples_df)
    log.warning("there are no employees to train on")
    zero_vector = array_to_vector(array_repeat(lit(0.0), len(ATTRITION_FEATURES)))
    labels_df = examples_df.sparkSession.range(2, numPartitions=1).toDF("label")
    placeholder_df = labels_df.withColumns({"vector": zero_vector, "weight": lit(1.0)})
    return _build_classifier(replace(settings, trees=1)).fit(placeholder_df)


def _run_boosting(
    learner: GBTClassifier, examples_df: DataFrame
) -> GBTClassificationModel:
    """Fit with Spark ML or the histogram-based trainer, whichever is faster for the row count."""
    if examples_df.count() < MIN_BINNED_ROWS:
        return learner.fit(examples_df)
    return binned.fit(learner, examples_df)


def _build_classifier(settings: TreeSettings) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="vector",
        weightCol="weight",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.bins,
        checkpointInterval=TREES_PER_CHECKPOINT,
        seed=splits.SEED,
    )


def _choose_task_count(num_rows: int) -> int:
    num_small_tasks = min(MAX_SMALL_TASKS, math.ceil(num_rows / MIN_ROWS_PER_TASK))
    return max(2, num_small_tasks, math.ceil(num_rows / MAX_ROWS_PER_TASK))


def _risk_score() -> Column:
    return vector_to_array(col("probability"))[1].alias("risk_score")
