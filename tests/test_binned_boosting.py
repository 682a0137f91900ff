"""Tests that binned boosting, used for large tables, produces the same model as Spark MLlib."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from crewlens.catalog import JOBS
from crewlens.model import binned, boosting, forecast, shapley
from crewlens.model.boosting import RiskModel, TreeSettings, train_attrition_model
from crewlens.plans.models import materialize_analytics_ready
from crewlens.runtime.scratch import materialize_table
from tests.support import stop
from tests.test_attrition_model import collect_scores

SETTINGS = TreeSettings(trees=7, learning_rate=0.3, min_leaf_rows=50)


def copies(df, num_copies):
    """Replicate each employee `num_copies` times with new IDs and jittered salaries."""
    new_ids = expr(
        f"explode(transform(sequence(1, {num_copies}), copy -> xxhash64(employee_id, copy)))"
    )
    salary = expr("annual_salary + pmod(employee_id, 5000)")
    return materialize_table(
        df.withColumn("employee_id", new_ids).withColumn("annual_salary", salary)
    )


def train_and_score(df, settings=SETTINGS):
    training = train_attrition_model(df, settings)
    return collect_scores(training.model.score(training.rows))


def collect_node_stats(spark, model):
    """Return a sorted array of each node's tree index, row count, prediction, weight and gain."""
    node_stats = [
        (tree_index, node.rawCount, node.prediction, node.impurityStats[0], node.gain)
        for tree_index, tree in enumerate(shapley.load_tree_nodes(spark, model.trees))
        for node in tree.values()
    ]
    return np.array(sorted(node_stats))


@pytest.fixture(scope="module")
def ready(spark, medium_data):
    return materialize_analytics_ready(spark, medium_data)


def test_large_table_uses_binned_training_and_matches_mllib(
    spark, ready, output_dir, monkeypatch
):
    large_df = copies(ready, 51)
    with monkeypatch.context() as patch:
        patch.setattr(GBTClassifier, "fit", stop)
        train_attrition_model(large_df, SETTINGS).model.save(output_dir)
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", large_df.count())
    binned_model = RiskModel.load(spark, output_dir)
    mllib_training = train_attrition_model(large_df, SETTINGS)
    expected_scores = collect_scores(mllib_training.model.score(large_df))
    assert collect_scores(binned_model.score(large_df)) == pytest.approx(
        expected_scores, abs=1e-8
    )
    # Two features can split a node's rows identically, so compare node statistics, not splits.
    assert collect_node_stats(spark, binned_model) == pytest.approx(
        collect_node_stats(spark, mllib_training.model), rel=1e-10, abs=1e-8
    )


def test_parallelism_and_checkpointing_preserve_scores_without_cache_leaks(
    spark, ready, monkeypatch
):
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 500)
    existing_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    single_task_scores = train_and_score(ready)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 7)
    monkeypatch.setattr(binned, "MIN_ROWS_PER_TASK", 500)
    monkeypatch.setattr(binned, "MAX_DIRECT_RESULTS", 2)
    monkeypatch.setattr(binned, "TREES_PER_UPDATE", 1)
    monkeypatch.setattr(binned, "TREES_PER_CHECKPOINT", 3)
    assert train_and_score(ready) == single_task_scores
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= existing_rdd_ids


def test_updated_blocks_are_cached_deserialized_for_histogram_jobs(
    spark, ready, monkeypatch
):
    jsc = spark.sparkContext._jsc
    original_totals = binned._CachedBlocks.totals
    storage_levels = []
    existing_rdd_ids = set(jsc.getPersistentRDDs())

    def spy_totals(*args):
        result = original_totals(*args)
        (rdd_info,) = (
            rdd
            for rdd in jsc.sc().getRDDStorageInfo()
            if rdd.id() not in existing_rdd_ids
        )
        storage_levels.append(
            (rdd_info.storageLevel().deserialized(), rdd_info.storageLevel().useDisk())
        )
        return result

    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr(binned._CachedBlocks, "totals", spy_totals)
    train_attrition_model(
        ready, replace(SETTINGS, trees=binned.TREES_PER_UPDATE + 1, depth=1)
    )
    assert storage_levels == [(False, True)] * binned.TREES_PER_UPDATE + [(True, True)]


def test_histogram_estimates_reduce_job_count_without_affecting_scores(
    ready, monkeypatch
):
    settings = replace(SETTINGS, learning_rate=0.05)
    original_totals = binned._CachedBlocks.totals
    jobs = []
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr(
        binned._CachedBlocks,
        "totals",
        lambda *args: jobs.append(1) or original_totals(*args),
    )
    input_df = copies(ready, 10)
    expected = train_and_score(input_df, settings)
    baseline_job_count = len(jobs)
    assert baseline_job_count < 3 * settings.trees

    original_histogram = forecast.HistogramEstimator.histogram
    rng = np.random.default_rng(0)

    def noisy_histogram(self, path):
        estimate = original_histogram(self, path)
        return estimate * rng.random(estimate.shape) * (rng.random() < 0.8)

    monkeypatch.setattr(forecast.HistogramEstimator, "histogram", noisy_histogram)
    assert train_and_score(input_df, settings) == expected
    assert (
        baseline_job_count
        < len(jobs) - baseline_job_count
        <= settings.depth * settings.trees
    )


@pytest.mark.parametrize("attrition", ["'No'", "'Yes'", "over_time"])
def test_binned_training_matches_mllib_on_constant_or_separable_labels(
    ready, attrition, monkeypatch
):
    input_df = ready.withColumn("attrition", expr(attrition))
    settings = replace(SETTINGS, trees=3)
    expected = train_and_score(input_df, settings)
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 0)
    assert train_and_score(input_df, settings) == pytest.approx(expected, abs=1e-8)


def test_training_and_feature_importance_do_not_rematerialize_employee_table(
    ready, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_cols = set()

    def spy_write(writer, *args, **kwargs):
        written_cols.update(writer._df.columns)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 0)
    training = train_attrition_model(ready, replace(SETTINGS, trees=1))
    assert len(training.model.importance(training.holdout).collect()) == 19
    assert written_cols and "employee_id" not in written_cols


def test_binned_cross_validation_matches_mllib_early_stopping(ready, monkeypatch):
    settings = replace(SETTINGS, trees=40, learning_rate=0.8, depth=3)
    expected = collect_scores(boosting.cross_validated_scores(ready, settings))
    monkeypatch.setattr(GBTClassifier, "fit", stop)
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 0)
    actual = collect_scores(boosting.cross_validated_scores(ready, settings))
    assert actual == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    "job",
    [
        "score_updates_with_saved_model",
        "attrition_model_metrics",
        "nightly_refresh",
        "employee_risk_drivers",
        "shap_feature_importance",
        "publish_model_views",
        "refresh_from_exports",
    ],
)
def test_jobs_return_same_rows_with_binned_training(
    spark, small_data, job, monkeypatch
):
    def collect_flattened_rows():
        rows = JOBS[job](
            spark, small_data, settings=TreeSettings(trees=2, depth=2)
        ).collect()
        return [
            [v for x in row for v in (x if type(x) is list else [x])]
            for row in sorted(rows)
        ]

    expected = [pytest.approx(row, abs=1e-8) for row in collect_flattened_rows()]
    monkeypatch.setattr(GBTClassifier, "fit", stop)
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 0)
    assert collect_flattened_rows() == expected != []
