"""Tests for the boosted attrition model: label leakage, SHAP explanations and model jobs."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, when

from crewlens.catalog import JOBS
from crewlens.errors import CheckFailed
from crewlens.jobs import dashboard, executive, model_views, modelling
from crewlens.model import boosting, shapley, splits
from crewlens.model.boosting import TreeSettings, train_attrition_model
from crewlens.model.features import ATTRITION_FEATURES
from crewlens.plans.models import materialize_analytics_ready
from crewlens.runtime.scratch import materialize_table
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import CORE_TABLES
from tests.support import assert_rows, pairwise_auc, read_rows, stop, write_tables

SMALL_MODEL_SETTINGS = TreeSettings(trees=4, learning_rate=0.3, min_leaf_rows=2)


@pytest.fixture(scope="module")
def published(spark, small_data, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    modelling.model_and_anomalies(
        spark, small_data, model_dir, "first", SMALL_MODEL_SETTINGS
    )
    return OutputFolder(spark, model_dir)


def collect_scores(scored_df):
    return dict(scored_df.select("employee_id", "risk_score").collect())


def expected_output(nodes, node, features, coalition):
    """Return a tree's output, marginalising features outside `coalition` by training weight."""
    if node.leftChild < 0:
        return node.prediction
    children = nodes[node.leftChild], nodes[node.rightChild]
    if node.split.featureIndex in coalition:
        goes_right = (
            features[node.split.featureIndex] > node.split.leftCategoriesOrThreshold[0]
        )
        return expected_output(nodes, children[goes_right], features, coalition)
    weighted_outputs = (
        c.impurityStats[0] * expected_output(nodes, c, features, coalition)
        for c in children
    )
    return sum(weighted_outputs) / node.impurityStats[0]


def brute_force_shapley(nodes, features):
    """Compute exact Shapley values by enumerating all coalitions of a tree's split features."""
    split_features = {
        node.split.featureIndex for node in nodes.values() if node.leftChild >= 0
    }
    coalitions = (
        frozenset(c)
        for size in range(len(split_features) + 1)
        for c in combinations(split_features, size)
    )
    coalition_values = {
        coalition: expected_output(nodes, nodes[0], features, coalition)
        for coalition in coalitions
    }
    shap_values = [0.0] * len(features)
    for coalition in coalition_values:
        for index in split_features - coalition:
            marginal_gain = (
                coalition_values[coalition | {index}] - coalition_values[coalition]
            )
            shap_values[index] += marginal_gain / (
                len(split_features) * math.comb(len(split_features) - 1, len(coalition))
            )
    return shap_values


def test_contributions_match_brute_force_shapley_values(spark, published):
    model = modelling.load_published_model(published)
    input_df = published.read(modelling.SCORED).select(
        "employee_id", *ATTRITION_FEATURES
    )
    features = dict(
        model.encoder.with_features(input_df)
        .select("employee_id", "features")
        .collect()
    )
    trees = shapley.load_tree_nodes(spark, model.trees)
    for row in model.explain(input_df).take(8):
        shap_by_tree = [
            brute_force_shapley(nodes, features[row.employee_id]) for nodes in trees
        ]
        expected = [
            sum(
                2 * weight * value
                for weight, value in zip(model.trees.treeWeights, values)
            )
            for values in zip(*shap_by_tree)
        ]
        assert row.contributions == pytest.approx(expected, abs=1e-9)


def test_max_depth_trees_are_explained_with_byte_indexed_lookups(
    spark, small_data, monkeypatch
):
    settings = TreeSettings(trees=1, depth=shapley.MAX_DEPTH, min_leaf_rows=15)
    training = train_attrition_model(
        materialize_analytics_ready(spark, small_data), settings
    )
    (nodes,) = shapley.load_tree_nodes(spark, training.model.trees)
    original_tabulate = shapley._tabulate
    lookup_tables = []

    def spy_tabulate(leaves):
        lookup_tables.append(original_tabulate(leaves))
        return lookup_tables[-1]

    monkeypatch.setattr(shapley, "_tabulate", spy_tabulate)
    for row in shapley.with_contributions(training.rows, training.model.trees).take(8):
        expected = [2 * value for value in brute_force_shapley(nodes, row.features)]
        assert row.contributions == pytest.approx(expected, abs=1e-9)
    assert len(lookup_tables) > 1
    assert (
        max(len(lookup) for _, effects in lookup_tables for lookup in effects.values())
        <= 256
    )


@pytest.mark.parametrize("reuse_model", [True, False])
def test_contributions_sum_to_log_odds(spark, odd_data, published, reuse_model):
    model_dir = published.root if reuse_model else None
    rows = modelling.employee_risk_drivers(
        spark, odd_data, None, model_dir, SMALL_MODEL_SETTINGS
    ).collect()
    assert len(rows) == 60 and len({row.base_value for row in rows}) == 1
    for row in rows:
        log_odds = math.log(row.risk_score / (1 - row.risk_score))
        assert row.base_value + sum(row.contributions) == pytest.approx(
            log_odds, abs=1e-9
        )
        max_contribution = max(row.contributions)
        top_feature = ATTRITION_FEATURES[row.contributions.index(max_contribution)]
        assert row.top_driver == (top_feature if max_contribution > 0 else None)


def test_explain_returns_model_scores_without_separate_scoring_pass(
    published, monkeypatch
):
    model = modelling.load_published_model(published)
    scored_df = published.read(modelling.SCORED)
    monkeypatch.setattr(type(model.trees), "transform", stop)
    explained_df = model.explain(scored_df.drop("risk_score", "risk_segment"))
    assert collect_scores(explained_df) == pytest.approx(
        collect_scores(scored_df), abs=1e-14
    )
    segment_cols = ["employee_id", "risk_segment"]
    assert_rows(
        explained_df.select(segment_cols), scored_df.select(segment_cols).collect()
    )


def test_holdout_labels_do_not_leak_into_training(
    spark, small_data, published, monkeypatch
):
    scored_df = published.read(modelling.SCORED)
    is_train = col("employee_id").isin(*collect_scores(scored_df.where("is_train")))
    holdout = splits.Holdout(is_train, splits.count_labels(scored_df.where(is_train)))
    monkeypatch.setattr(splits, "stratified_holdout", lambda _: holdout)
    corrupted_label = when(is_train, col("attrition")).otherwise("Yes")
    analytics_df = materialize_analytics_ready(spark, small_data).withColumn(
        "attrition", corrupted_label
    )
    training = train_attrition_model(analytics_df.repartition(5), SMALL_MODEL_SETTINGS)
    assert collect_scores(training.model.score(training.rows)) == pytest.approx(
        collect_scores(scored_df)
    )


def test_metrics_and_importance_are_computed_on_holdout(published):
    holdout_df = published.read(modelling.SCORED).where("NOT is_train")
    rows = (
        modelling.load_published_model(published)
        .explain(holdout_df.drop("risk_score"))
        .collect()
    )
    top_k = sorted(rows, key=lambda row: (-row.risk_score, row.employee_id))[
        : len(rows) * 15 // 100
    ]
    n_train = published.read(modelling.SCORED).count() - len(rows)
    precision = sum(row.label for row in top_k) / len(top_k)
    assert_rows(
        modelling.read_model_log(published),
        [("first", n_train, len(rows), len(top_k), pairwise_auc(rows), precision)],
    )
    shap_by_feature = zip(*(row.contributions for row in rows))
    mean_abs_shap = [sum(map(abs, values)) / len(rows) for values in shap_by_feature]
    ranked = sorted(
        zip(ATTRITION_FEATURES, mean_abs_shap), key=lambda pair: (-pair[1], pair[0])
    )
    expected = [(*pair, rank) for rank, pair in enumerate(ranked, start=1)]
    assert_rows(published.read(modelling.IMPORTANCE), expected)


def test_standalone_jobs_reproduce_published_model(spark, small_data, published):
    importance_df = modelling.shap_feature_importance(
        spark, small_data, settings=SMALL_MODEL_SETTINGS
    )
    assert_rows(importance_df, published.read(modelling.IMPORTANCE).collect())
    metrics_df = modelling.attrition_model_metrics(
        spark, small_data, settings=SMALL_MODEL_SETTINGS
    )
    assert_rows(metrics_df, published.read(modelling.METRICS).collect())


def test_batch_scoring_matches_mllib_without_calling_transform(
    spark, small_data, monkeypatch
):
    settings = TreeSettings(trees=2, depth=shapley.MAX_DEPTH, min_leaf_rows=5)
    training = train_attrition_model(
        materialize_analytics_ready(spark, small_data), settings
    )
    inject_nans_sql = "transform(features, (v, at) -> IF(hash(employee_id, at) % 9 = 0, double('NaN'), v))"
    input_df = training.rows.withColumn("features", expr(inject_nans_sql))
    trees = training.model.trees
    predictions = trees.transform(
        input_df.withColumn("vector", array_to_vector("features"))
    ).collect()
    expected = {row.employee_id: row.probability[1] for row in predictions}
    monkeypatch.setattr(type(trees), "transform", stop)
    assert collect_scores(training.model.score(input_df)) == pytest.approx(
        expected, abs=1e-14
    )


def test_metrics_count_training_rows_without_scoring_them(spark, odd_data, monkeypatch):
    original_score = boosting.RiskModel.score
    scored_counts = []

    def spy_score(model, df):
        scored_counts.append(df.count())
        return original_score(model, df)

    monkeypatch.setattr(boosting.RiskModel, "score", spy_score)
    metrics = modelling.attrition_model_metrics(
        spark, odd_data, settings=TreeSettings(1)
    ).first()
    assert (metrics.n_train, metrics.n_test, scored_counts) == (48, 12, [12])


def test_model_is_independent_of_parallelism(spark, small_data, monkeypatch):
    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 2000)
    # Replicate the data because Spark only starts sampling split candidates at 10,000 rows.
    new_ids = expr(
        "explode(transform(sequence(1, 40), copy -> xxhash64(employee_id, copy)))"
    )
    analytics_df = materialize_analytics_ready(spark, small_data).withColumn(
        "employee_id", new_ids
    )
    salary = expr("pmod(employee_id, 100000) + IF(attrition = 'Yes', 0, 50000)")
    analytics_df = materialize_table(analytics_df.withColumn("annual_salary", salary))

    def score_with_parallelism(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        training = train_attrition_model(analytics_df, TreeSettings(trees=1))
        return collect_scores(training.model.score(training.rows))

    assert score_with_parallelism(2) == pytest.approx(score_with_parallelism(6))


def test_settings_reject_depth_above_shap_limit():
    with pytest.raises(ValueError, match="depth"):
        TreeSettings(depth=shapley.MAX_DEPTH + 1)


def test_repeated_run_id_returns_stored_results(
    spark, odd_data, published, monkeypatch
):
    monkeypatch.setattr(modelling, "train_attrition_model", stop)
    rerun_df = modelling.model_and_anomalies(spark, odd_data, published.root, "first")
    assert collect_scores(rerun_df) == collect_scores(published.read(modelling.SCORED))
    metrics_df = modelling.attrition_model_metrics(
        spark, odd_data, published.root, "first"
    )
    assert_rows(metrics_df, published.read(modelling.METRICS).collect())
    assert modelling.read_model_log(published).count() == 1


def test_training_runs_are_logged_even_with_empty_input(
    spark, odd_data, empty_data, output_dir
):
    modelling.attrition_model_metrics(
        spark, odd_data, output_dir, settings=TreeSettings(1)
    )
    assert modelling.model_and_anomalies(spark, empty_data, output_dir).isEmpty()
    log_df = modelling.read_model_log(OutputFolder(spark, output_dir))
    assert_rows(log_df.select("n_train", "n_test"), [(48, 12), (0, 0)])
    assert modelling.top_attrition_drivers(spark, empty_data, output_dir).isEmpty()


def test_top_drivers_are_ranked_by_mean_absolute_contribution(
    spark, small_data, published
):
    input_df = published.read(modelling.SCORED).drop("risk_score")
    rows = modelling.load_published_model(published).explain(input_df).collect()
    groups = {(True, None): [row for row in rows if not row.is_train]}
    expected = []
    for row in rows:
        groups.setdefault((False, row.department), []).append(row)
    for group_key, group_rows in groups.items():
        if group_key != (False, None) and len(group_rows) >= 5:
            shap_values = np.array([row.contributions for row in group_rows])
            ranked = sorted(
                zip(
                    -abs(shap_values).mean(axis=0),
                    ATTRITION_FEATURES,
                    shap_values.mean(axis=0),
                )
            )
            for rank, (neg_mean_abs_shap, feature, mean_shap) in enumerate(
                ranked[:5], start=1
            ):
                expected.append(
                    (
                        *group_key,
                        rank,
                        feature,
                        -neg_mean_abs_shap,
                        mean_shap,
                        len(group_rows),
                    )
                )
    assert_rows(
        modelling.top_attrition_drivers(spark, small_data, published.root), expected
    )
    assert_rows(
        modelling.top_attrition_drivers(
            spark, small_data, settings=SMALL_MODEL_SETTINGS
        ),
        expected,
    )


def test_partner_risk_view_covers_current_records(
    spark, small_data, published, output_dir
):
    rescored_df = modelling.score_updates_with_saved_model(
        spark, small_data, None, published.root
    )
    scores = collect_scores(published.read(modelling.SCORED)) | collect_scores(
        rescored_df
    )
    rows = model_views.publish_model_views(
        spark, small_data, output_dir, published.root
    ).collect()
    assert sorted(row.employee_id for row in rows) == sorted(scores)
    for row in rows:
        dept_scores = np.array(
            [scores[peer.employee_id] for peer in rows if peer[1] == row.department]
        )
        expected_mean = (
            pytest.approx(dept_scores.mean()) if len(dept_scores) >= 5 else None
        )
        assert row[-3:] == (len(dept_scores), sum(dept_scores > 0.66), expected_mean)
        assert (row.risk_segment == "High") == (scores[row.employee_id] > 0.66)
    view_df = OutputFolder(spark, output_dir).read(model_views.RISK_VIEW)
    assert view_df.columns == [
        "employee_id",
        "department",
        "job_role",
        "risk_segment",
        "top_driver",
    ]


@pytest.mark.parametrize(
    "job", ["publish_model_views", "score_updates_with_saved_model"]
)
def test_training_and_scoring_scan_case_log_once(spark, odd_data, job, monkeypatch):
    original_write = DataFrameWriter.parquet
    inputs_per_write = []

    def spy_write(writer, *args, **kwargs):
        inputs_per_write.append(writer._df.inputFiles())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert not JOBS[job](spark, odd_data, settings=TreeSettings(1)).isEmpty()
    assert (
        sum(any("case_log" in path for path in inputs) for inputs in inputs_per_write)
        == 1
    )


def test_downstream_jobs_score_employees_hired_after_training(
    spark, small_data, published, tmp_path
):
    tables = {name: read_rows(small_data, name) for name in CORE_TABLES}
    tables["hris"] += [
        row | {"employee_id": -row["employee_id"]} for row in tables["hris"]
    ]
    data_dir = write_tables(tmp_path, **tables)

    def run_job(job_name):
        return JOBS[job_name](spark, data_dir, model_dir=published.root)

    scores = collect_scores(run_job("dashboard_dataset_refresh"))
    high_risk_ids = [
        employee_id for employee_id, score in scores.items() if score > 0.66
    ]
    assert len(scores) == len(tables["hris"]) and min(high_risk_ids) < 0
    assert run_job("executive_report").where("position = 3").first().value == str(
        len(high_risk_ids)
    )
    assert run_job("kpi_by_department").where(
        "is_total"
    ).first().high_risk_count == len(high_risk_ids)
    view_rows = run_job("tier2_risk_view").where("risk_segment = 'High'").collect()
    assert len(view_rows) == len(high_risk_ids) and {
        row.top_driver for row in view_rows
    } <= set(ATTRITION_FEATURES)


def test_publish_sheets_rejects_null_risk_scores(spark, published, output_dir):
    score_with_nulls = when(col("is_train"), col("risk_score"))
    scored_df = published.read(modelling.SCORED).withColumn(
        "risk_score", score_with_nulls
    )
    with pytest.raises(CheckFailed, match="lack a risk score"):
        executive.publish_sheets(scored_df, OutputFolder(spark, output_dir))


def test_outbox_failure_is_logged_without_failing_job(
    spark, published, output_dir, monkeypatch, caplog
):
    monkeypatch.setattr(modelling, "post_alerts", stop)
    modelling.announce_model(published.latest(), OutputFolder(spark, output_dir))
    assert "were not posted" in caplog.text
    assert modelling.read_model_log(OutputFolder(spark, output_dir)).count() == 1


def test_saved_model_rescores_updates_without_retraining(
    spark, small_data, published, tmp_path, monkeypatch
):
    tables = {name: read_rows(small_data, name) for name in CORE_TABLES}
    existing_employee = tables["hris"][0]
    updates = [
        existing_employee | {"update_id": 1, "changed_at": 2, "attrition": "Changed"},
        existing_employee
        | {
            "update_id": 2,
            "changed_at": 1,
            "job_satisfaction": None,
            "tenure_years": 0.2,
        },
        {
            "update_id": 3,
            "changed_at": 1,
            "employee_id": -1,
            "department": "Never Seen",
        },
    ]
    data_dir = write_tables(tmp_path, hris_updates=updates * 2, **tables)
    monkeypatch.setattr(modelling, "train_attrition_model", stop)

    rescored_df = modelling.score_updates_with_saved_model(
        spark, data_dir, model_dir=published.root
    )

    new_row, existing_row = sorted(rescored_df.collect())
    assert (
        new_row.is_new and new_row.previous_score is None and 0 < new_row.risk_score < 1
    )
    previous_score = collect_scores(published.read(modelling.SCORED))[
        existing_employee["employee_id"]
    ]
    assert (existing_row.update_id, existing_row.is_new) == (1, False)
    assert existing_row.risk_score == existing_row.previous_score == previous_score


def test_rescoring_trains_only_on_first_run(spark, odd_data, output_dir, monkeypatch):
    first_run_df = modelling.score_updates_with_saved_model(
        spark, odd_data, output_dir, None, SMALL_MODEL_SETTINGS
    )
    monkeypatch.setattr(modelling, "train_attrition_model", stop)
    rerun_df = modelling.score_updates_with_saved_model(spark, odd_data, output_dir)
    assert_rows(rerun_df, first_run_df.collect())


def test_sheets_and_dashboard_use_model_scores(
    spark, small_data, published, output_dir
):
    scored_df = published.read(modelling.SCORED)
    fact_df = dashboard.dashboard_dataset_refresh(
        spark, small_data, model_dir=published.root
    )
    assert collect_scores(fact_df) == collect_scores(scored_df)
    executive.executive_report(spark, small_data, output_dir, published.root)
    high_risk_df = OutputFolder(spark, output_dir).read(executive.HIGH_RISK_LIST)
    assert (
        collect_scores(high_risk_df)
        == collect_scores(scored_df.where("risk_segment = 'High'"))
        != {}
    )


@pytest.mark.slow
def test_full_model_predicts_attrition_and_ranks_signal_above_noise(
    spark, medium_data, output_dir
):
    rows = modelling.model_and_anomalies(spark, medium_data, output_dir).collect()
    output = OutputFolder(spark, output_dir)
    assert modelling.load_published_model(output).trees.getNumTrees == 300
    assert 0.85 <= pairwise_auc(row for row in rows if not row.is_train) <= 0.98
    assert output.read(modelling.METRICS).first().precision_at_k >= 0.65
    rank_by_feature = dict(
        output.read(modelling.IMPORTANCE).select("feature", "importance_rank").collect()
    )
    signal_features = (
        "job_satisfaction",
        "engagement_score",
        "tenure_years",
        "over_time",
    )
    noise_features = ("time_to_hire_days", "name_match_score", "match_status")
    assert max(map(rank_by_feature.get, signal_features)) < min(
        map(rank_by_feature.get, noise_features)
    )
