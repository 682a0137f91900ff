"""Tests for splits, metrics and the smaller models, using brute force or holdout performance."""

import math
from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, desc, expr, lit

from crewlens.functions.bands import attrition_label
from crewlens.functions.rules import SIGNALS, has_signal
from crewlens.model import boosting, evaluation, resignation, signals, splits
from crewlens.plans import models
from crewlens.sources.tables import read_table
from tests.support import assert_rows, utc_timestamp, pairwise_auc, table


def make_labelled_df(spark, stayers, leavers, partitions=3):
    df = spark.range(0, stayers + leavers, numPartitions=partitions)
    return df.selectExpr("id AS employee_id", f"int(id < {leavers}) AS label")


@pytest.mark.parametrize(
    ("stayers", "leavers"), [(3001, 1002), (6, 1), (9, 0), (0, 3), (0, 0)]
)
def test_holdout_is_exact_stratified_20_percent(spark, stayers, leavers):
    rows = splits.with_split(make_labelled_df(spark, stayers, leavers)).collect()
    holdout = [row for row in rows if not row.is_train]
    assert len(rows) == stayers + leavers and len(holdout) == math.ceil(len(rows) / 5)
    assert abs(
        sum(row.label for row in holdout) * len(rows) - leavers * len(holdout)
    ) <= len(rows)
    assert all(row.weight is None for row in holdout)
    if stayers and leavers:
        balance = sum(row.weight * (row.label - 0.5) for row in rows if row.is_train)
        assert balance == pytest.approx(0, abs=1e-6)


def test_split_depends_on_seed_but_not_row_order(spark):
    def get_holdout_ids(df, seed=splits.SEED):
        return {
            row[0]
            for row in splits.with_split(df, seed).where("NOT is_train").collect()
        }

    holdout_ids = get_holdout_ids(make_labelled_df(spark, 900, 100))
    assert (
        get_holdout_ids(
            make_labelled_df(spark, 900, 100, 7).orderBy(desc("employee_id"))
        )
        == holdout_ids
    )
    assert (
        len(get_holdout_ids(make_labelled_df(spark, 900, 100), seed=1) & holdout_ids)
        < len(holdout_ids) / 2
    )
    assert {key // 100 for key in holdout_ids} == set(range(10))


@pytest.mark.parametrize("distinct_scores", [3, 10**6])
def test_ranking_metrics_match_brute_force(spark, distinct_scores):
    rng = Random(6)
    rows = [
        (key, rng.randrange(2), rng.randrange(distinct_scores) / distinct_scores)
        for key in rng.sample(range(-(10**15), 10**15), 999)
    ]
    scored = spark.createDataFrame(
        rows, "employee_id long, label int, risk_score double"
    )
    top_k = sorted(rows, key=lambda row: (-row[2], row[0]))[:149]
    hits = sum(label for _, label, _ in top_k)
    expected_auc = pytest.approx(pairwise_auc(scored.collect()))
    for stepped in (False, True):
        precision = evaluation.precision_at_top(scored, stepped=stepped)
        assert_rows(precision, [(999, 149, hits, hits / 149, top_k[-1][2])])
        assert evaluation.roc_auc(scored, stepped).first()[-1] == expected_auc


def test_signal_weights_match_row_level_logistic_regression(spark, medium_data):
    employees = read_table(spark, medium_data, "hris")
    flags = array(*(has_signal(name).cast("double") for name in SIGNALS))
    examples = employees.select(
        attrition_label(), array_to_vector(flags).alias("features")
    )
    weighted = examples.withColumn(
        "weight", splits.count_labels(examples).balancing_weight()
    )
    model = LogisticRegression(weightCol="weight", tol=1e-12).fit(weighted)

    expected = dict(
        zip(["intercept", *SIGNALS], [model.intercept, *model.coefficients])
    )
    assert dict(signals.fit_signal_weights(employees).collect()) == pytest.approx(
        expected, abs=1e-5
    )

    columns = dict(zip(SIGNALS, zip(*(row.features for row in examples.collect()))))
    ranked = (
        signals.compute_signal_importance(employees)
        .orderBy("importance_rank")
        .collect()
    )
    assert len(ranked) == 8 and ranked == sorted(
        ranked, key=lambda row: -row.mean_abs_shap
    )
    for row in ranked:
        values = columns[row.feature]
        mean = sum(values) / len(values)
        expected_shap = sum(
            abs(expected[row.feature] * (value - mean)) for value in values
        ) / len(values)
        assert row.mean_abs_shap == pytest.approx(expected_shap, abs=1e-5)


@pytest.mark.parametrize("flags", [[], ["Yes"], ["Yes", "No"]])
def test_signal_weights_are_finite_or_null_on_degenerate_data(spark, flags):
    employees = table(
        spark, "hris", [{"over_time": flag, "attrition": flag} for flag in flags]
    )
    weights = [weight for _, weight in signals.fit_signal_weights(employees).collect()]
    assert len(weights) == 9 and all(w is None or math.isfinite(w) for w in weights)


def test_out_of_fold_scores_are_predictive_and_folds_are_stratified(spark, medium_data):
    rows = models.out_of_fold_risk_scores(spark, medium_data).collect()
    assert len(rows) == read_table(spark, medium_data, "hris").count()
    assert 0.85 <= pairwise_auc(rows) <= 0.98
    for label in (0, 1):
        sizes = Counter(row.fold for row in rows if row.label == label)
        assert (
            set(sizes) == {1, 2, 3, 4, 5}
            and max(sizes.values()) - min(sizes.values()) <= 1
        )


def test_out_of_fold_auc_is_near_chance_on_random_labels(spark, medium_data):
    random_label = expr("IF(pmod(hash(employee_id), 4) = 0, 'Yes', 'No')")
    employees = models.materialize_analytics_ready(spark, medium_data).withColumn(
        "attrition", random_label
    )
    rows = boosting.cross_validated_scores(employees).collect()
    assert pairwise_auc(rows) == pytest.approx(0.5, abs=0.05)


def test_resignation_risk_generalizes_to_holdout_and_is_calibrated(spark, medium_data):
    rows = models.six_month_resignation_risk(spark, medium_data).collect()
    holdout = [row for row in rows if not row.is_train]
    assert len(holdout) == math.ceil(len(rows) / 5)
    assert 0.75 <= pairwise_auc(holdout) <= 0.99
    assert sum(r.risk_score for r in rows) == pytest.approx(
        sum(r.label for r in rows), rel=0.1
    )


@pytest.mark.parametrize("horizon", [date(2025, 12, 31), date(2024, 6, 2)])
def test_edge_case_rows_are_scored_even_without_resignations(spark, odd_data, horizon):
    rows = models.six_month_resignation_risk(
        spark, odd_data, date(2024, 6, 1), horizon
    ).collect()
    assert rows and all(0 <= row.risk_score <= 1 for row in rows)


def test_resignation_features_do_not_leak_post_cutoff_data(spark):
    cutoff = date(2025, 6, 30)
    horizon = date(2025, 12, 31)
    spells = [
        (1, 1, "Intern", cutoff, horizon, "Voluntary"),
        (2, 2, "Employee", cutoff, date(2026, 1, 1), "Voluntary"),
        (3, 3, "Employee", cutoff, horizon, "Involuntary"),
        (4, 4, "Employee", date(2020, 1, 1), cutoff, "Voluntary"),
        (5, 5, "Employee", date(2025, 7, 1), None),
    ]
    open_times = [
        utc_timestamp("2025-06-30T23:59:59.999999"),
        utc_timestamp("2025-07-01"),
        None,
    ]
    examples = resignation.build_resignation_examples(
        table(spark, "hris", zip(range(1, 7))),
        table(spark, "employment_spells", spells),
        table(spark, "id_bridge", [(1, None, None, "a@x")]),
        table(
            spark,
            "case_log",
            [(n, "a@x", None, None, 0, ts) for n, ts in enumerate(open_times)],
        ),
        cutoff,
        horizon,
    )
    assert "attrition" not in examples.columns
    actual = examples.select("employee_id", "label", "tickets")
    assert_rows(actual, [(1, 1, 1), (2, 0, 0), (3, 0, 0)])


def test_resignation_feature_indices_do_not_collide(spark):
    examples = table(spark, "hris", [(key, 30, f"Bureau {key}") for key in range(5000)])
    features_df = resignation.with_features(
        examples.drop("attrition").withColumn("label", lit(0))
    )
    index_counts = Counter(
        index for row in features_df.collect() for index in row.features.indices
    )
    assert Counter(index_counts.values())[1] == 5000 and set(index_counts.values()) == {
        1,
        5000,
    }


@pytest.mark.parametrize(
    "job", [models.out_of_fold_risk_scores, models.six_month_resignation_risk]
)
def test_empty_input_returns_no_scores(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()
