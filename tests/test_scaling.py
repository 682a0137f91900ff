"""Tests that skew handling preserves results and query plans avoid unnecessary reads."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from crewlens.catalog import JOBS
from crewlens.operators import joins
from crewlens.operators.ranking import find_values_at_ranks, with_preceding_totals
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, assert_rows, recorded_stages, collect_rows


@pytest.fixture
def without_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows where a third have join key 7 and another third have a null key."""
    join_key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(60_000).select(
        col("id").alias("employee_id"), join_key.alias("key")
    )


@pytest.fixture
def dimension(spark):
    return spark.range(30_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


def capture_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(
    without_broadcasts, skewed, dimension, how
):
    expected = collect_rows(skewed.join(dimension, "key", how))
    assert_rows(joins.lookup_join(skewed, dimension, "key", how), expected)


def test_lookup_join_skips_sampling_when_spread_by_is_join_key(
    spark, without_broadcasts, skewed, dimension
):
    with recorded_stages(spark) as stages:
        joined_df = joins.lookup_join(skewed, dimension, "key", spread_by="key")
    assert not stages
    assert_rows(joined_df, collect_rows(skewed.join(dimension, "key", "left")))


def test_hot_keys_returns_only_keys_that_cause_partition_skew(spark, skewed):
    assert set(joins.hot_keys(skewed, "key")) == {7, None}
    assert joins.hot_keys(skewed.where("key = 7"), "key") == [7]
    assert joins.hot_keys(spark.range(10**6).selectExpr("id % 100 AS key"), "key") == []


def test_duplicate_rows_are_salted_by_input_split(
    spark, without_broadcasts, configure, dimension
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(0, 60_000, numPartitions=40).select(lit(7).alias("key"))
    by_partition = joins.lookup_join_by_split(
        duplicates_df, dimension, "key", "inner"
    ).groupBy(spark_partition_id())
    partition_sizes = [size for _, size in by_partition.count().collect()]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 30_000


def test_lookup_join_spreads_hot_keys_across_partitions(
    without_broadcasts, configure, skewed, dimension
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    by_partition = joins.lookup_join(skewed, dimension, "key").groupBy(
        spark_partition_id()
    )
    partition_sizes = [
        row.size
        for row in by_partition.agg(count("*").alias("size"), F.max("value")).collect()
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_dataset_refresh",
        "nickname_resolved_match",
        "missing_link_suggestions",
        "identity_clusters",
        "key_audit",
        "employee_ticket_counts",
        "cases_before_separation",
        "department_monthly_signals",
        "feature_matrix",
        "pulled_employee_records",
        "stream_department_alerts",
    ],
)
def test_large_table_code_path_matches_sql(
    spark, odd_data, without_broadcasts, monkeypatch, name
):
    monkeypatch.setattr(joins, "KEY_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_SAMPLED_ROWS", 2)
    monkeypatch.setattr(joins, "HOT_KEYS_PER_PARTITION", 1000)
    monkeypatch.setattr("crewlens.runtime.sizes.MIN_TASK_BYTES", 1)
    monkeypatch.setattr("crewlens.model.features.MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(JOBS[name](spark, odd_data), odd_data, STATEMENTS[name])


def test_preceding_totals_match_exclusive_running_sum(spark):
    df = spark.range(1000).select("id", (col("id") % 2).alias("parity"))
    result_df = with_preceding_totals(df, "id", {"before": col("id")}, ["parity"])
    groups = [range(parity, 1000, 2) for parity in (0, 1)]
    expected = [pair for ids in groups for pair in zip(ids, accumulate(ids, initial=0))]
    assert_rows(result_df.select("id", "before"), expected)


def test_rule_roc_auc_uses_single_scan_without_checkpoint(spark, small_data, capsys):
    plan = capture_query_plan(JOBS["rule_roc_auc"](spark, small_data), capsys)
    assert plan.count("ReadSchema") == 1 and "ExistingRDD" not in plan


def test_values_at_ranks_match_full_sort(spark):
    rng = Random(2)
    values = [
        -(2**63),
        2**63 - 1,
        *[5] * 300,
        *(rng.randrange(-9000, 9000) for _ in range(700)),
    ]
    df = spark.createDataFrame(zip(values), "value long")
    ranks = [1, 2, 500, 1001, 1002]
    actual = find_values_at_ranks(
        df, col("value"), [(lit(True), rank) for rank in ranks]
    )
    assert actual == [sorted(values)[rank - 1] for rank in ranks]


def test_extract_filters_are_pushed_down(spark, small_data, capsys):
    plan = capture_query_plan(JOBS["employees_filtered"](spark, small_data), capsys)
    assert "EqualTo(department,Live Desk)" in plan and "EqualTo(attrition,Yes)" in plan
    assert "Window" not in plan


def test_report_prunes_unused_columns(spark, small_data, capsys):
    plan = capture_query_plan(JOBS["time_to_hire"](spark, small_data), capsys)
    assert "ReadSchema: struct<employee_id:bigint,department:string>" in plan
    assert "ReadSchema: struct<candidate_id:bigint,time_to_hire_days:int>" in plan


def test_query_plans_have_no_cross_joins_or_row_wise_python_udfs(
    spark, empty_data, capsys
):
    for name in STATEMENTS:
        if JOBS[name].__module__.startswith("crewlens.plans"):
            plan = capture_query_plan(JOBS[name](spark, empty_data), capsys)
            for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
                assert operator not in plan, f"{name} plans a {operator}"
