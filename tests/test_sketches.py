"""Tests that compare sketch estimates with exact results, including beyond sketch capacity."""

from collections import defaultdict

import pytest

from crewlens.operators import sketches
from crewlens.sources.tables import read_table
from tests.support import assert_rows, read_rows, table


def test_percentiles_are_observed_values_within_one_percent_rank_error(spark, odd_data):
    columns = ("department", "hire_date", "time_to_hire_days")
    large_group_df = spark.range(50_000).selectExpr(
        "'Large'", "date'2025-01-01'", "int(id * id % 9973)"
    )
    ats_df = read_table(spark, odd_data, "ats").select(*columns).union(large_group_df)
    days_by_group = defaultdict(list)
    for department, hire_date, days in ats_df.dropna(
        subset="time_to_hire_days"
    ).collect():
        days_by_group[department, hire_date and hire_date.year].append(days)

    result_rows = sketches.estimate_hiring_percentiles(ats_df).collect()

    assert {(r.department, r.hire_year): r.hires for r in result_rows} == {
        key: len(days) for key, days in days_by_group.items()
    }
    for row in result_rows:
        days = days_by_group[row.department, row.hire_year]
        for quantile, estimate in ((0.5, row.p50_days), (0.9, row.p90_days)):
            assert estimate in days
            assert (
                sum(value < estimate for value in days)
                <= (quantile + 0.01) * len(days) + 1
            )
            assert (
                sum(value <= estimate for value in days)
                >= (quantile - 0.01) * len(days) - 1
            )


def test_distinct_requester_count_is_exact_at_low_cardinality(spark, odd_data):
    emails_by_period = defaultdict(list)
    for case in read_rows(odd_data, "case_log"):
        if case["email"] is not None and (opened_at := case["opened_at"]):
            for period in (f"{opened_at:%Y-%m}", f"{opened_at:%Y}", "all"):
                emails_by_period[period].append(case["email"])
    result_df = sketches.estimate_distinct_requesters(
        read_table(spark, odd_data, "case_log")
    )
    assert_rows(
        result_df,
        [
            (period, len(emails), len(set(emails)))
            for period, emails in emails_by_period.items()
        ],
    )


def test_yearly_count_deduplicates_requesters_across_months(spark):
    cases_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS email",
        "timestamp_seconds(id div 100000 * 86400 * 31) AS opened_at",
    )
    result_rows = sketches.estimate_distinct_requesters(cases_df).collect()
    assert {row.period for row in result_rows} == {
        "1970-01",
        "1970-02",
        "1970-03",
        "1970",
        "all",
    }
    assert [row.requesters for row in result_rows] == [
        pytest.approx(100_000, rel=0.03)
    ] * 5


def test_detects_requester_exactly_at_frequency_threshold_in_long_tail(spark):
    cases_df = spark.range(100_000).selectExpr(
        """CASE WHEN id % 200 = 0 THEN 'edge' WHEN id % 500 = 2 THEN 'rare'
                WHEN id % 2 = 1 THEN 'desk' ELSE string(id) END AS email"""
    )
    bridge_df = table(
        spark, "id_bridge", [(1, None, None, "desk"), (2, None, None, "desk")]
    )
    result_df = sketches.find_frequent_requesters(cases_df, bridge_df)
    assert_rows(result_df, [("desk", 50_000, 2), ("edge", 500, 0)])
