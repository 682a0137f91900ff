"""Tests for report values on small, hand-checkable inputs, sort order and published outputs."""

import csv
from datetime import date
from pathlib import Path

import pytest

from crewlens.catalog import JOBS
from crewlens.errors import CheckFailed
from crewlens.jobs import dashboard, publishing
from crewlens.operators import anomalies, periods, reports
from crewlens.sinks.releases import OutputFolder
from tests.statements import STATEMENTS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    utc_timestamp,
    read_rows,
    table,
    write_tables,
)

# Report name -> (descending sort column, tie-breaker column).
SORT_ORDERS = {
    "turnover_by_dept": ("turnover_rate_pct", "department"),
    "turnover_by_tenure": ("turnover_rate_pct", "tenure_band"),
    "comp_analysis": ("avg_salary", "department"),
    "engagement_by_dept": ("low_engagement_pct", "department"),
    "overtime_by_dept": ("overtime_pct", "department"),
    "promotion_gap": ("stagnant_pct", "department"),
    "time_to_hire": ("avg_days_to_hire", "department"),
    "ticket_vs_attrition": ("attrition_rate_pct", "ticket_band"),
    "case_category_counts": ("tickets", "ticket_category"),
    "risk_segment_counts": ("employees", "risk_segment"),
    "high_risk_list": ("risk_score", "employee_id"),
}


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_reports_are_sorted(spark, small_data, name):
    sort_col, tie_breaker_col = SORT_ORDERS[name]
    sort_keys = [
        (-row[sort_col], row[tie_breaker_col] or "")
        for row in JOBS[name](spark, small_data).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_only_null_safe_report_has_zero_ticket_band(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        hris=[
            {"employee_id": key, "attrition": "Yes" if key == 1 else "No"}
            for key in (1, 2, 3)
        ],
        id_bridge=[(1, None, None, "a@x"), (2, None, None, "b@x")],
        case_log=[(key, "a@x") for key in range(8)],
    )
    assert_rows(
        JOBS["ticket_vs_attrition"](spark, data_dir), [("8+ tickets", 3, 33.33)]
    )
    null_safe_df = JOBS["ticket_vs_attrition_null_safe"](spark, data_dir)
    assert_rows(
        null_safe_df, [("8+ tickets", 1, 100.0), ("0 tickets", 2, 0.0)], ordered=True
    )


@pytest.mark.parametrize("filters", [(None, None), ("", "No"), ("Live Desk ", None)])
def test_extract_filters_are_optional(spark, odd_data, filters):
    department, attrition = filters
    expected_ids = [
        row["employee_id"]
        for row in read_rows(odd_data, "hris")
        if department in (None, "", row["department"])
        and attrition in (None, row["attrition"])
    ]
    result_df = JOBS["employees_filtered"](spark, odd_data, department, attrition)
    assert_rows(
        result_df.select("employee_id", "total_records"),
        [(key, len(expected_ids)) for key in expected_ids],
    )


def test_anomaly_flag_requires_both_signals(spark):
    rows = [("A", 0.1, 1.0), ("B", 0.1, 9.0), ("C", 0.5, 1.0), ("D", 0.5, 9.0)]
    departments_df = spark.createDataFrame(rows, ["department", *anomalies.SIGNALS])
    z = 3**0.5 / 2
    assert_rows(
        anomalies.with_anomaly_flag(departments_df).drop(*anomalies.SIGNALS),
        [
            ("A", -z, -z, False),
            ("B", -z, z, False),
            ("C", z, -z, False),
            ("D", z, z, True),
        ],
    )


def test_zero_variance_signal_has_null_z_score(spark):
    departments_df = spark.createDataFrame(
        [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)], anomalies.SIGNALS
    )
    assert_rows(
        anomalies.with_anomaly_flag(departments_df).drop(*anomalies.SIGNALS),
        [(None, -1.0, False), (None, 0.0, False), (None, 1.0, False)],
    )


def test_turnover_counts_distinct_employees_not_spells(spark):
    spells = [
        (1, 1, "Employee", date(2025, 1, 31), None),
        (2, 1, None, date(2025, 1, 1), date(2025, 3, 10), "Voluntary", 1),
        (3, 2, "Employee", date(2025, 1, 5), date(2025, 3, 31), "Involuntary", 1),
        (4, 3, "Intern", date(2024, 1, 1), None),
        (5, 4, "Employee", date(2025, 2, 1), date(2025, 1, 1), "Voluntary", 1),
    ]
    turnover_df = periods.monthly_turnover(
        table(spark, "employment_spells", spells), date(2025, 4, 1)
    )
    zero_turnover = (0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)
    assert_rows(
        turnover_df,
        [
            (date(2025, 1, 1), 0, 2, *zero_turnover),
            (date(2025, 2, 1), 2, 2, *zero_turnover),
            (date(2025, 3, 1), 2, 1, 2, 1, 1, 1, 2 / 1.5, 1 / 1.5, 1 / 1.5, 1 / 1.5),
            (date(2025, 4, 1), 1, 1, *zero_turnover),
        ],
    )


def test_tickets_before_separation_uses_90_day_windows(spark):
    spells_df = table(
        spark, "employment_spells", [(1, 1, None, None, date(2025, 6, 30), "Voluntary")]
    )
    bridge_df = table(spark, "id_bridge", [(1, None, None, "a@x")])
    dates_by_offset = {
        -1: "07-01",
        0: "06-30",
        89: "04-02",
        90: "04-01",
        179: "01-02",
        180: "01-01",
    }
    cases = [
        (offset, "a@x", None, None, None, utc_timestamp(f"2025-{day}"))
        for offset, day in dates_by_offset.items()
    ]
    result_df = periods.tickets_before_separation(
        spells_df, bridge_df, table(spark, "case_log", cases * 2)
    )
    assert_rows(result_df, [("Voluntary", 1, 2, 2, 0)])


def test_reports_are_published_as_tables_and_sorted_csv(spark, odd_data, output_dir):
    totals = publishing.publish_sql_reports(spark, odd_data, output_dir).collect()
    release = OutputFolder(spark, output_dir).latest()
    assert len(totals) == 10
    for name, *_ in totals:
        assert_rows(release.read_csv(name), release.read(name).collect())
    part_files = sorted(
        Path(release.location("hire_source_effectiveness_csv")).glob("part-*")
    )
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    rates = [float(row["attrition_rate_pct"]) for row in rows]
    assert len(set(rates)) > 1 and rates == sorted(rates)


def test_reports_with_missing_employees_are_not_published(
    spark, odd_data, output_dir, monkeypatch
):
    original_report = reports.overtime
    monkeypatch.setattr(
        reports, "overtime", lambda df: original_report(df).dropna(subset="department")
    )
    with pytest.raises(CheckFailed, match="overtime_by_dept"):
        publishing.publish_sql_reports(spark, odd_data, output_dir)
    assert not OutputFolder(spark, output_dir).releases


def test_dimension_with_duplicate_keys_is_not_published(
    spark, odd_data, output_dir, monkeypatch
):
    original_report = reports.source_attrition
    monkeypatch.setattr(
        reports,
        "source_attrition",
        lambda df: original_report(df).union(original_report(df)),
    )
    with pytest.raises(CheckFailed, match=dashboard.DIM_HIRE_SOURCE):
        dashboard.dashboard_dataset_refresh(spark, odd_data, output_dir)
    assert not OutputFolder(spark, output_dir).releases


def test_views_point_to_latest_release(spark, odd_data, small_data, tmp_path):
    for data_dir in (odd_data, small_data):
        dashboard.dashboard_dataset_refresh(
            spark, data_dir, str(tmp_path / "a"), database="people"
        )
    publishing.publish_sql_reports(
        spark, small_data, str(tmp_path / "b"), database="people"
    )
    employee_count = len(read_rows(small_data, "hris"))
    assert spark.table(f"people.{dashboard.FACT_EMPLOYEE}").count() == employee_count
    assert (
        spark.table("people.turnover_overall").first().total_employees == employee_count
    )


def test_promotion_gap_means_round_correctly_across_magnitudes(spark):
    expected_means = {
        (1000000.1, 4.5, 3.0, 8.7): 250004.08,
        (123456789012.345,): 123456789012.35,
        (-0.0049,): 0.0,
        (-1.005,): -1.01,
        (1e300, 1.0): 5e299,
    }
    rows = [
        {"department": str(mean), "years_since_last_promotion": years}
        for values, mean in expected_means.items()
        for years in values
    ]
    result_rows = reports.promotion_gaps(table(spark, "hris", rows)).collect()
    assert {row[0]: row[1] for row in result_rows} == {
        str(mean): mean for mean in expected_means.values()
    }


def test_published_reports_share_scans_and_match_standalone_sql(
    spark, odd_data, output_dir, monkeypatch
):
    original_write = publishing._write_report
    reports_scanning_hris = []

    def spy_write_report(release, name, report_df):
        if any("hris" in path for path in report_df.inputFiles()):
            reports_scanning_hris.append(name)
        return original_write(release, name, report_df)

    monkeypatch.setattr(publishing, "_write_report", spy_write_report)
    for name, *_ in publishing.publish_sql_reports(
        spark, odd_data, output_dir
    ).collect():
        assert_matches_sql(
            OutputFolder(spark, output_dir).read(name), odd_data, STATEMENTS[name]
        )
    assert sorted(reports_scanning_hris) == ["promotion_gap", "ticket_vs_attrition"]
