"""Tests against results hand-computed from the definitions for a fictional five-person company."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from crewlens.catalog import JOBS
from crewlens.schemas import HRIS
from tests.statements import STATEMENTS
from tests.support import (
    assert_rows,
    utc_timestamp,
    collect_rows,
    run_sql,
    write_tables,
)

DESK, N = "Live Desk", None

# Rule-based risk points for these employees: 93, 32, 29, 41 and 0, respectively.
ANN = (1, 30, DESK, "Editor", 0.5, 40000, 1, 1, 1, "Yes", 0.0, 3, "Office", "Yes")
BOB = (2, 40, DESK, "Editor", 4.0, 60001, 3, 4, 3, "Yes", 3.25, 3, "Home", "No")
CY = (3, 50, "Arts", "Host", 10.0, 80000, 2, 2, 2, "No", 3.0, 4, "Office", "yes")
DI = (4, 20, "Arts", N, 1.0, 0, 4, N, 1, "No", 2.0, 2, "Split", "Yes")
EVE = (5, 64, N, "Host", N, N, 3, 3, 3, "Y", N, 3, N, "No")
# Rule-based risk points for these updates: 55 and 0, respectively.
ANN_TRANSFERRED = (
    1,
    30,
    "Arts",
    "Editor",
    0.5,
    40000,
    3,
    1,
    1,
    "No",
    0.0,
    3,
    "Office",
    "Yes",
)
NEW_EMPLOYEE = (6, *[N] * 13)

JANUARY_TIMESTAMPS = {day: utc_timestamp(f"2026-01-{day:02}") for day in (5, 7, 10)}


def body(*records):
    record_dicts = [
        dict(zip(HRIS.names, r)) if isinstance(r, tuple) else r for r in records
    ]
    return json.dumps({"data": record_dicts})


def make_ticket(*values, opened):
    return (*values, opened and utc_timestamp(opened), JANUARY_TIMESTAMPS[5])


TABLES = {
    "hris": [ANN, BOB, CY, DI, EVE],
    "id_bridge": [
        (1, 11, "Ann Lee", "desk@x"),
        (2, 12, "Robert Bell", "desk@x"),
        (3, 12, "Cy Roe", "Cy@x"),
        (4, 99, "Di Fox", N),
        (9, 13, "Ed Poe", "ed@x"),
    ],
    "ats": [
        (11, "ANN Lee", "Arts", "Editor", "Referral", 10, date(2024, 3, 1)),
        (12, "Bob Bell", DESK, "Editor", "Agency", 25, date(2021, 6, 1)),
        (13, "Ed Poe", "Live Desk ", N, "Agency", 100, N),
        (14, "Flo Orr"),
    ],
    "nicknames": [("BOB", "Robert")],
    "case_log": [
        *[make_ticket(1, "desk@x", "Pay", 1, 1, opened="2025-11-05")] * 2,
        make_ticket(2, "desk@x", N, 2, N, opened="2025-12-31T23:59:59"),
        make_ticket(3, " cy@x", "Leave", 31, 0, opened="2025-12-01"),
        make_ticket(4, N, "Leave", N, 0, opened=N),
        make_ticket(5, "Cy@x", "Travel", 0, 0, opened="2025-11-30"),
    ],
    "employment_spells": [
        (1, 1, "Employee", date(2025, 10, 1), date(2025, 11, 30), "Voluntary", 1),
        (2, 2, N, date(2025, 11, 15)),
        (3, 2, "Employee", date(2025, 12, 1)),
        (4, 3, "Contractor", date(2025, 10, 1)),
        (5, 9, "Employee", date(2025, 12, 31)),
        (6, 4, "Employee", date(2025, 11, 10), date(2025, 11, 1), "Involuntary", 1),
    ],
    "hris_updates": [
        (1, JANUARY_TIMESTAMPS[10], JANUARY_TIMESTAMPS[10], *ANN_TRANSFERRED),
        (2, JANUARY_TIMESTAMPS[5], JANUARY_TIMESTAMPS[10], *ANN),
        *[(3, JANUARY_TIMESTAMPS[7], JANUARY_TIMESTAMPS[10], *NEW_EMPLOYEE)] * 2,
    ],
    "api_payloads": [
        (
            1,
            "employees",
            JANUARY_TIMESTAMPS[7],
            200,
            body((2, 41, *BOB[2:-1]), CY, (7,), {"age": 1}),
        ),
        (2, "employees", JANUARY_TIMESTAMPS[5], 200, body(BOB)),
        (
            3,
            "cases",
            JANUARY_TIMESTAMPS[5],
            200,
            body({"case_id": 8, "email": "a@x", "escalated": 1}),
        ),
        (
            4,
            "cases",
            JANUARY_TIMESTAMPS[7],
            200,
            body({"case_id": 8, "email": "b@x", "days_to_resolve": 2}),
        ),
        (5, "cases", JANUARY_TIMESTAMPS[10], 500, body({"case_id": 8, "email": "c@x"})),
    ],
}


def expected_driver_row(feature, points, share, rank):
    return feature, share, 2 * share * (1 - share) * points / 102, rank


EXPECTED_ORDERED = {
    "turnover_overall": [(5, 2, 40.0)],
    "turnover_by_dept": [("Arts", 2, 1, 50.0), (DESK, 2, 1, 50.0), (N, 1, 0, 0.0)],
    "turnover_by_tenure": [
        ("0-1 years", 1, 100.0),
        ("1-2 years", 1, 100.0),
        ("10+ years", 2, 0.0),
        ("2-5 years", 1, 0.0),
    ],
    "comp_analysis": [
        (DESK, 2, 40000, 50001, 60001, 50.0),
        ("Arts", 2, 0, 40000, 80000, N),
        (N, 1, N, N, N, N),
    ],
    "engagement_by_dept": [
        ("Arts", 2.0, 1, 2, 50.0),
        (DESK, 2.5, 1, 2, 50.0),
        (N, 3.0, 0, 1, 0.0),
    ],
    "overtime_by_dept": [
        (DESK, 2, 2, 100.0, 50.0),
        (N, 1, 0, 0.0, N),
        ("Arts", 2, 0, 0.0, N),
    ],
    "promotion_gap": [
        (DESK, 1.63, 1, 2, 50.0),
        (N, N, 0, 1, 0.0),
        ("Arts", 2.5, 0, 2, 0.0),
    ],
    "time_to_hire": [("Arts", 1, 25.0, 25, 25), (DESK, 2, 17.5, 10, 25)],
    "hire_source_effectiveness": [("Agency", 2, 0, 0.0), ("Referral", 1, 1, 100.0)],
    "department_counts": [("Arts", 2), (DESK, 2)],
    "department_breakdown": [
        ("Arts", 2, "50.0%", "$40,000", 2.0, 0),
        (DESK, 2, "50.0%", "$50,000", 2.5, 1),
    ],
    "risk_segment_counts": [
        ("Low", 2, 0.4, 0),
        (N, 1, 0.2, 0),
        ("High", 1, 0.2, 1),
        ("Medium", 1, 0.2, 1),
    ],
    "risk_calibration": [
        (9, 1, 93 / 102, 1.0, 0.5),
        (4, 1, 41 / 102, 1.0, 1.0),
        (3, 1, 32 / 102, 0.0, 1.0),
        (2, 1, 29 / 102, 0.0, 1.0),
        (0, 1, 0.0, 0.0, 1.0),
    ],
    "case_category_counts": [("Leave", 2), ("Pay", 2), ("Travel", 1)],
    "sql_text_report": [
        (2021, N, 1, 1, 0, 0.0),
        (2021, "Pay", 2, 1, 0, 0.0),
        (2021, "Travel", 1, 1, 0, 0.0),
        (2024, N, 1, 1, 1, 100.0),
        (2024, "Pay", 2, 1, 1, 100.0),
    ],
}

EXPECTED_UNORDERED = {
    "time_to_hire_median": [("Arts", 1, 25.0), (DESK, 2, 17.5)],
    "hiring_source_summary": [("Agency", 2, 62.5), ("Referral", 1, 10.0)],
    "department_summary": [
        (DESK, 2, 50.0, 100.0, 50.0, 50001, 2.5, 17.5),
        ("Arts", 2, 50.0, 0.0, 0.0, 40000, 2.0, 25.0),
        (N, 1, 0.0, 0.0, 0.0, N, 3.0, N),
    ],
    "executive_report": [
        (1, "Total Headcount", "5"),
        (2, "Attrition Rate", "40.0%"),
        (3, "High Risk Employees", "1"),
        (4, "Avg Engagement Score (1-4)", "2.50"),
        (5, "Avg Annual Salary", "$45,000"),
        (6, "Anomalous Departments", "0"),
    ],
    "candidates_filtered": [(*TABLES["ats"][1], 1)],
    "pull_drift": [
        (2, 1, "changed", "age,attrition"),
        (3, 1, "same", N),
        (7, 1, "new", N),
    ],
    "merge_hris_updates": [
        (*ANN_TRANSFERRED, 1, "updated"),
        (*NEW_EMPLOYEE, 3, "inserted"),
        *((*employee, N, "untouched") for employee in (BOB, CY, DI, EVE)),
    ],
    "employee_history": [
        (1, 1, *ANN[1:], N, N, JANUARY_TIMESTAMPS[10], False),
        (1, 2, *ANN_TRANSFERRED[1:], 1, JANUARY_TIMESTAMPS[10], N, True),
        (6, 1, *NEW_EMPLOYEE[1:], 3, JANUARY_TIMESTAMPS[7], N, True),
        *(
            (employee[0], 1, *employee[1:], N, N, N, True)
            for employee in (BOB, CY, DI, EVE)
        ),
    ],
    "nickname_resolved_match": [
        (1, 1.0, 1.0, "OK"),
        (2, 4 / 9, 1.0, "OK"),
        *((employee_id, 0.0, 0.0, "REVIEW") for employee_id in (3, 4, 5)),
    ],
    "key_audit": [
        ("employee_not_in_bridge", 5),
        ("employee_without_candidate", 4),
        ("bridge_unknown_employee", 9),
        ("candidate_not_in_bridge", 14),
        ("candidate_shared", 12),
        ("case_unknown_email", 3),
        ("case_unknown_email", 4),
    ],
    "domain_audit": [
        ("hris", 3, "attrition", "invalid"),
        ("hris", 4, "age", "invalid"),
        ("hris", 4, "annual_salary", "invalid"),
        ("hris", 4, "engagement_score", "missing"),
        ("hris", 4, "years_since_last_promotion", "invalid"),
        ("hris", 5, "tenure_years", "missing"),
        ("hris", 5, "annual_salary", "missing"),
        ("hris", 5, "over_time", "invalid"),
        ("hris", 5, "years_since_last_promotion", "missing"),
        ("ats", 13, "time_to_hire_days", "invalid"),
        ("ats", 14, "time_to_hire_days", "missing"),
        ("case_log", 2, "escalated", "missing"),
        ("case_log", 3, "days_to_resolve", "invalid"),
        ("case_log", 4, "days_to_resolve", "missing"),
    ],
    "spell_audit": [
        ("spell_without_worker_type", 2),
        ("spell_ends_before_start", 6),
        ("spell_with_regretted_dismissal", 6),
        ("employee_without_spell", 5),
        ("employee_not_in_hris", 9),
        ("employee_with_overlapping_spells", 2),
    ],
    "feature_matrix": [
        (1, 1, 30, 1, 0, 0.5, 40000, 1, 1, 1, 2, 0.0, 3, 1, 1, 10, 1.0, 0, 2, 2, 4 / 3),
        (
            2,
            0,
            40,
            1,
            0,
            4.0,
            60001,
            3,
            4,
            3,
            2,
            3.25,
            3,
            0,
            0,
            25,
            4 / 9,
            1,
            2,
            2,
            4 / 3,
        ),
        (3, 0, 50, 0, 1, 10.0, 80000, 2, 2, 2, 0, 3.0, 4, 1, 0, 25, 0.0, 1, 1, 0, 0.0),
        (4, 1, 20, 0, 2, 1.0, 0, 4, N, 1, 0, 2.0, 2, 2, 2, N, 0.0, 1, 0, 0, 0.0),
        (5, 0, 64, 2, 1, N, N, 3, 3, 3, 1, N, 3, 3, 2, N, 0.0, 1, 0, 0, 0.0),
    ],
    "analytics_ready_governed": [
        (
            *ANN[:5],
            *ANN[6:],
            "Referral",
            10,
            date(2024, 3, 1),
            1.0,
            "OK",
            2,
            2,
            4 / 3,
            True,
        ),
        (
            *BOB[:5],
            *BOB[6:],
            "Agency",
            25,
            date(2021, 6, 1),
            4 / 9,
            "REVIEW",
            2,
            2,
            4 / 3,
            True,
        ),
        (
            *CY[:5],
            *CY[6:],
            "Agency",
            25,
            date(2021, 6, 1),
            0.0,
            "REVIEW",
            1,
            0,
            0.0,
            True,
        ),
        (*DI[:5], *DI[6:], N, N, N, 0.0, "REVIEW", 0, 0, 0.0, False),
        (*EVE[:5], *EVE[6:], N, N, N, 0.0, "REVIEW", 0, 0, 0.0, False),
    ],
    "employee_directory": [
        (1, "Ann Lee", "desk@x", DESK, "Editor"),
        (2, "Robert Bell", "desk@x", DESK, "Editor"),
        (3, "Cy Roe", "Cy@x", "Arts", "Host"),
        (4, "Di Fox", N, "Arts", N),
    ],
    "headcount_by_month": [
        (date(2025, 10, 31), DESK, 1),
        (date(2025, 11, 30), DESK, 1),
        (date(2025, 12, 31), DESK, 1),
        (date(2025, 12, 31), N, 1),
    ],
    "case_volume_by_month": [
        (date(2025, 11, 1), 2, 1, 2.0),
        (date(2025, 12, 1), 2, 2, 1.0),
    ],
    "department_monthly_signals": [
        (date(2025, 11, 1), DESK, 1, 1, 2, 2.0, N),
        (date(2025, 11, 1), "Arts", 0, 0, 1, N, N),
        (date(2025, 11, 1), N, 0, 0, 0, N, N),
        (date(2025, 12, 1), DESK, 1, 0, 2, 2.0, N),
        (date(2025, 12, 1), "Arts", 0, 0, 0, N, N),
        (date(2025, 12, 1), N, 0, 0, 0, N, N),
    ],
    "rule_driver_importance": [
        expected_driver_row("tenure_years", 16, 0.4, 1),
        expected_driver_row("job_satisfaction", 15, 0.4, 2),
        expected_driver_row("annual_salary", 14, 0.4, 3),
        expected_driver_row("engagement_score", 14, 0.4, 4),
        expected_driver_row("over_time", 13, 0.4, 5),
        expected_driver_row("work_life_balance", 11, 0.4, 6),
        expected_driver_row("department", 10, 0.4, 7),
        expected_driver_row("years_since_last_promotion", 9, 0.2, 8),
    ],
    "risk_segment_moves": [("High", "Medium", 1), ("New", "None", 1)],
    "kpi_by_department": [
        (False, DESK, 2, 0.5, 1, 62.5 / 102),
        (False, "Arts", 2, 0.5, 0, 35 / 102),
        (False, N, 1, 0.0, 0, 0.0),
        (True, N, 5, 0.4, 1, 39 / 102),
    ],
    "avg_risk_by_tenure": [
        ("0-1 years", 1, 93 / 102),
        ("1-2 years", 1, 41 / 102),
        ("2-5 years", 1, 32 / 102),
        ("10+ years", 2, 14.5 / 102),
    ],
    "salary_risk_bins": [
        (40000, 9, 1, 93 / 102),
        (60000, 3, 1, 32 / 102),
        (80000, 2, 1, 29 / 102),
        (0, 4, 1, 41 / 102),
        (N, 0, 1, 0.0),
    ],
    "hire_source_risk": [
        ("Referral", 1, 1.0, 93 / 102, 1),
        ("Agency", 2, 0.0, 30.5 / 102, 0),
        (N, 2, 0.5, 20.5 / 102, 0),
    ],
    "case_summary": [
        ("desk@x", 2, 2, 1.33),
        (" cy@x", 1, 0, 31.0),
        ("Cy@x", 1, 0, 0.0),
    ],
    "case_coverage": [(6, 3, 4, 1.5)],
    "employee_ticket_counts": [(1, 3, 3), (2, 3, 3), (3, 1, 2), (4, 0, 0), (9, 0, 0)],
    "email_collisions": [("desk@x", 2, 1, 2, 3, 3)],
    "ticket_rate_gap": [
        (1, 9.7, 2, -7.7),
        (2, 3.8, 2, -1.8),
        (3, 5.8, 1, -4.8),
        (4, 3.7, 0, -3.7),
    ],
    "stream_identity_review": [
        (12, 2, 4 / 9, "name_mismatch"),
        (12, 3, 0.0, "name_mismatch"),
        (14, N, 0.0, "no_bridge_row"),
    ],
    "stream_risk_upsert": [
        (1, 1, "Arts", 55 / 102, "Medium", 93 / 102),
        (6, 3, N, 0.0, N, 0.0),
    ],
    "stream_payload_ticket_summary": [("b@x", 0, 0, 2.0)],
}
EXPECTED = EXPECTED_ORDERED | EXPECTED_UNORDERED


@pytest.fixture(scope="module")
def company(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("company"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, company):
    """Yield futures by job name. Jobs run concurrently because each leaves most cores idle."""

    def run_job(job_name):
        return JOBS[job_name](spark, company).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_and_reference_sql_match_hand_computed_rows(company, results, name):
    assert_rows(
        results[name].result(), EXPECTED[name], ordered=name in EXPECTED_ORDERED
    )
    assert_rows(run_sql(company, STATEMENTS[name]), EXPECTED[name])


def test_totals_reconcile_across_turnover_reports(spark, medium_data):
    job_names = ("turnover_overall", "turnover_by_dept", "turnover_by_tenure")
    (overall,), dept_rows, tenure_rows = (
        collect_rows(JOBS[name](spark, medium_data)) for name in job_names
    )
    assert (
        overall[0]
        == sum(row[1] for row in dept_rows)
        == sum(row[1] for row in tenure_rows)
    )
    tenure_leaver_total = sum(
        round(headcount * rate / 100) for _, headcount, rate in tenure_rows
    )
    assert overall[1] == sum(row[2] for row in dept_rows) == tenure_leaver_total
