"""Tests for access tiers and small-group suppression."""

from pathlib import Path

import pytest

from crewlens.errors import AccessViolation
from crewlens.jobs.governed import publish_for_audience
from crewlens.operators.governance import AccessTier, group_engagement, leader_view
from tests.support import assert_rows, table


@pytest.mark.parametrize(
    ("audience", "column"),
    [
        (AccessTier.LEADERS, "1 AS employee_id"),
        (AccessTier.LEADERS, "'High' AS risk_segment"),
        (AccessTier.LEADERS, "1 AS annual_salary"),
        (AccessTier.HR_PARTNERS, "1 AS annual_salary"),
        (AccessTier.HR_PARTNERS, "1 AS candidate_id"),
        (AccessTier.HR_PARTNERS, "1 AS never_classified"),
        (AccessTier.HR_PARTNERS, "array(named_struct('email', '')) AS job_role"),
    ],
)
def test_column_above_access_tier_is_rejected_before_write(
    spark, output_dir, audience, column
):
    view = spark.sql(f"SELECT 'Arts' AS department, {column}")
    with pytest.raises(AccessViolation):
        publish_for_audience(audience, "view", view, output_dir)
    assert not Path(output_dir).exists()


def test_metrics_based_on_fewer_than_five_employees_are_suppressed(spark):
    scores = {"Four": [3] * 4, "Five": [3] * 5, "Quiet": [3] * 4 + [None]}
    rows = [
        {"department": name, "engagement_score": s}
        for name in scores
        for s in scores[name]
    ]
    employees = table(spark, "hris", rows)
    assert_rows(
        leader_view(employees),
        [
            ("Four", 4, None, None, True),
            ("Five", 5, 0.0, 3.0, False),
            ("Quiet", 5, 0.0, None, False),
        ],
    )
    assert_rows(
        group_engagement(employees).drop("job_role", "work_mode"),
        [("Four", 4, None, True), ("Five", 5, 3.0, False), ("Quiet", 5, None, True)],
    )
