"""Column-level access control and small-group suppression."""

from collections.abc import Iterator
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from crewlens.errors import AccessViolation
from crewlens.functions.rules import strongest_signal
from crewlens.operators.integration import ANALYTICS_READY_COLUMNS
from crewlens.operators.reports import avg_engagement, headcount, turnover_rate
from crewlens.operators.risk import with_risk

MIN_GROUP_SIZE = 5


class AccessTier(IntEnum):
    """An access level. Each tier can also read the columns of all lower tiers."""

    LEADERS = 1
    HR_PARTNERS = 2
    RESTRICTED = 3


RESTRICTED_COLUMNS = {
    "annual_salary",
    "candidate_id",
    "true_name",
    "candidate_name",
    "email",
}
LEADER_COLUMNS = {
    "department",
    "headcount",
    "turnover_rate_pct",
    "avg_engagement",
    "suppressed",
}
PARTNER_COLUMNS = {
    *ANALYTICS_READY_COLUMNS,
    "has_tickets",
    "risk_segment",
    "top_driver",
} - RESTRICTED_COLUMNS


def get_column_tier(column: str) -> AccessTier:
    """Return the lowest tier that can read a column. Unclassified columns are restricted."""
    if column in LEADER_COLUMNS:
        return AccessTier.LEADERS
    return (
        AccessTier.HR_PARTNERS if column in PARTNER_COLUMNS else AccessTier.RESTRICTED
    )


def enforce_access_tier(tier: AccessTier, df: DataFrame) -> DataFrame:
    """Return `df` unchanged, or raise `AccessViolation` if a column requires a higher tier."""
    forbidden = sorted(
        {name for name in _iter_field_names(df.schema) if get_column_tier(name) > tier}
    )
    if forbidden:
        raise AccessViolation(f"tier {tier.value} may not see {', '.join(forbidden)}")
    return df


def group_engagement(employees: DataFrame) -> DataFrame:
    """Average engagement by department, role and work mode; suppress groups under five scores."""
    return employees.groupBy("department", "job_role", "work_mode").agg(
        headcount(),
        _reportable_engagement(),
        (~_has_enough_scores()).alias("suppressed"),
    )


def leader_view(employees: DataFrame) -> DataFrame:
    """Aggregate by department, suppressing every metric except headcount for small departments."""
    meets_min_size = count("*") >= MIN_GROUP_SIZE
    return employees.groupBy("department").agg(
        headcount(),
        when(meets_min_size, turnover_rate()).alias("turnover_rate_pct"),
        _reportable_engagement(),
        (~meets_min_size).alias("suppressed"),
    )


def with_rule_explanation(employees: DataFrame) -> DataFrame:
    """Add the rule-based risk score and segment, and the strongest signal as `top_driver`."""
    return with_risk(employees).withColumn("top_driver", strongest_signal())


def partner_view(scored_employees: DataFrame) -> DataFrame:
    """Select each employee's risk segment and top driver; raw scores imply false precision."""
    return scored_employees.select(
        "employee_id", "department", "job_role", "risk_segment", "top_driver"
    )


def build_governed_table(integrated: DataFrame) -> DataFrame:
    """Return the analytics-ready table without salary or crosswalk columns.

    A resolution time of 0 means either no tickets or same-day resolution; `has_tickets` says which.
    """
    allowed_columns = (
        name for name in ANALYTICS_READY_COLUMNS if name not in RESTRICTED_COLUMNS
    )
    return integrated.select(
        *allowed_columns, (col("ticket_rows") > 0).alias("has_tickets")
    )


def directory(employees: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return the name, email, department and role of every employee in the crosswalk."""
    joined = employees.join(bridge, "employee_id")
    return joined.select("employee_id", "true_name", "email", "department", "job_role")


def _has_enough_scores() -> Column:
    return count("engagement_score") >= MIN_GROUP_SIZE


def _reportable_engagement() -> Column:
    return when(_has_enough_scores(), avg_engagement()).alias("avg_engagement")


def _iter_field_names(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield field.name
            yield from _iter_field_names(field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _iter_field_names(data_type.elementType)
    elif isinstance(data_type, MapType):
        yield from _iter_field_names(data_type.keyType)
        yield from _iter_field_names(data_type.valueType)
