"""The three sheets of the executive report. Figures are formatted, with ties rounded to even."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, desc, inline, lit, struct

from crewlens.functions.bands import has_left, is_high_risk
from crewlens.functions.rounding import (
    format_mean_dollars,
    format_mean,
    format_percent,
    rounded_mean,
)
from crewlens.operators.risk import high_risk_count

HIGH_RISK_METRIC = "High Risk Employees"
HIGH_RISK_COLUMNS = (
    "employee_id",
    "department",
    "job_role",
    "tenure_years",
    "annual_salary",
    "job_satisfaction",
    "engagement_score",
    "over_time",
    "risk_score",
)


def build_summary_sheet(scored: DataFrame, anomaly_flags: DataFrame) -> DataFrame:
    """Return the six headline metrics as rows of `position`, `metric` and `value`."""
    metrics = {
        "Total Headcount": count("*"),
        "Attrition Rate": format_percent(has_left()),
        HIGH_RISK_METRIC: high_risk_count(),
        "Avg Engagement Score (1-4)": format_mean("engagement_score", 2),
        "Avg Annual Salary": format_mean_dollars("annual_salary"),
        "Anomalous Departments": anomaly_flags.select(
            count_if("anomaly_flag")
        ).scalar(),
    }
    metric_structs = (
        struct(
            lit(position).alias("position"),
            lit(metric).alias("metric"),
            value.cast("string").alias("value"),
        )
        for position, (metric, value) in enumerate(metrics.items(), start=1)
    )
    return scored.agg(array(*metric_structs).alias("lines")).select(inline("lines"))


def build_department_sheet(scored: DataFrame) -> DataFrame:
    """Compute headcount, attrition, pay, engagement and high-risk count per non-null department."""
    return (
        scored.where(col("department").isNotNull())
        .groupBy("department")
        .agg(
            count("*").alias("headcount"),
            format_percent(has_left()).alias("attrition_rate"),
            format_mean_dollars("annual_salary").alias("avg_salary"),
            rounded_mean("engagement_score", 3, half_even=True).alias("avg_engagement"),
            high_risk_count(),
        )
        .orderBy("department")
    )


def build_high_risk_sheet(scored: DataFrame) -> DataFrame:
    """Return all employees in the 'High' segment, highest risk first. For HR partners only."""
    return (
        scored.where(is_high_risk())
        .select(*HIGH_RISK_COLUMNS)
        .orderBy(desc("risk_score"), "employee_id")
    )
