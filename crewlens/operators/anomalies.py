"""Detect departments where attrition and ticket volume are both unusually high.

Either signal alone is often noise; both together point to a real problem.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    stddev_samp,
    struct,
    to_json,
    when,
)

from crewlens.functions.bands import has_left
from crewlens.functions.rounding import format_percent
from crewlens.operators.risk import attrition_rate, high_risk_count
from crewlens.runtime.scratch import checkpoint_table

Z_THRESHOLD = 0.8
SIGNALS = ("attrition_rate", "avg_tickets")


def assess_departments(scored: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Compute metrics, z-scores and an anomaly flag for each non-null department.

    `scored` holds employees with their risk scores and ticket counts.
    """
    departments = (
        scored.where(col("department").isNotNull())
        .groupBy("department")
        .agg(
            count("*").alias("headcount"),
            attrition_rate(),
            avg("engagement_score").alias("avg_engagement"),
            avg("ticket_count").alias("avg_tickets"),
            high_risk_count(),
            format_percent(has_left()).alias("attrition_text"),
        )
    )
    return with_anomaly_flag(checkpoint_table(departments), threshold)


def with_anomaly_flag(
    departments: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Add each signal's z-score across departments, and flag rows where both exceed the threshold.

    Departments are weighted equally regardless of size, and the sample standard deviation is used.
    A constant signal has a null z-score. The input is read twice, so pass a materialized DataFrame.
    """
    stats = departments.agg(
        *(
            struct(avg(name), when(F.max(name) > F.min(name), stddev_samp(name)))
            for name in SIGNALS
        )
    ).first()
    z_scores = {
        f"{name}_z": (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(SIGNALS, stats, strict=True)
    }
    attrition_z, tickets_z = z_scores.values()
    is_anomaly = coalesce(
        (attrition_z > threshold) & (tickets_z > threshold), lit(False)
    )
    return departments.withColumns({**z_scores, "anomaly_flag": is_anomaly})


def select_anomaly_flags(department_metrics: DataFrame) -> DataFrame:
    """Select the published columns from the output of `assess_departments`."""
    return department_metrics.drop("attrition_text")


def build_alerts(department_metrics: DataFrame) -> DataFrame:
    """Build one alert per flagged department, with a readable `message` and a JSON `payload`."""
    message = concat(
        lit("ALERT: "), "department", lit(" — attrition "), "attrition_text"
    )
    return department_metrics.where("anomaly_flag").select(
        "department",
        *SIGNALS,
        message.alias("message"),
        to_json(struct("department", *SIGNALS)).alias("payload"),
    )
