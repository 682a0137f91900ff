"""Department anomaly flags and alerts, refreshed as tickets arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, some

from crewlens.functions.bands import has_left
from crewlens.functions.rounding import format_percent
from crewlens.operators.anomalies import SIGNALS, build_alerts, with_anomaly_flag
from crewlens.operators.joins import lookup_join
from crewlens.operators.risk import attrition_rate
from crewlens.operators.tickets import aggregate_tickets
from crewlens.runtime.scratch import checkpoint_table, materialize_table
from crewlens.sinks.releases import OutputFolder, Release
from crewlens.sources.tables import read_tables
from crewlens.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_source_stream,
)

FLAGS = "department_flags"
ALERTS = "alerts"


def stream_department_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Refresh anomaly flags as tickets arrive and emit alerts for newly flagged departments.

    Only a running ticket total per department is persisted between batches, so each ticket remains
    attributed to its requester's department at ingestion time. Each batch's alerts are published
    together with its flags; use `OutputFolder.read_all(ALERTS)` to read the full alert history.
    """
    employees, bridge = read_tables(spark, data_dir, "hris", "id_bridge")
    assigned_employees = employees.where(col("department").isNotNull())
    departments = assigned_employees.groupBy("department").agg(
        count("*").alias("headcount"),
        attrition_rate(),
        format_percent(has_left()).alias("attrition_text"),
    )
    email_department_counts = (
        assigned_employees.join(bridge, "employee_id")
        .groupBy("email", "department")
        .count()
    )
    refresh = partial(
        _refresh_flags,
        checkpoint_table(departments),
        materialize_table(email_department_counts),
    )

    output = OutputFolder(spark, output_dir)
    process_available_batches(
        read_source_stream(data_dir, "case_log", output, files_per_batch),
        output,
        refresh,
    )
    z_scores = (f"{name}_z" for name in SIGNALS)
    return output.read(FLAGS).select("department", *SIGNALS, *z_scores, "anomaly_flag")


def _refresh_flags(
    departments: DataFrame, holders: DataFrame, cases: DataFrame, release: Release
) -> None:
    attributed_tickets = lookup_join(
        holders, aggregate_tickets(cases), "email", "inner", spread_by="department"
    )
    partial_totals = attributed_tickets.select(
        "department",
        (col("count") * col("ticket_count")).alias("tickets"),
        lit(False).alias("anomaly_flag"),
    )
    if release.folder.releases:
        partial_totals = partial_totals.union(
            release.folder.read(FLAGS).select(*partial_totals.columns)
        )
    totals = partial_totals.groupBy("department").agg(
        F.sum("tickets").alias("tickets"), some("anomaly_flag").alias("was_flagged")
    )
    metrics = (
        departments.join(totals, "department", "left")
        .fillna({"tickets": 0, "was_flagged": False})
        .withColumn("avg_tickets", col("tickets") / col("headcount"))
    )
    flags = release.write(FLAGS, with_anomaly_flag(checkpoint_table(metrics)))
    release.append(ALERTS, build_alerts(flags.where(~col("was_flagged"))))
