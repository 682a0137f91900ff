"""Alert HR leadership to anomalous departments."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators.anomalies import build_alerts, assess_departments
from crewlens.operators.risk import with_risk
from crewlens.operators.tickets import with_ticket_count
from crewlens.sinks.outbox import Notifier, post_alerts
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import read_tables


def anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    notify: Notifier | None = None,
) -> DataFrame:
    """Write one alert per anomalous department to the outbox. Reruns are idempotent."""
    employees, bridge, cases = read_tables(
        spark, data_dir, "hris", "id_bridge", "case_log"
    )
    departments = assess_departments(
        with_ticket_count(with_risk(employees), bridge, cases)
    )
    return post_alerts(
        OutputFolder(spark, output_dir), build_alerts(departments), notify
    )
