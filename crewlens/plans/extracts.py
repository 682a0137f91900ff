"""Queries that read, filter and reconcile source system extracts."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators.changes import detect_drift
from crewlens.operators.extracts import build_extract
from crewlens.sources.exports import parse_export_rows
from crewlens.sources.payloads import validate_payloads, parse_endpoint_records
from crewlens.sources.tables import read_table


def employee_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines of the employee CSV export into typed rows, keeping their line_id."""
    return parse_export_rows(read_table(spark, data_dir, "export_lines"), "hris")


def pulled_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from accepted employee endpoint responses, including retries."""
    validated_payloads = validate_payloads(read_table(spark, data_dir, "api_payloads"))
    return parse_endpoint_records(validated_payloads, "employees")


def payload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and received record counts for each API response."""
    return validate_payloads(read_table(spark, data_dir, "api_payloads")).select(
        "payload_id", "endpoint", "status", "declared_records", "received_records"
    )


def pull_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the latest API records and the loaded table."""
    return detect_drift(
        pulled_employee_records(spark, data_dir), read_table(spark, data_dir, "hris")
    )


def employees_filtered(
    spark: SparkSession,
    data_dir: str,
    department: str | None = "Live Desk",
    attrition: str | None = "Yes",
) -> DataFrame:
    """Filter employee records by department and attrition. None or '' disables a filter."""
    return build_extract(
        read_table(spark, data_dir, "hris"), department=department, attrition=attrition
    )


def candidates_filtered(
    spark: SparkSession, data_dir: str, department: str | None = "Live Desk"
) -> DataFrame:
    """Filter hiring records by department at time of hire. None or '' disables the filter."""
    return build_extract(read_table(spark, data_dir, "ats"), department=department)
