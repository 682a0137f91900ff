"""Data quality reports. Findings are published for manual review; source data is not modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, some

from crewlens.functions.names import is_match
from crewlens.jobs.integration import QUALITY_REPORT
from crewlens.operators.audits import audit_spells, audit_values
from crewlens.operators.identity import get_flagged_matches, validate_identities
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import checkpoint_table
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import read_tables

AUDIT_TRAIL = "audit_trail"


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish employees with a low-confidence identity match, with both names and the score."""
    validated = validate_identities(
        *read_tables(spark, data_dir, "hris", "id_bridge", "ats")
    )
    return OutputFolder(spark, output_dir).replace(
        QUALITY_REPORT, get_flagged_matches(validated)
    )


def domain_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every missing or out-of-range value in the HRIS, ATS and case log tables."""
    findings = audit_values(*read_tables(spark, data_dir, "hris", "ats", "case_log"))
    return OutputFolder(spark, output_dir).replace("domain_audit", findings)


def spell_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish data quality issues in employment spells, which headcount and turnover ignore."""
    findings = audit_spells(*read_tables(spark, data_dir, "employment_spells", "hris"))
    return OutputFolder(spark, output_dir).replace("spell_audit", findings)


def quality_audit_trail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_number: int | None = None,
) -> DataFrame:
    """Append validation runs to the audit trail of flagged matches and return the full trail.

    By default, records the employees before (run 1) and after (run 2) the HRIS updates. If
    `run_number` is given, records only that run, using the employees after the updates.
    """
    tables = read_tables(spark, data_dir, "hris", "hris_updates", "id_bridge", "ats")
    employees, updates, bridge, ats = tables
    all_employees = (
        union_by_name([employees.withColumn("is_loaded", lit(True)), updates])
        .groupBy("employee_id")
        .agg(some("is_loaded").alias("is_loaded"))
    )
    validated = validate_identities(all_employees, bridge, ats).select(
        *all_employees.columns, "name_match_score"
    )
    mismatches = checkpoint_table(validated.where(~is_match()))
    runs = {1: mismatches.where("is_loaded"), 2: mismatches}
    output = OutputFolder(spark, output_dir)
    for run_id, flagged in (
        runs if run_number is None else {run_number: mismatches}
    ).items():
        record_validation_run(output, run_id, flagged)
    return output.read_all(AUDIT_TRAIL)


def record_validation_run(
    output: OutputFolder, run_id: int, validated: DataFrame
) -> None:
    """Append a run's flagged employees to the audit trail, with the run that first flagged each.

    Idempotent: a run that is already in the trail is left unchanged.
    """
    flagged = validated.where(~is_match())
    first_run = current_run = lit(run_id)
    if output.releases:
        history = output.read_all(AUDIT_TRAIL).groupBy("employee_id")
        flagged = flagged.join(
            history.agg(F.min("run_id").alias("since")), "employee_id", "left"
        )
        first_run = least("since", current_run)
    audit_rows = flagged.select(
        current_run.alias("run_id"),
        "employee_id",
        "name_match_score",
        first_run.alias("first_run_id"),
    )
    output.append_once(AUDIT_TRAIL, audit_rows, key=f"run-{run_id}")
