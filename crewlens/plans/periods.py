"""Queries on headcount, turnover and ticket volume over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators import periods
from crewlens.operators.identity import link_candidates
from crewlens.sources.tables import read_table, read_tables

# Snapshot date of the employee records.
REPORTING_DATE = date(2025, 12, 31)
# Separation records are complete from this date onward.
RECORDS_COMPLETE_SINCE = date(2024, 1, 1)


def headcount_by_month(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return month-end headcount by department, excluding contractors and interns."""
    spells_df, employees_df = read_tables(spark, data_dir, "employment_spells", "hris")
    return periods.department_headcounts(spells_df, employees_df, as_of)


def turnover_by_month(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return monthly separations / mean headcount: total, voluntary, involuntary and regretted."""
    return periods.monthly_turnover(
        read_table(spark, data_dir, "employment_spells"), as_of
    )


def first_year_retention(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the first-year retention rate by hire source and hire year."""
    spells_df, bridge_df, ats_df = read_tables(
        spark, data_dir, "employment_spells", "id_bridge", "ats"
    )
    return periods.retention_by_source(
        spells_df, link_candidates(bridge_df, ats_df, "inner"), as_of
    )


def retention_curve(
    spark: SparkSession,
    data_dir: str,
    since: date = RECORDS_COMPLETE_SINCE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return each department's Kaplan-Meier retention curve by tenure."""
    tables = read_tables(spark, data_dir, "employment_spells", "hris")
    return periods.retention_by_tenure(*tables, since, as_of)


def case_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly tickets opened per employee, a leading indicator of disengagement."""
    tables = read_tables(spark, data_dir, "case_log", "employment_spells")
    return periods.monthly_case_volume(*tables)


def cases_before_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ticket volume in the last 90 days of employment with the preceding 90 days."""
    tables = read_tables(spark, data_dir, "employment_spells", "id_bridge", "case_log")
    return periods.tickets_before_separation(*tables)


def department_monthly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket volume with separations and engagement, since volume alone is misleading."""
    tables = read_tables(
        spark, data_dir, "hris", "employment_spells", "id_bridge", "case_log"
    )
    return periods.department_signals(*tables)
