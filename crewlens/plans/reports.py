"""Standard reports on turnover, compensation, engagement, overtime, hiring and promotion."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators import governance, reports, sketches
from crewlens.operators.identity import with_hiring_record
from crewlens.operators.tickets import with_ticket_count
from crewlens.sources.tables import read_table, read_tables


def turnover_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-wide turnover rate."""
    return reports.overall_turnover(read_table(spark, data_dir, "hris"))


def turnover_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover rate by department, highest first."""
    return reports.department_turnover(read_table(spark, data_dir, "hris"))


def turnover_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover rate by tenure band to show when employees tend to leave."""
    return reports.tenure_turnover(read_table(spark, data_dir, "hris"))


def department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount by department; misspelled names appear as small groups at the end."""
    return reports.department_sizes(read_table(spark, data_dir, "hris"))


def comp_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, mean and maximum salary and the salary range by department."""
    return reports.compensation(read_table(spark, data_dir, "hris"))


def engagement_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean engagement and the percentage of disengaged employees by department."""
    return reports.engagement(read_table(spark, data_dir, "hris"))


def engagement_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean engagement for fine-grained groups, suppressed below five responses."""
    return governance.group_engagement(read_table(spark, data_dir, "hris"))


def overtime_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overtime rate and attrition among overtime workers by department."""
    return reports.overtime(read_table(spark, data_dir, "hris"))


def promotion_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean years since last promotion and the stagnation rate by department."""
    return reports.promotion_gaps(read_table(spark, data_dir, "hris"))


def time_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum time to hire by current department."""
    return reports.hiring_speed(_read_hires(spark, data_dir))


def time_to_hire_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median time to hire by current department, since outliers skew the mean."""
    return reports.median_hiring_speed(_read_hires(spark, data_dir))


def approx_time_to_hire_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of time to hire by hiring department and year."""
    return sketches.estimate_hiring_percentiles(read_table(spark, data_dir, "ats"))


def hire_source_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hire sources by attrition rate."""
    return reports.source_attrition(_read_hires(spark, data_dir))


def hiring_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate count and mean time to hire by hire source, using only ATS data."""
    return reports.source_volumes(read_table(spark, data_dir, "ats"))


def ticket_vs_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition by legacy ticket band, where employees with no tickets count as '8+'."""
    return reports.ticket_attrition(
        _read_employee_ticket_counts(spark, data_dir), zero_band=False
    )


def ticket_vs_attrition_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition by ticket band, with a separate band for employees with no tickets."""
    return reports.ticket_attrition(
        _read_employee_ticket_counts(spark, data_dir), zero_band=True
    )


def _read_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_hiring_record(
        *read_tables(spark, data_dir, "hris", "id_bridge", "ats"), "inner"
    )


def _read_employee_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, "hris", "id_bridge", "case_log")
    return with_ticket_count(*tables, measure="ticket_rows")
