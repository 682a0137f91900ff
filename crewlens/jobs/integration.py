"""Publish the analytics-ready table and the data quality report of flagged identity matches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from crewlens.errors import require
from crewlens.operators.identity import get_flagged_matches, match_summary
from crewlens.operators.integration import analytics_ready, integrate
from crewlens.runtime.scratch import cached
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import CORE_TABLES, read_tables

log = logging.getLogger(__name__)

ANALYTICS_READY = "analytics_ready"
# The report contains PII (names), so it is stored in a separate folder.
QUALITY_REPORT = "restricted/data_quality_report"


def integrate_and_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per employee from all three systems and flag suspect identity matches."""
    tables = read_tables(spark, data_dir, *CORE_TABLES)
    return publish_integration(*tables, OutputFolder(spark, output_dir))


def publish_integration(
    employees: DataFrame,
    bridge: DataFrame,
    ats: DataFrame,
    cases: DataFrame,
    output: OutputFolder,
) -> DataFrame:
    """Publish the analytics-ready table, the quality report and `match_summary` in one release.

    Nothing is published if the integration dropped or duplicated an employee.
    """
    with cached(
        integrate(employees, bridge, ats, cases)
    ) as integrated_df, output.publish() as release:
        analytics_df = release.write(ANALYTICS_READY, analytics_ready(integrated_df))
        written_tables = release.write_all(
            {
                QUALITY_REPORT: get_flagged_matches(integrated_df),
                "match_summary": match_summary(integrated_df),
            }
        )
        validate_employee_ids(analytics_df, employees)
    log.info(
        "identity validation: %s", written_tables["match_summary"].first().asDict()
    )
    return analytics_df


def validate_employee_ids(result_df: DataFrame, employees: DataFrame) -> None:
    """Raise if the tables' employee IDs differ, using a row count and checksum to avoid a join."""
    signed_ids_df = result_df.select("employee_id", lit(1).alias("sign")).union(
        employees.select("employee_id", lit(-1))
    )
    count_diff, checksum = signed_ids_df.agg(
        F.sum("sign"), bit_xor(xxhash64("employee_id"))
    ).first()
    require(not count_diff and not checksum, "employees were lost or doubled")
