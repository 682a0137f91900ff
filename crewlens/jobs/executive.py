"""Publish the executive report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewlens.errors import require
from crewlens.model.store import score_employees, require_scores
from crewlens.operators import sheets
from crewlens.operators.anomalies import assess_departments
from crewlens.operators.risk import with_risk
from crewlens.operators.tickets import with_ticket_count
from crewlens.runtime.scratch import materialize_table
from crewlens.runtime.session import run_concurrently
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import read_tables

SUMMARY = "executive_summary"
BREAKDOWN = "department_breakdown"
HIGH_RISK_LIST = "hr_partners/high_risk_list"


def executive_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish the three sheets of the executive report and return its six summary metrics.

    Risk scores are rule-based unless `model_dir` holds a model published by `model_and_anomalies`.
    """
    if model_dir:
        scored = score_employees(spark, data_dir, model_dir)
    else:
        employees, bridge, cases = read_tables(
            spark, data_dir, "hris", "id_bridge", "case_log"
        )
        scored = with_ticket_count(with_risk(employees), bridge, cases)
    report_input = scored.select(*sheets.HIGH_RISK_COLUMNS, "attrition", "ticket_count")
    return publish_sheets(
        materialize_table(report_input), OutputFolder(spark, output_dir)
    )


def publish_sheets(
    scored: DataFrame, output: OutputFolder, anomaly_flags: DataFrame | None = None
) -> DataFrame:
    """Publish all sheets as tables and CSV from one materialized table of scored employees.

    The high-risk list identifies individuals, so it is written to a separate folder for HR
    partners. Pass `anomaly_flags` to reuse department flags already computed from these scores.
    """
    require_scores(scored)
    if anomaly_flags is None:
        anomaly_flags = assess_departments(scored)
    tables = {
        SUMMARY: sheets.build_summary_sheet(scored, anomaly_flags),
        BREAKDOWN: sheets.build_department_sheet(scored),
        HIGH_RISK_LIST: sheets.build_high_risk_sheet(scored),
    }
    with output.publish() as release:
        run_concurrently(
            output.spark, [partial(release.write_with_csv, *s) for s in tables.items()]
        )
        summary = release.read(SUMMARY)
        reported = dict(summary.select("metric", "value").collect())[
            sheets.HIGH_RISK_METRIC
        ]
        listed = release.read(HIGH_RISK_LIST).count()
        require(
            int(reported) == listed,
            f"{reported} high-risk employees, but {listed} listed",
        )
    return summary
