"""Attrition risk score queries.

Scoring is rule-based by default, so it needs no training and can be verified by hand. Queries that
accept `model_dir` can instead use the model published there by `model_and_anomalies`.
"""

from pyspark.sql import DataFrame, SparkSession

from crewlens.functions.bands import attrition_label
from crewlens.model import evaluation
from crewlens.model.store import score_employees
from crewlens.operators import anomalies, risk, sheets
from crewlens.operators.changes import count_segment_transitions
from crewlens.operators.identity import with_hiring_record
from crewlens.operators.tickets import with_ticket_count
from crewlens.runtime.scratch import materialize_table
from crewlens.schemas import HRIS
from crewlens.sources.tables import read_table, read_tables


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based risk points, score and segment for each employee."""
    return risk.compute_rule_scores(read_table(spark, data_dir, "hris"))


def rule_driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eight risk signals by mean absolute contribution to the rule-based score."""
    return risk.compute_rule_importance(read_table(spark, data_dir, "hris"))


def rule_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the rule-based score against observed attrition."""
    return evaluation.roc_auc(
        _read_scored_employees(spark, data_dir).select("*", attrition_label()),
        stepped=True,
    )


def rule_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision for the top 15% by score, since HR has limited capacity to intervene."""
    labelled_df = _read_scored_employees(spark, data_dir).select("*", attrition_label())
    return evaluation.precision_at_top(labelled_df, stepped=True)


def risk_calibration(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return observed attrition per 0.1-wide score bin to help set an intervention threshold."""
    return risk.compute_calibration(_read_scored_employees(spark, data_dir, model_dir))


def risk_segment_counts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return employee and attrition counts by risk segment."""
    return risk.segment_counts(_read_scored_employees(spark, data_dir, model_dir))


def risk_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk segment transitions resulting from each employee's latest update."""
    return count_segment_transitions(
        *read_tables(spark, data_dir, "hris", "hris_updates")
    )


def kpi_by_department(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the four dashboard KPIs, company-wide and by department."""
    return risk.headline_measures(_read_scored_employees(spark, data_dir, model_dir))


def avg_risk_by_tenure(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the mean risk score by tenure band."""
    return risk.risk_by_tenure(_read_scored_employees(spark, data_dir, model_dir))


def salary_risk_bins(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return a two-dimensional histogram of salary and risk score."""
    return risk.salary_risk_histogram(
        _read_scored_employees(spark, data_dir, model_dir)
    )


def hire_source_risk(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return attrition and predicted risk by hire source; unlinked employees have a null source."""
    bridge_df, ats_df = read_tables(spark, data_dir, "id_bridge", "ats")
    scored_df = _read_scored_employees(spark, data_dir, model_dir)
    return risk.risk_by_source(with_hiring_record(scored_df, bridge_df, ats_df))


def high_risk_list(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List all high-risk employees for HR partners, ordered by descending risk score."""
    return sheets.build_high_risk_sheet(
        _read_scored_employees(spark, data_dir, model_dir)
    )


def department_breakdown(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build the formatted department sheet for the executive report."""
    return sheets.build_department_sheet(
        _read_scored_employees(spark, data_dir, model_dir)
    )


def department_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = anomalies.Z_THRESHOLD
) -> DataFrame:
    """Return department metrics, flagged when attrition and ticket z-scores exceed `threshold`."""
    bridge_df, cases_df = read_tables(spark, data_dir, "id_bridge", "case_log")
    employees_df = with_ticket_count(
        _read_scored_employees(spark, data_dir), bridge_df, cases_df
    )
    return anomalies.select_anomaly_flags(
        anomalies.assess_departments(employees_df, threshold)
    )


def _read_scored_employees(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    if model_dir:
        scored_df = score_employees(spark, data_dir, model_dir)
        return materialize_table(
            scored_df.select(*HRIS.names, "risk_score", "risk_segment")
        )
    return risk.with_risk(read_table(spark, data_dir, "hris"))
