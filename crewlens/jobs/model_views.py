"""Publish the saved model's scores for HR partners and the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from crewlens.errors import require
from crewlens.jobs.integration import validate_employee_ids
from crewlens.jobs.modelling import load_or_train_model
from crewlens.model.boosting import DEFAULT_TREE_SETTINGS, TreeSettings
from crewlens.model.store import require_scores
from crewlens.operators import risk
from crewlens.operators.changes import get_latest_updates, upsert
from crewlens.operators.governance import (
    MIN_GROUP_SIZE,
    AccessTier,
    enforce_access_tier,
    partner_view,
)
from crewlens.operators.integration import (
    analytics_ready,
    build_employee_links,
    with_links,
)
from crewlens.operators.joins import group_key, lookup_join
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import materialize_table
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import CORE_TABLES, read_tables

RISK_VIEW = "hr_partners/risk_view"
DEPARTMENT_KPIS = "kpi_by_department"
SEGMENT_COUNTS = "risk_segment_counts"
MEASURES = {
    DEPARTMENT_KPIS: risk.headline_measures,
    SEGMENT_COUNTS: risk.segment_counts,
    "avg_risk_by_tenure": risk.risk_by_tenure,
    "salary_risk_bins": risk.salary_risk_histogram,
}


def publish_model_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Score and explain current records, then publish the HR partner view and dashboard measures.

    Current records are the source records with all updates applied. Returns the view joined to each
    employee's department measures. `model_dir` is the output folder of `model_and_anomalies`. If
    omitted, the first run trains a model and saves it in the output folder for later runs.
    """
    output = OutputFolder(spark, output_dir)
    updates, employees, *other_sources = read_tables(
        spark, data_dir, "hris_updates", *CORE_TABLES
    )
    model, links_df = load_or_train_model(
        employees, build_employee_links(*other_sources), output, model_dir, settings
    )
    current_df = upsert(materialize_table(get_latest_updates(updates)), employees)
    analytics_df = materialize_table(analytics_ready(with_links(current_df, links_df)))
    explained_df = materialize_table(model.explain(analytics_df).drop("contributions"))
    require_scores(explained_df)
    view_df = enforce_access_tier(AccessTier.HR_PARTNERS, partner_view(explained_df))
    measures = {name: measure(explained_df) for name, measure in MEASURES.items()}
    with output.publish() as release:
        written_tables = release.write_all({RISK_VIEW: view_df, **measures})
        validate_employee_ids(written_tables[RISK_VIEW], current_df)
        _validate_totals(written_tables)
    return _with_department_measures(
        written_tables[RISK_VIEW], written_tables[DEPARTMENT_KPIS]
    )


def _validate_totals(tables: dict[str, DataFrame]) -> None:
    """Raise unless all tables agree on headcount and, where reported, the high-risk count."""
    high_risk_count = when(col("risk_segment") == "High", col("employees")).otherwise(0)
    count_tables = tables | {
        RISK_VIEW: tables[RISK_VIEW].withColumn("employees", lit(1)),
        DEPARTMENT_KPIS: tables[DEPARTMENT_KPIS]
        .where("is_total")
        .withColumnRenamed("headcount", "employees"),
    }
    for name in (RISK_VIEW, SEGMENT_COUNTS):
        count_tables[name] = count_tables[name].withColumn(
            "high_risk_count", high_risk_count
        )
    combined_df = union_by_name(
        df.withColumn("table", lit(name)) for name, df in count_tables.items()
    )
    totals = combined_df.groupBy("table").sum("employees", "high_risk_count").collect()
    headcounts = dict.fromkeys(tables, 0) | {
        name: headcount for name, headcount, _ in totals
    }
    high_risk_totals = {count for *_, count in totals} - {None}
    require(
        len(set(headcounts.values())) == 1,
        f"the tables differ in headcount: {headcounts}",
    )
    require(
        len(high_risk_totals) <= 1,
        f"the tables differ in their high-risk count: {high_risk_totals}",
    )


def _with_department_measures(view_df: DataFrame, kpis_df: DataFrame) -> DataFrame:
    # Suppress the average for very small departments, where it would disclose individual scores.
    avg_risk_score = when(col("headcount") >= MIN_GROUP_SIZE, col("avg_risk_score"))
    departments_df = kpis_df.where(~col("is_total")).select(
        group_key("department"),
        col("headcount").alias("dept_headcount"),
        col("high_risk_count").alias("dept_high_risk_count"),
        avg_risk_score.alias("dept_avg_risk_score"),
    )
    keyed_view_df = view_df.select("*", group_key("department"))
    return lookup_join(keyed_view_df, departments_df, "group_key").drop("group_key")
