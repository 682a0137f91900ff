"""Publish views by access tier, rejecting any view that contains a column above its tier."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.model.store import load_published_model
from crewlens.operators import governance
from crewlens.operators.governance import AccessTier
from crewlens.operators.integration import integrate
from crewlens.plans.models import materialize_analytics_ready
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import CORE_TABLES, read_table, read_tables


def publish_for_audience(
    tier: AccessTier, name: str, df: DataFrame, output_dir: str | None
) -> DataFrame:
    """Publish a table to its tier's folder, or raise `AccessViolation` without writing."""
    validated = governance.enforce_access_tier(tier, df)
    output = OutputFolder(df.sparkSession, output_dir)
    return output.replace(f"{tier.name.lower()}/{name}", validated)


def tier1_department_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish department aggregates for all leaders, with a minimum group size of five."""
    view = governance.leader_view(read_table(spark, data_dir, "hris"))
    return publish_for_audience(
        AccessTier.LEADERS, "department_metrics", view, output_dir
    )


def tier2_risk_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish each employee's risk segment and top risk driver for HR partners.

    Both are rule-based unless `model_dir` holds a model published by `model_and_anomalies`.
    """
    if model_dir:
        model = load_published_model(OutputFolder(spark, model_dir))
        explained = model.explain(materialize_analytics_ready(spark, data_dir))
    else:
        explained = governance.with_rule_explanation(
            read_table(spark, data_dir, "hris")
        )
    view = governance.partner_view(explained)
    return publish_for_audience(AccessTier.HR_PARTNERS, "risk_view", view, output_dir)


def analytics_ready_governed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the analytics-ready table without compensation or crosswalk columns."""
    table = governance.build_governed_table(
        integrate(*read_tables(spark, data_dir, *CORE_TABLES))
    )
    return publish_for_audience(
        AccessTier.HR_PARTNERS, "analytics_ready", table, output_dir
    )


def employee_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the restricted mapping of employee IDs to identities, used to follow up on flags."""
    view = governance.directory(*read_tables(spark, data_dir, "hris", "id_bridge"))
    return publish_for_audience(
        AccessTier.RESTRICTED, "employee_directory", view, output_dir
    )
