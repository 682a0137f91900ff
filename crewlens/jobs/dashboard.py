"""Refresh the dashboard's star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewlens.errors import require
from crewlens.jobs.integration import validate_employee_ids
from crewlens.jobs.modelling import IMPORTANCE
from crewlens.model.store import load_published_model, require_scores
from crewlens.operators import reports
from crewlens.operators.anomalies import select_anomaly_flags, assess_departments
from crewlens.operators.integration import ANALYTICS_READY_COLUMNS, integrate
from crewlens.operators.joins import lookup_join
from crewlens.operators.risk import compute_rule_importance, with_risk
from crewlens.sinks.releases import OutputFolder, Release
from crewlens.sinks.views import create_or_replace_views
from crewlens.sources.tables import CORE_TABLES, read_tables

FACT_EMPLOYEE = "fact_employee"
DIM_DEPARTMENT = "dim_department"
DIM_HIRE_SOURCE = "dim_hire_source"
DIMENSION_KEYS = {DIM_DEPARTMENT: "department", DIM_HIRE_SOURCE: "hire_source"}


def dashboard_dataset_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish all dashboard tables as one release and return the joined fact and dimensions.

    Risk scores are rule-based unless `model_dir` holds a model published by `model_and_anomalies`.
    If `database` is set, each table is also registered as a view in it.
    """
    employees, *other_tables = read_tables(spark, data_dir, *CORE_TABLES)
    score_fn = with_risk
    importance = compute_rule_importance(employees)
    if model_dir:
        model_folder = OutputFolder(spark, model_dir)
        score_fn = load_published_model(model_folder).score
        importance = model_folder.read(IMPORTANCE)
    integrated = integrate(employees, *other_tables).select(
        *ANALYTICS_READY_COLUMNS, "ticket_rows"
    )

    with OutputFolder(spark, output_dir).publish() as release:
        fact = release.write(FACT_EMPLOYEE, score_fn(integrated).drop("candidate_id"))
        require_scores(fact)
        written_tables = release.write_all(
            {
                DIM_DEPARTMENT: select_anomaly_flags(assess_departments(fact)),
                DIM_HIRE_SOURCE: reports.source_attrition(
                    fact.dropna(subset="hire_source")
                ),
                "driver_importance": importance,
                "turnover_by_tenure": reports.tenure_turnover(fact),
                "ticket_vs_attrition": reports.ticket_attrition(fact, zero_band=False),
            }
        )
        validate_employee_ids(fact, employees)
        for name, key in DIMENSION_KEYS.items():
            duplicate_keys = (
                written_tables[name].groupBy(key).count().where(col("count") > 1)
            )
            require(
                duplicate_keys.isEmpty(), f"{name} has more than one row for a {key}"
            )
    if database:
        create_or_replace_views(release, [FACT_EMPLOYEE, *written_tables], database)
    return join_fact_with_dimensions(release)


def join_fact_with_dimensions(release: Release) -> DataFrame:
    """Join each employee's risk score with their department and hire source metrics."""
    fact = release.read(FACT_EMPLOYEE).select(
        "employee_id", "department", "hire_source", "risk_score", "risk_segment"
    )
    departments = release.read(DIM_DEPARTMENT).select(
        "department",
        col("attrition_rate").alias("dept_attrition_rate"),
        col("anomaly_flag").alias("dept_anomaly_flag"),
    )
    sources = release.read(DIM_HIRE_SOURCE).select(
        "hire_source", col("attrition_rate_pct").alias("source_attrition_pct")
    )
    joined = lookup_join(
        lookup_join(fact, departments, "department"),
        sources,
        "hire_source",
        keys_like=fact,
    )
    return joined.select(*fact.columns, *departments.columns[1:], *sources.columns[1:])
