"""Train the attrition model and publish its scores, explanations, metrics and alerts."""

import logging
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, when

from crewlens.jobs.integration import validate_employee_ids
from crewlens.model.boosting import (
    DEFAULT_TREE_SETTINGS,
    RiskModel,
    TreeSettings,
    train_attrition_model,
)
from crewlens.model.drivers import TOP_DRIVERS, rank_top_drivers
from crewlens.model.evaluation import compute_holdout_metrics
from crewlens.model.store import MODEL, load_published_model
from crewlens.operators.anomalies import (
    build_alerts,
    select_anomaly_flags,
    assess_departments,
)
from crewlens.operators.changes import get_latest_updates
from crewlens.operators.integration import (
    NAME_COLUMNS,
    analytics_ready,
    build_employee_links,
    with_links,
)
from crewlens.plans.models import materialize_analytics_ready
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import materialize_table
from crewlens.sinks.outbox import Notifier, post_alerts
from crewlens.sinks.releases import OutputFolder, Release
from crewlens.sources.tables import CORE_TABLES, read_tables

log = logging.getLogger(__name__)

SCORED = "attrition_scored"
METRICS = "metrics"
IMPORTANCE = "feature_importance"
FLAGS = "anomaly_flags"
ALERTS = "alerts"
MODEL_LOG = "model_log"
OUTBOX = "outbox"


def model_and_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    notify: Notifier | None = None,
) -> DataFrame:
    """Train and explain the model, score all employees, flag anomalous departments and alert.

    Each call starts a new run, unless `run_id` matches a published run, whose scores are returned.
    """
    output = OutputFolder(spark, output_dir)
    run_id = run_id or new_run_id()
    release = output.find(run_id) or publish_model(
        materialize_analytics_ready(spark, data_dir), output, run_id, settings
    )
    announce_model(release, output, notify)
    return release.read(SCORED).select(
        "employee_id", "department", "label", "is_train", "risk_score", "risk_segment"
    )


def publish_model(
    analytics_df: DataFrame, output: OutputFolder, run_id: str, settings: TreeSettings
) -> Release:
    """Train on a materialized analytics-ready table and publish the results under `run_id`.

    The release contains the model, scores, holdout `metrics`, feature importance, department
    anomaly flags and alerts.
    """
    training = train_attrition_model(analytics_df, settings)
    with output.publish(run_id) as release:
        training.model.save(release.location(MODEL))
        scored_df = release.write(SCORED, training.model.score(training.rows))
        validate_employee_ids(scored_df, analytics_df)
        departments_df = assess_departments(scored_df)
        release.write_all(
            {
                METRICS: compute_holdout_metrics(scored_df),
                ALERTS: build_alerts(departments_df),
            }
        )
        release.write_with_csv(IMPORTANCE, training.model.importance(training.holdout))
        release.write_with_csv(FLAGS, select_anomaly_flags(departments_df))
    return release


def announce_model(
    release: Release, output: OutputFolder, notify: Notifier | None = None
) -> None:
    """Append a published model's metrics and alerts to the model log and outbox in `output`.

    The scores are already published, so alerting errors are logged rather than raised.
    """
    log_metrics(output, release.key, release.read(METRICS))
    try:
        post_alerts(output.subfolder(OUTBOX), release.read(ALERTS), notify)
    except Exception:
        log.exception("the alerts in %s were not posted", release.location(ALERTS))


def attrition_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Train the model, then log and return its ROC-AUC and top-15% precision on the holdout set.

    Each call starts a new run, unless `run_id` matches a logged run, whose metrics are returned.
    """
    output = OutputFolder(spark, output_dir)
    run_id = run_id or new_run_id()
    if logged_run := output.subfolder(MODEL_LOG).find(run_id):
        return logged_run.read("runs").drop("run_id")
    training = train_attrition_model(
        materialize_analytics_ready(spark, data_dir), settings
    )
    scored_df = training.model.score(training.holdout)
    holdout_df = scored_df.select("employee_id", "label", "is_train", "risk_score")
    train_df = training.rows.where("is_train").select("is_train")
    metrics_df = compute_holdout_metrics(
        materialize_table(union_by_name([holdout_df, train_df]))
    )
    log_metrics(output, run_id, metrics_df)
    return metrics_df


def shap_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Train the model and publish feature importance (mean absolute SHAP value on the holdout)."""
    training = train_attrition_model(
        materialize_analytics_ready(spark, data_dir), settings
    )
    importance_df = training.model.importance(training.holdout)
    return OutputFolder(spark, output_dir).replace(IMPORTANCE, importance_df)


def employee_risk_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Publish the feature contributions that explain each employee's risk score to HR partners.

    `model_dir` is the output folder of `model_and_anomalies`. If omitted, a model is trained.
    """
    analytics_df = materialize_analytics_ready(spark, data_dir)
    if model_dir:
        model = load_published_model(OutputFolder(spark, model_dir))
    else:
        model = train_attrition_model(analytics_df, settings).model
    drivers_df = model.explain(analytics_df).select(
        "employee_id", "risk_score", "base_value", "contributions", "top_driver"
    )
    return OutputFolder(spark, output_dir).replace(
        "hr_partners/risk_drivers", drivers_df
    )


def top_attrition_drivers(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    top: int = TOP_DRIVERS,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Return the top attrition drivers company-wide and per department to explain anomaly flags.

    Explains the run published in `model_dir`. If omitted, a model is trained.
    """
    if model_dir:
        output = OutputFolder(spark, model_dir)
        model = load_published_model(output)
        features_df = output.read(SCORED).drop("risk_score")
    else:
        training = train_attrition_model(
            materialize_analytics_ready(spark, data_dir), settings
        )
        model, features_df = training.model, training.rows
    return rank_top_drivers(model.explain(features_df), model.encoder.features, top)


def score_updates_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Rescore changed and new employees with a saved model, without retraining.

    `model_dir` is the output folder of `model_and_anomalies`. If omitted, the first run trains a
    model and saves it in the output folder for later runs.
    """
    output = OutputFolder(spark, output_dir)
    updates, employees, *other_sources = read_tables(
        spark, data_dir, "hris_updates", *CORE_TABLES
    )
    model, links_df = load_or_train_model(
        employees, build_employee_links(*other_sources), output, model_dir, settings
    )
    return output.replace("rescored", rescore(model, updates, employees, links_df))


def load_or_train_model(
    employees: DataFrame,
    links_df: DataFrame,
    output: OutputFolder,
    model_dir: str | None,
    settings: TreeSettings,
) -> tuple[RiskModel, DataFrame]:
    """Load the model from `model_dir`, or fall back to the one in `output`, training it if missing.

    Also returns the `build_employee_links` result for scoring, already materialized if training ran.
    """
    model_folder = (
        OutputFolder(output.spark, model_dir)
        if model_dir
        else output.subfolder("saved")
    )
    if not model_dir and not model_folder.releases:
        links_df = materialize_table(links_df.drop(*NAME_COLUMNS, "role_hired_for"))
        analytics_df = materialize_table(
            analytics_ready(with_links(employees, links_df))
        )
        training = train_attrition_model(analytics_df, settings)
        with model_folder.publish() as release:
            training.model.save(release.location(MODEL))
    return load_published_model(model_folder), links_df


def rescore(
    model: RiskModel, updates: DataFrame, employees: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return each updated employee's scores for both their latest and their original record.

    Both versions are unioned before integration, so the other systems are joined only once.
    """
    original_df = employees.join(
        updates.select("employee_id").distinct(), "employee_id", "left_semi"
    )
    scored_df = model.score(
        with_links(union_by_name([get_latest_updates(updates), original_df]), links_df)
    )
    is_update = col("update_id").isNotNull()
    score = col("risk_score")
    return scored_df.groupBy("employee_id").agg(
        F.max("update_id").alias("update_id"),
        every(is_update).alias("is_new"),
        F.max(when(is_update, score)).alias("risk_score"),
        F.max(when(is_update, col("risk_segment"))).alias("risk_segment"),
        F.max(when(~is_update, score)).alias("previous_score"),
    )


def log_metrics(output: OutputFolder, run_id: str, metrics_df: DataFrame) -> None:
    """Append a run's metrics to the model log, unless the run is already logged."""
    entry_df = metrics_df.select(lit(run_id).alias("run_id"), "*")
    output.subfolder(MODEL_LOG).append_once("runs", entry_df, key=run_id)


def read_model_log(output: OutputFolder) -> DataFrame:
    """Read the holdout metrics of every logged run."""
    return output.subfolder(MODEL_LOG).read_all("runs")


def new_run_id() -> str:
    """Generate a unique run ID that sorts by UTC start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid4().hex[:6]}"
