"""Queries for feature preparation, model training and scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewlens.functions.bands import attrition_label
from crewlens.model import boosting, resignation
from crewlens.model.features import encode_features
from crewlens.model.signals import compute_signal_importance, fit_signal_weights
from crewlens.model.splits import with_split
from crewlens.operators.integration import analytics_ready, integrate
from crewlens.plans.periods import REPORTING_DATE
from crewlens.runtime.scratch import materialize_table
from crewlens.sources.tables import CORE_TABLES, read_table, read_tables

# Latest cutoff date with a full six months of observed outcomes.
RESIGNATION_CUTOFF = date(2025, 6, 30)


def materialize_analytics_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the integrated employee table to avoid recomputing it on each training pass."""
    return materialize_table(
        analytics_ready(integrate(*read_tables(spark, data_dir, *CORE_TABLES)))
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary label and the attrition model's 19 numeric features for each employee."""
    return encode_features(materialize_analytics_ready(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split stratified by attrition, with class weights."""
    return with_split(
        read_table(spark, data_dir, "hris").select("employee_id", attrition_label())
    )


def logistic_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each of the eight risk signals on the log-odds of attrition."""
    return fit_signal_weights(read_table(spark, data_dir, "hris"))


def logistic_driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank risk signals by learned importance, alongside their rule-based points."""
    return compute_signal_importance(read_table(spark, data_dir, "hris"))


def out_of_fold_risk_scores(
    spark: SparkSession,
    data_dir: str,
    settings: boosting.TreeSettings = boosting.CV_TREE_SETTINGS,
) -> DataFrame:
    """Return out-of-fold scores for all employees; in-sample scores overstate performance."""
    return boosting.cross_validated_scores(
        materialize_analytics_ready(spark, data_dir), settings
    )


def six_month_resignation_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = RESIGNATION_CUTOFF,
    horizon: date = REPORTING_DATE,
) -> DataFrame:
    """Predict the probability that each employee active on `cutoff` resigns by `horizon`."""
    tables = read_tables(
        spark, data_dir, "hris", "employment_spells", "id_bridge", "case_log"
    )
    examples_df = resignation.build_resignation_examples(*tables, cutoff, horizon)
    return resignation.score_resignation_risk(examples_df)
