"""Predict the risk that an employee active on a cutoff date resigns within the next six months.

The model is an unweighted logistic regression, so scores can be interpreted as probabilities.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    signum,
    when,
    zeroifnull,
)

from crewlens.functions.bands import risk_segment
from crewlens.functions.dates import utc_date
from crewlens.functions.rules import SIGNALS, has_signal
from crewlens.model.features import FeatureEncoder
from crewlens.model.splits import stratified_holdout
from crewlens.operators.joins import lookup_join
from crewlens.operators.periods import WARNING_WINDOW_DAYS
from crewlens.runtime.scratch import materialize_table
from crewlens.schemas import STRING

RIDGE_PENALTY = 0.01
TOLERANCE = 1e-5


def build_resignation_examples(
    employees: DataFrame,
    spells: DataFrame,
    bridge: DataFrame,
    cases: DataFrame,
    cutoff: date,
    horizon: date,
) -> DataFrame:
    """Build features for employees active on `cutoff`, with `label` 1 if they resign by `horizon`.

    The attrition flag and tickets opened after the cutoff are excluded from the features to
    prevent target leakage.
    """
    start = col("start_date")
    end = col("end_date")
    resigned = (end <= horizon) & (col("separation_type") == "Voluntary")
    labels = (
        spells.where((start <= cutoff) & (end.isNull() | (end > cutoff)))
        .groupBy("employee_id")
        .agg(F.max(when(resigned, 1).otherwise(0)).alias("label"))
    )
    history = _aggregate_ticket_history(cases, cutoff)
    tickets = lookup_join(
        bridge.select("employee_id", "email"), history, "email", "inner"
    ).drop("email")
    return (
        employees.drop("attrition")
        .join(labels, "employee_id")
        .join(tickets, "employee_id", "left")
        .fillna(0, history.drop("email").columns)
    )


def score_resignation_risk(examples: DataFrame) -> DataFrame:
    """Train on a stratified 80% of the `build_resignation_examples` output and score all rows.

    If the training set is empty, every score is 0.5.
    """
    materialized = materialize_table(examples)
    holdout = stratified_holdout(materialized)
    df = materialized.withColumn("is_train", holdout.is_train)
    score = lit(0.5)
    if holdout.training.total:
        df = with_features(materialized).withColumn("is_train", holdout.is_train)
        estimator = LogisticRegression(regParam=RIDGE_PENALTY, tol=TOLERANCE)
        df = estimator.fit(df.where("is_train")).transform(df)
        score = vector_to_array(col("probability"))[1]
    scored = df.select("employee_id", "label", "is_train", score.alias("risk_score"))
    return scored.withColumn("risk_segment", risk_segment())


def with_features(examples: DataFrame) -> DataFrame:
    """Return the id, label and `features`: signals, log-scaled numerics and one-hot categories.

    Log scaling limits the influence of outliers such as a mistyped salary or a shared mailbox.
    """
    input_schema = examples.drop("employee_id", "label").schema
    string_cols = [field.name for field in input_schema if field.dataType == STRING]
    numeric_exprs = {
        f"{name}_signal": has_signal(name).cast("double") for name in SIGNALS
    }
    for name in input_schema.names:
        if name not in string_cols:
            numeric_exprs[name] = signum(name) * log1p(F.abs(col(name) * 1.0))
    # Mark the label as binary so that a model can be fitted even without any resignations.
    label = col("label").alias("label", metadata={"ml_attr": {"type": "binary"}})
    imputed = (zeroifnull(expr).alias(name) for name, expr in numeric_exprs.items())
    df = FeatureEncoder.fit(examples, string_cols).encode(
        examples, "employee_id", label, *imputed
    )
    df = materialize_table(df)
    one_hot_cols = [f"{name}_flags" for name in string_cols]
    encoder = OneHotEncoder(
        inputCols=string_cols, outputCols=one_hot_cols, dropLast=False
    ).fit(df)
    assembler = VectorAssembler(
        inputCols=[*numeric_exprs, *one_hot_cols], outputCol="features"
    )
    return assembler.transform(encoder.transform(df)).select(
        "employee_id", "label", "features"
    )


def _aggregate_ticket_history(cases: DataFrame, cutoff: date) -> DataFrame:
    age_days = col("age_days")
    return (
        cases.withColumn("age_days", datediff(lit(cutoff), utc_date("opened_at")))
        .where(age_days >= 0)
        .select("case_id", "email", "escalated", "age_days")
        .distinct()
        .groupBy("email")
        .agg(
            count("*").alias("tickets"),
            count_if(col("escalated") == 1).alias("escalated_tickets"),
            count_if(age_days < WARNING_WINDOW_DAYS).alias("recent_tickets"),
        )
    )
