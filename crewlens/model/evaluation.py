"""Exact ranking metrics for a DataFrame with `employee_id`, a 0/1 `label` and a `risk_score`.

Rows are first aggregated by score, so ties add no cost and individual rows are never sorted.
Set `stepped` for scores with a small, fixed set of values to compute running totals in one pass.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, try_divide, zeroifnull

from crewlens.operators.ranking import find_values_at_ranks, with_preceding_totals
from crewlens.runtime.frames import create_literal_df
from crewlens.schemas import DOUBLE, LONG, build_schema

# The percentage of employees that HR can follow up on.
TOP_PERCENT = 15

_PRECISION_SCHEMA = build_schema(
    employees=LONG, k=LONG, hits=LONG, precision_at_k=DOUBLE, cutoff_score=DOUBLE
)
_METRICS_SCHEMA = build_schema(
    n_train=LONG, n_test=LONG, k=LONG, roc_auc=DOUBLE, precision_at_k=DOUBLE
)


def roc_auc(scored_df: DataFrame, stepped: bool = False) -> DataFrame:
    """Return ROC-AUC as one row: the probability a leaver outscores a stayer, ties counting half."""
    return _compute_roc_auc(_aggregate_by_score(scored_df, stepped))


def precision_at_top(
    scored_df: DataFrame, percent: int = TOP_PERCENT, stepped: bool = False
) -> DataFrame:
    """Return precision@k, the fraction of leavers in the top k scores; no rows for empty input.

    k is `percent` of the rows, rounded down but at least 1. Ties go to the smaller `employee_id`.
    """
    rows = []
    if num_employees := scored_df.count():
        rows.append(
            _compute_precision_row(
                scored_df,
                _aggregate_by_score(scored_df, stepped),
                num_employees,
                percent,
            )
        )
    return create_literal_df(scored_df.sparkSession, rows, _PRECISION_SCHEMA)


def compute_holdout_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with the train and test sizes, and the holdout ROC-AUC and precision@k."""
    is_train = col("is_train")
    n_train, n_test = scored_df.agg(count_if(is_train), count_if(~is_train)).first()
    holdout_df = scored_df.where(~is_train)
    score_counts_df = _aggregate_by_score(holdout_df)
    k = 1
    precision = None
    if n_test:
        _, k, _, precision, _ = _compute_precision_row(
            holdout_df, score_counts_df, n_test, TOP_PERCENT
        )
    metrics = (
        n_train,
        n_test,
        k,
        _compute_roc_auc(score_counts_df).first().roc_auc,
        precision,
    )
    return create_literal_df(scored_df.sparkSession, [metrics], _METRICS_SCHEMA)


def _compute_roc_auc(score_counts_df: DataFrame) -> DataFrame:
    leavers = col("leavers")
    stayers = col("employees") - col("leavers")
    u_statistic = F.sum(stayers * (col("leavers_above") + leavers / 2))
    return score_counts_df.agg(
        zeroifnull(F.sum(leavers)).alias("leavers"),
        zeroifnull(F.sum(stayers)).alias("stayers"),
        try_divide(u_statistic, F.sum(leavers).cast("double") * F.sum(stayers)).alias(
            "roc_auc"
        ),
    )


def _compute_precision_row(
    scored_df: DataFrame, score_counts_df: DataFrame, num_employees: int, percent: int
) -> tuple:
    """Compute the result row of `precision_at_top` as a tuple."""
    k = max(1, num_employees * percent // 100)
    num_above = col("employees_above")
    num_tied = col("employees")
    (cutoff,) = score_counts_df.where(
        (num_above < k) & (k <= num_above + num_tied)
    ).collect()

    hits = cutoff.leavers_above + cutoff.leavers
    if (num_remaining := k - cutoff.employees_above) < cutoff.employees:
        at_cutoff = col("risk_score") == cutoff.risk_score
        employee_id = col("employee_id")
        id_range = cutoff.first_id, cutoff.last_id
        (last_selected_id,) = find_values_at_ranks(
            scored_df, employee_id, [(at_cutoff, num_remaining)], within=id_range
        )
        hits -= scored_df.where(
            at_cutoff & (employee_id > last_selected_id) & (col("label") == 1)
        ).count()
    return num_employees, k, hits, hits / k, cutoff.risk_score


def _aggregate_by_score(scored_df: DataFrame, stepped: bool = False) -> DataFrame:
    """Count employees and leavers per distinct score, with running totals over higher scores."""
    score_counts_df = scored_df.groupBy("risk_score").agg(
        F.count("*").alias("employees"),
        F.sum("label").alias("leavers"),
        F.min("employee_id").alias("first_id"),
        F.max("employee_id").alias("last_id"),
    )
    totals = {"employees_above": col("employees"), "leavers_above": col("leavers")}
    if not stepped:
        return with_preceding_totals(score_counts_df, desc("risk_score"), totals)
    window = Window.orderBy(desc("risk_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return score_counts_df.withColumns(
        {name: zeroifnull(F.sum(count).over(window)) for name, count in totals.items()}
    )
