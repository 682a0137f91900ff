"""Employee risk scores and the dashboard measures derived from them.

The measures accept any DataFrame with a `risk_score`, whether rule-based or from a trained model.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    pmod,
    posexplode,
    sort_array,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from crewlens.functions import rules
from crewlens.functions.bands import has_left, is_high_risk, risk_segment, tenure_band

SALARY_BIN_WIDTH = 10_000
RISK_BINS = 10


def with_risk(employees: DataFrame) -> DataFrame:
    """Add the rule-based `risk_score` and `risk_segment` columns."""
    scored = employees.withColumn("risk_score", rules.rule_score())
    return scored.withColumn("risk_segment", risk_segment())


def attrition_rate() -> Column:
    """Return an aggregate expression for leavers as an unrounded fraction of the group."""
    return try_divide(count_if(has_left()), count("*")).alias("attrition_rate")


def high_risk_count() -> Column:
    """Return an aggregate expression counting employees in the 'High' segment."""
    return count_if(is_high_risk()).alias("high_risk_count")


def compute_rule_scores(employees: DataFrame) -> DataFrame:
    """Compute each employee's rule-based points, score, segment and at-risk flag."""
    points = rules.risk_points()
    return with_risk(employees).select(
        "employee_id",
        points.alias("risk_points"),
        "risk_score",
        "risk_segment",
        (points > rules.AT_RISK_THRESHOLD).alias("at_risk"),
    )


def compute_rule_importance(employees: DataFrame) -> DataFrame:
    """Rank the rule's signals by mean absolute contribution to the score.

    A signal with weight w and prevalence p shifts a score from the mean by w(1 - p) or -wp, giving
    a mean absolute contribution of 2wp(1 - p). Only one count per signal is therefore needed.
    """
    signal_counts = employees.agg(
        count("*").alias("employees"),
        *(count_if(rules.has_signal(name)).alias(name) for name in rules.RISK_POINTS),
    )
    # Use negated integer impacts so an ascending sort ranks them exactly, largest first.
    impacts = (
        F.expr(
            f"struct(-{points} * CAST({name} AS DECIMAL(16,0)) * (employees - {name}) AS impact, "
            f"'{name}' AS feature, {name} AS flagged)"
        )
        for name, points in rules.RISK_POINTS.items()
    )
    total = col("employees").cast("double")
    contribution = -2 * col("signal.impact").cast("double") / (total * total)
    return (
        signal_counts.where(total > 0)
        .select(
            "employees",
            posexplode(sort_array(array(*impacts))).alias("place", "signal"),
        )
        .select(
            "signal.feature",
            (col("signal.flagged") / total).alias("share_flagged"),
            (contribution / rules.MAX_RISK_POINTS).alias("mean_abs_contribution"),
            (col("place") + 1).alias("importance_rank"),
        )
    )


def headline_measures(scored: DataFrame) -> DataFrame:
    """Compute headcount, attrition, high-risk count and mean risk per department and overall."""
    agg_exprs = {
        "headcount": count("*"),
        "leavers": count_if(has_left()),
        "high_risk_count": high_risk_count(),
        "risk": F.sum("risk_score"),
        "scored": count("risk_score"),
    }
    dept_totals = scored.groupBy("department").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    company_totals = dept_totals.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in agg_exprs)
    )
    return (
        dept_totals.withColumn("is_total", lit(False))
        .unionByName(
            company_totals.withColumn("is_total", lit(True)), allowMissingColumns=True
        )
        .select(
            "is_total",
            "department",
            "headcount",
            try_divide("leavers", "headcount").alias("attrition_rate"),
            "high_risk_count",
            try_divide("risk", "scored").alias("avg_risk_score"),
        )
    )


def segment_counts(scored: DataFrame) -> DataFrame:
    """Compute employee count, share of staff and leaver count per risk segment, largest first."""
    share = col("employees") / scored.select(count("*")).scalar()
    return (
        scored.groupBy("risk_segment")
        .agg(_employee_count(), count_if(has_left()).alias("leavers"))
        .select("risk_segment", "employees", share.alias("share"), "leavers")
        .orderBy(desc("employees"), "risk_segment")
    )


def risk_by_tenure(scored: DataFrame) -> DataFrame:
    """Compute the mean risk score per tenure band."""
    return scored.groupBy(tenure_band()).agg(_employee_count(), _avg_risk_score())


def salary_risk_histogram(scored: DataFrame) -> DataFrame:
    """Build a 2D histogram of salary and risk score, a scalable alternative to a scatter plot."""
    salary = col("annual_salary")
    salary_from = try_subtract(salary, pmod(salary, lit(SALARY_BIN_WIDTH)))
    bins = scored.groupBy(salary_from.alias("salary_from"), _risk_bin())
    return bins.agg(_employee_count(), _avg_risk_score())


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare mean score with actual attrition in ten equal-width score bins, highest risk first.

    `leavers_reached` is cumulative recall: the share of all leavers in this bin or a higher one.
    The windows run over the ten aggregated bins, not over employee rows.
    """
    running_window = Window.orderBy(desc("risk_bin"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    leaver_count = F.sum(count_if(has_left()))
    recall = try_divide(
        leaver_count.over(running_window), leaver_count.over(full_window)
    )
    return (
        scored.withColumn("risk_bin", _risk_bin())
        .groupBy("risk_bin")
        .agg(
            _employee_count(),
            _avg_risk_score(),
            attrition_rate(),
            recall.alias("leavers_reached"),
        )
        .orderBy(desc("risk_bin"))
    )


def risk_by_source(scored: DataFrame) -> DataFrame:
    """Compare actual attrition with predicted risk for each hire_source."""
    return scored.groupBy("hire_source").agg(
        _employee_count(), attrition_rate(), _avg_risk_score(), high_risk_count()
    )


def _risk_bin() -> Column:
    bin_index = floor(col("risk_score") * RISK_BINS).cast("int")
    return (
        when(bin_index == RISK_BINS, RISK_BINS - 1)
        .otherwise(bin_index)
        .alias("risk_bin")
    )


def _employee_count() -> Column:
    return count("*").alias("employees")


def _avg_risk_score() -> Column:
    return avg("risk_score").alias("avg_risk_score")
