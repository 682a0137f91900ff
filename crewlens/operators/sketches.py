"""Approximate aggregates from mergeable sketches, for data too large to shuffle for one metric."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from crewlens.functions.dates import utc_date

# Limits rank error to 0.1% of the group size.
PERCENTILE_ACCURACY = 1000
# 2^14 retained hashes: exact up to 16,384 distinct emails, with a standard error of 0.8% beyond.
SKETCH_SIZE_LOG2 = 14
HEAVY_HITTER_MIN_SHARE = 0.005


def estimate_hiring_percentiles(ats: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of time to hire per department and year."""
    quantiles = percentile_approx("time_to_hire_days", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        ats.where(col("time_to_hire_days").isNotNull())
        .groupBy("department", F.year("hire_date").alias("hire_year"))
        .agg(
            count("*").alias("hires"),
            quantiles[0].alias("p50_days"),
            quantiles[1].alias("p90_days"),
        )
    )


def estimate_distinct_requesters(cases: DataFrame) -> DataFrame:
    """Count tickets and estimate distinct emails for each UTC month, each year and 'all'.

    Sketches are built once per month and merged for the longer periods. A theta sketch keeps the
    smallest hashes, so the estimate is unaffected by row order or duplicates.
    """
    # Hash first because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("email"), SKETCH_SIZE_LOG2)
    year, month = F.year("month"), F.month("month")
    periods = array(
        format_string("%04d-%02d", year, month), format_string("%04d", year), lit("all")
    )
    merged = theta_union_agg("sketch", SKETCH_SIZE_LOG2)
    return (
        cases.where(col("email").isNotNull() & col("opened_at").isNotNull())
        .groupBy(trunc(utc_date("opened_at"), "month").alias("month"))
        .agg(count("*").alias("tickets"), sketch.alias("sketch"))
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("tickets").alias("tickets"),
            theta_sketch_estimate(merged).alias("requesters"),
        )
    )


def find_frequent_requesters(
    cases: DataFrame, bridge: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find emails with at least `min_share` of all tickets and count the employees using each.

    A Misra-Gries pass yields at most 2 / min_share candidates with no false negatives. A second
    pass counts only those candidates, so the long tail of emails is never shuffled.
    """
    email = col("email")
    cases_with_email = cases.where(email.isNotNull())
    candidates = cases_with_email.freqItems(["email"], min_share / 2).first()[0]
    is_candidate = email.isin(candidates)
    # All other emails fall into one null group, so the window has one row per candidate plus one.
    heavy_hitters = (
        cases_with_email.groupBy(when(is_candidate, email).alias("email"))
        .agg(count("*").alias("tickets"))
        .withColumn("total", F.sum("tickets").over(Window.partitionBy()))
        .where(email.isNotNull() & (col("tickets") / col("total") >= min_share))
    )
    employees_per_email = (
        bridge.where(is_candidate).groupBy(email).agg(count("*").alias("holders"))
    )
    return (
        heavy_hitters.drop("total")
        .join(employees_per_email, "email", "left")
        .fillna(0, ["holders"])
    )
