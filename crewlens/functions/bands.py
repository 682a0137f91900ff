"""Employee classification: attrition flags, tenure bands, ticket bands and risk segments."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

LOW_ENGAGEMENT_MAX_SCORE = 2
STAGNANT_AFTER_YEARS = 3
LOW_RISK_MAX_SCORE = 0.33
MEDIUM_RISK_MAX_SCORE = 0.66


def has_left() -> Column:
    """Return true if `attrition` is exactly 'Yes'. Other spellings are audited, not coerced."""
    return col("attrition").eqNullSafe("Yes")


def attrition_label() -> Column:
    """Return `has_left` as a 0/1 column named `label`."""
    return has_left().cast("int").alias("label")


def works_overtime() -> Column:
    """Return true if `over_time` is exactly 'Yes'."""
    return col("over_time") == "Yes"


def is_disengaged() -> Column:
    """Return true if `engagement_score` is in the lower half of the 1-4 scale."""
    return col("engagement_score") <= LOW_ENGAGEMENT_MAX_SCORE


def is_stagnant() -> Column:
    """Return true if the employee has gone more than three years without a promotion."""
    return col("years_since_last_promotion") > STAGNANT_AFTER_YEARS


def tenure_band() -> Column:
    """Bucket `tenure_years` into bands. A null tenure falls in the last band."""
    years = col("tenure_years")
    return (
        when(years < 1, "0-1 years")
        .when(years < 2, "1-2 years")
        .when(years < 5, "2-5 years")
        .when(years < 10, "5-10 years")
        .otherwise("10+ years")
        .alias("tenure_band")
    )


def ticket_band(ticket_count: Column) -> Column:
    """Bucket ticket counts into bands. A null count falls in the last band."""
    return (
        when(ticket_count == 0, "0 tickets")
        .when(ticket_count <= 3, "1-3 tickets")
        .when(ticket_count <= 7, "4-7 tickets")
        .otherwise("8+ tickets")
        .alias("ticket_band")
    )


def risk_segment(score_col: str = "risk_score") -> Column:
    """Return 'Low' for (0, 0.33], 'Medium' for (0.33, 0.66], 'High' above that, and null for 0."""
    score = col(score_col)
    return (
        when(score > MEDIUM_RISK_MAX_SCORE, "High")
        .when(score > LOW_RISK_MAX_SCORE, "Medium")
        .when(score > 0, "Low")
    )


def is_high_risk() -> Column:
    """Return true if `risk_score` is in the 'High' segment."""
    return col("risk_score") > MEDIUM_RISK_MAX_SCORE
