"""Interpretable scoring rules for attrition risk and expected ticket count."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

# SQL predicate for each employee risk signal, keyed by the column it reads.
SIGNALS = {
    "job_satisfaction": "job_satisfaction <= 2",
    "engagement_score": "engagement_score <= 2",
    "over_time": "over_time = 'Yes'",
    "work_life_balance": "work_life_balance = 1",
    "annual_salary": "annual_salary < 45000",
    "tenure_years": "tenure_years <= 1.5",
    "years_since_last_promotion": "years_since_last_promotion > 3",
    "department": "department = 'Live Desk'",
}

# Attrition risk points per signal. An employee whose total exceeds AT_RISK_THRESHOLD is at risk.
RISK_POINTS = {
    "job_satisfaction": 15,
    "engagement_score": 14,
    "over_time": 13,
    "work_life_balance": 11,
    "annual_salary": 14,
    "tenure_years": 16,
    "years_since_last_promotion": 9,
    "department": 10,
}
MAX_RISK_POINTS = sum(RISK_POINTS.values())
AT_RISK_THRESHOLD = 38

# Baseline expected ticket count and per-signal increments, in tenths of a ticket.
BASE_TICKET_TENTHS = 18
TICKET_TENTHS = {
    "job_satisfaction": 24,
    "engagement_score": 16,
    "work_life_balance": 19,
    "over_time": 9,
    "department": 11,
}


def has_signal(name: str) -> Column:
    """Return true if the named signal is active, treating null as false."""
    return expr(f"({SIGNALS[name]}) IS TRUE")


def risk_points() -> Column:
    """Sum the risk points of all active signals."""
    return _sum_signal_weights(RISK_POINTS)


def rule_score() -> Column:
    """Return the risk points as a fraction of `MAX_RISK_POINTS`."""
    return risk_points() / MAX_RISK_POINTS


def strongest_signal() -> Column:
    """Return the name of the top-scoring active signal, breaking ties by `RISK_POINTS` order."""
    ranked_signals = sorted(RISK_POINTS, key=RISK_POINTS.get, reverse=True)
    return coalesce(*(when(has_signal(name), name) for name in ranked_signals))


def expected_ticket_tenths() -> Column:
    """Estimate an employee's ticket count from their signals, in tenths to keep sums exact."""
    return _sum_signal_weights(TICKET_TENTHS) + BASE_TICKET_TENTHS


def _sum_signal_weights(weights: Mapping[str, int]) -> Column:
    terms = (f"IF({SIGNALS[name]}, {weight}, 0)" for name, weight in weights.items())
    return expr(" + ".join(terms))
