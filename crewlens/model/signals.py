"""Estimate the weight and importance of each risk rule signal from the data.

Eight signals and a label have at most 512 combinations, whose counts are sufficient statistics for
logistic regression. The employees are scanned once, and the fit iterates over the counts.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from crewlens.functions.bands import has_left
from crewlens.functions.rules import RISK_POINTS, SIGNALS, has_signal
from crewlens.runtime.frames import create_literal_df
from crewlens.schemas import DOUBLE, INT, STRING, build_schema

TOLERANCE = 1e-12
MAX_ITERATIONS = 100

_WEIGHTS_SCHEMA = build_schema(term=STRING, coefficient=DOUBLE)
_IMPORTANCE_SCHEMA = build_schema(
    feature=STRING,
    rule_points=INT,
    coefficient=DOUBLE,
    mean_abs_shap=DOUBLE,
    importance_rank=INT,
)


def fit_signal_weights(employees: DataFrame) -> DataFrame:
    """Fit each signal's effect on the log-odds of leaving by class-balanced logistic regression.

    The coefficients are null unless there are both leavers and stayers.
    """
    design, leavers, stayers = _count_combinations(employees)
    terms = ["intercept", *SIGNALS]
    coefficients = [None] * len(terms)
    if leavers.any() and stayers.any():
        coefficients = _fit_balanced_logistic(design, leavers, stayers).tolist()
    return create_literal_df(
        employees.sparkSession, zip(terms, coefficients, strict=True), _WEIGHTS_SCHEMA
    )


def compute_signal_importance(employees: DataFrame) -> DataFrame:
    """Rank the signals by mean absolute Shapley value in the `fit_signal_weights` model.

    For a signal with coefficient w and prevalence p among employees, this is 2|w|p(1 - p).
    The result is empty unless there are both leavers and stayers.
    """
    design, leavers, stayers = _count_combinations(employees)
    rows = []
    if leavers.any() and stayers.any():
        weights = _fit_balanced_logistic(design, leavers, stayers)[1:]
        prevalence = np.average(design[:, 1:], axis=0, weights=leavers + stayers)
        importances = 2 * np.abs(weights) * prevalence * (1 - prevalence)
        ranked = sorted(
            zip(SIGNALS, weights, importances, strict=True), key=lambda s: (-s[2], s[0])
        )
        rows = [
            (name, RISK_POINTS[name], weight, importance, rank)
            for rank, (name, weight, importance) in enumerate(ranked, start=1)
        ]
    return create_literal_df(employees.sparkSession, rows, _IMPORTANCE_SCHEMA)


def _count_combinations(
    employees: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a design matrix of observed signal combinations, with leaver and stayer counts.

    The first column of the matrix is the intercept.
    """
    counts = employees.groupBy(*(has_signal(name).alias(name) for name in SIGNALS)).agg(
        count_if(has_left()), count_if(~has_left())
    )
    table = np.array([(1, *row) for row in counts.collect()], float).reshape(
        -1, len(SIGNALS) + 3
    )
    return table[:, :-2], table[:, -2], table[:, -1]


def _fit_balanced_logistic(
    design: np.ndarray, leavers: np.ndarray, stayers: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method. Least squares handles a singular Hessian from constant signals."""
    leavers = leavers / leavers.sum()
    stayers = stayers / stayers.sum()
    coefficients = np.zeros(design.shape[1])
    for _ in range(MAX_ITERATIONS):
        prob = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (leavers * (1 - prob) - stayers * prob)
        hessian = design.T * ((leavers + stayers) * prob * (1 - prob)) @ design
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        step_norm = np.abs(step).max()
        # Cap the step size, since a full step can overshoot if a signal nearly separates the labels.
        coefficients += step / max(1.0, step_norm)
        if step_norm < TOLERANCE:
            break
    return coefficients
