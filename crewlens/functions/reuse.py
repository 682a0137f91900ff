"""Prevent Catalyst from evaluating an expensive expression more than once."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters reuse its result.

    Predicate pushdown inlines a projected expression into every predicate that references it, but
    Catalyst does not inline through a generator.
    """
    return explode_outer(array(expr))
