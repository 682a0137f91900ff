"""Aggregates for the standard reports, from employee rows or a shared pre-aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from crewlens.functions.bands import (
    has_left,
    is_disengaged,
    tenure_band,
    works_overtime,
)
from crewlens.runtime.scratch import checkpoint_table

_MEASURES = {
    "headcount": lambda: count("*"),
    "attritions": lambda: count_if(has_left()),
    "min_salary": lambda: F.min("annual_salary"),
    "max_salary": lambda: F.max("annual_salary"),
    "pay": lambda: F.sum(col("annual_salary").cast("decimal(28,0)")),
    "salaries": lambda: count("annual_salary"),
    "engagement": lambda: F.sum("engagement_score"),
    "answers": lambda: count("engagement_score"),
    "low_engagement_count": lambda: count_if(is_disengaged()),
    "overtime_count": lambda: count_if(works_overtime()),
    "overtime_leavers": lambda: count_if(works_overtime() & has_left()),
}
# These roll up with min or max; all other measures are additive.
_MIN_MAX_AGGREGATES = {"min_salary": F.min, "max_salary": F.max}


@dataclass(frozen=True)
class StaffTotals:
    """All measures pre-aggregated by department and tenure band, so reports share one scan."""

    groups: DataFrame

    @classmethod
    def of(cls, employees: DataFrame) -> Self:
        """Aggregate the employee rows and checkpoint the result."""
        return cls(
            checkpoint_table(
                totals(employees, ["department", "tenure_band"], *_MEASURES)
            )
        )


Staff = DataFrame | StaffTotals


def totals(staff: Staff, by: Sequence[str], *measures: str) -> DataFrame:
    """Aggregate the given measures by `department`, `tenure_band`, both or neither."""
    if isinstance(staff, StaffTotals):
        df = staff.groups
        agg_exprs = [
            (
                _MIN_MAX_AGGREGATES[m](m)
                if m in _MIN_MAX_AGGREGATES
                else zeroifnull(F.sum(m))
            )
            for m in measures
        ]
    else:
        df = (
            staff.withColumn("tenure_band", tenure_band())
            if "tenure_band" in by
            else staff
        )
        agg_exprs = [_MEASURES[name]() for name in measures]
    return df.groupBy(*by).agg(
        *(expr.alias(name) for expr, name in zip(agg_exprs, measures))
    )
