"""Top attrition drivers, company-wide and per department."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, posexplode, sort_array

from crewlens.operators.governance import MIN_GROUP_SIZE
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import checkpoint_table

TOP_DRIVERS = 5


def rank_top_drivers(
    explained_df: DataFrame, features: Sequence[str], top_n: int = TOP_DRIVERS
) -> DataFrame:
    """Return each group's `top_n` features by mean absolute SHAP value, breaking ties by name.

    `explained_df` has `department`, `is_train` and a `contributions` array with one value per
    feature. The company-wide ranking uses only holdout rows. Department rankings use all rows, and
    departments smaller than `MIN_GROUP_SIZE` are suppressed.
    """
    aggregations = {"employees": count("*")}
    for index, name in enumerate(features):
        contribution = col("contributions")[index]
        aggregations |= {
            f"{name}_size": F.sum(F.abs(contribution)),
            f"{name}_signed": F.sum(contribution),
        }
    group_keys = ("department", "is_train")
    subtotals_df = checkpoint_table(
        explained_df.groupBy(*group_keys)
        .agg(*aggregations.values())
        .toDF(*group_keys, *aggregations)
    )

    totals = [F.sum(name).alias(name) for name in aggregations]
    employee_count = col("employees")
    company_df = (
        subtotals_df.where(~col("is_train"))
        .groupBy(lit(True).alias("is_total"))
        .agg(*totals)
    )
    by_department = subtotals_df.dropna(subset="department").groupBy(
        lit(False).alias("is_total"), "department"
    )
    groups_df = union_by_name(
        [company_df, by_department.agg(*totals).where(employee_count >= MIN_GROUP_SIZE)]
    )
    driver_structs = (
        expr(
            f"struct(-{name}_size AS negated, '{name}' AS feature, {name}_signed AS signed)"
        )
        for name in features
    )
    top_drivers = F.slice(sort_array(array(*driver_structs)), 1, top_n)
    return groups_df.select(
        "*", posexplode(top_drivers).alias("place", "driver")
    ).select(
        "is_total",
        "department",
        (col("place") + 1).alias("driver_rank"),
        "driver.feature",
        (F.abs("driver.negated") / employee_count).alias("mean_abs_shap"),
        (col("driver.signed") / employee_count).alias("mean_shap"),
        employee_count,
    )
