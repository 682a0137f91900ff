"""The standard workforce reports.

String keys are grouped without normalization and nulls form their own group, so each report accounts
for every input row. Percentages and means are rounded from their exact value, using half-up rounding
(ties away from zero) unless documented otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    nullifzero,
    pmod,
    when,
    zeroifnull,
)

from crewlens.functions.bands import has_left, is_stagnant, ticket_band, works_overtime
from crewlens.functions.rounding import (
    percent,
    percent_of_rows,
    rounded_mean,
    rounded_ratio,
    integer_mean,
)
from crewlens.operators.totals import Staff, totals


def headcount() -> Column:
    """Return an aggregate expression for the row count of each group."""
    return count("*").alias("headcount")


def turnover_rate() -> Column:
    """Return an aggregate expression for the percentage of employees who have left."""
    return percent_of_rows(has_left(), 2).alias("turnover_rate_pct")


def avg_engagement() -> Column:
    """Return an aggregate expression for the mean of the non-null engagement scores."""
    return rounded_mean("engagement_score", 2).alias("avg_engagement")


def overall_turnover(staff: Staff) -> DataFrame:
    """Return a single row with the employee count, attrition count and turnover rate."""
    return totals(staff, [], "headcount", "attritions").select(
        col("headcount").alias("total_employees"),
        col("attritions").alias("total_attrition"),
        _percent_of_headcount("attritions", 2).alias("turnover_rate_pct"),
    )


def department_turnover(staff: Staff) -> DataFrame:
    """Return the turnover rate per department, highest first."""
    return (
        totals(staff, ["department"], "headcount", "attritions")
        .withColumn("turnover_rate_pct", _percent_of_headcount("attritions", 2))
        .orderBy(desc("turnover_rate_pct"), "department")
    )


def department_sizes(employees: DataFrame) -> DataFrame:
    """Count employee records per non-null department, largest first."""
    return (
        employees.where(col("department").isNotNull())
        .groupBy("department")
        .agg(headcount())
        .orderBy(desc("headcount"), "department")
    )


def tenure_turnover(staff: Staff) -> DataFrame:
    """Return the turnover rate per tenure band, highest first."""
    return (
        totals(staff, ["tenure_band"], "headcount", "attritions")
        .select(
            "tenure_band",
            "headcount",
            _percent_of_headcount("attritions", 2).alias("turnover_rate_pct"),
        )
        .orderBy(desc("turnover_rate_pct"), "tenure_band")
    )


def compensation(staff: Staff) -> DataFrame:
    """Return min, mean and max salary per department, and the range as a percentage of the min."""
    min_salary = col("min_salary")
    max_salary = col("max_salary")
    return (
        totals(
            staff,
            ["department"],
            "headcount",
            "min_salary",
            "max_salary",
            "pay",
            "salaries",
        )
        .select(
            "department",
            "headcount",
            min_salary,
            rounded_ratio(col("pay"), col("salaries"), 0)
            .cast("long")
            .alias("avg_salary"),
            max_salary,
            percent(max_salary.cast("decimal(20,0)") - min_salary, min_salary, 1).alias(
                "salary_range_pct"
            ),
        )
        .orderBy(desc("avg_salary"), "department")
    )


def engagement(staff: Staff) -> DataFrame:
    """Return mean engagement and the low-engagement rate per department, highest rate first."""
    avg_score = rounded_ratio(col("engagement"), col("answers"), 2).cast("double")
    return (
        totals(
            staff,
            ["department"],
            "headcount",
            "low_engagement_count",
            "engagement",
            "answers",
        )
        .select(
            "department",
            avg_score.alias("avg_engagement"),
            "low_engagement_count",
            "headcount",
            _percent_of_headcount("low_engagement_count", 1).alias(
                "low_engagement_pct"
            ),
        )
        .orderBy(desc("low_engagement_pct"), "department")
    )


def overtime(staff: Staff) -> DataFrame:
    """Return the overtime rate per department, highest first, and overtime workers' attrition."""
    attrition_pct = percent(col("overtime_leavers"), col("overtime_count"), 1)
    return (
        totals(staff, ["department"], "headcount", "overtime_count", "overtime_leavers")
        .withColumn("overtime_pct", _percent_of_headcount("overtime_count", 1))
        .withColumn("overtime_attrition_pct", attrition_pct)
        .drop("overtime_leavers")
        .orderBy(desc("overtime_pct"), "department")
    )


def promotion_gaps(employees: DataFrame) -> DataFrame:
    """Return mean years since promotion and stagnation rate per department, highest rate first."""
    years = col("years_since_last_promotion")
    employee_count = col("count")
    stagnant_count = F.sum(when(is_stagnant(), employee_count).otherwise(0))
    return (
        employees.groupBy("department", years)
        .count()
        .groupBy("department")
        .agg(
            _decimal_weighted_mean(years, employee_count).alias(
                "avg_years_since_promo"
            ),
            stagnant_count.alias("stagnant_count"),
            F.sum(employee_count).alias("headcount"),
            percent(stagnant_count, F.sum(employee_count), 1).alias("stagnant_pct"),
        )
        .orderBy(desc("stagnant_pct"), "department")
    )


def hiring_speed(hires: DataFrame) -> DataFrame:
    """Return mean, min and max time to hire per department, slowest first."""
    return (
        hires.groupBy("department")
        .agg(
            count("*").alias("hires"),
            _avg_days_to_hire(),
            F.min("time_to_hire_days").alias("min_days"),
            F.max("time_to_hire_days").alias("max_days"),
        )
        .orderBy(desc("avg_days_to_hire"), "department")
    )


def median_hiring_speed(hires: DataFrame) -> DataFrame:
    """Return the exact median time to hire per department.

    Uses a histogram of days to hire to avoid shuffling all of a department's rows to a single task.
    """
    days = col("time_to_hire_days")
    row_count = col("count")
    dept_window = Window.partitionBy("department")
    non_null_count = F.sum(when(days.isNotNull(), row_count))
    cumulative_count = col("reached")
    midpoint = col("known") / 2
    lower_median = F.min(when(cumulative_count >= midpoint, days)).cast("double")
    upper_median = F.min(when(cumulative_count > midpoint, days))
    return (
        hires.groupBy("department", days)
        .count()
        .withColumns(
            {
                "reached": non_null_count.over(dept_window.orderBy(days)),
                "known": non_null_count.over(dept_window),
            }
        )
        .groupBy("department")
        .agg(
            F.sum(row_count).alias("hires"),
            ((lower_median + upper_median) / 2).alias("median_days"),
        )
    )


def source_attrition(hires: DataFrame) -> DataFrame:
    """Return the attrition rate per hire source, lowest first."""
    return (
        hires.groupBy("hire_source")
        .agg(
            count("*").alias("total_hires"),
            count_if(has_left()).alias("attritions"),
            turnover_rate().alias("attrition_rate_pct"),
        )
        .orderBy("attrition_rate_pct", "hire_source")
    )


def source_volumes(ats: DataFrame) -> DataFrame:
    """Return candidate count and mean time to hire (rounded half-even) per non-null hire source."""
    return (
        ats.where(col("hire_source").isNotNull())
        .groupBy("hire_source")
        .agg(
            count("*").alias("candidates"),
            rounded_mean("time_to_hire_days", 1, half_even=True).alias(
                "avg_time_to_hire"
            ),
        )
    )


def ticket_attrition(employees: DataFrame, *, zero_band: bool) -> DataFrame:
    """Return the attrition rate per `ticket_rows` band, highest first.

    If `zero_band` is False, employees with no tickets fall in the top band. This overstates the
    band's size, but keeps the figures comparable with earlier versions of the report.
    """
    ticket_count = col("ticket_rows") if zero_band else nullifzero("ticket_rows")
    return (
        employees.groupBy(ticket_band(ticket_count))
        .agg(count("*").alias("employees"), turnover_rate().alias("attrition_rate_pct"))
        .orderBy(desc("attrition_rate_pct"), "ticket_band")
    )


def department_overview(employees: DataFrame) -> DataFrame:
    """Return the main metric of each department report, from employees joined to hiring records."""
    return (
        employees.groupBy("department")
        .agg(
            headcount(),
            turnover_rate(),
            percent_of_rows(works_overtime(), 1).alias("overtime_pct"),
            percent_of_rows(is_stagnant(), 1).alias("stagnant_pct"),
            integer_mean("annual_salary").alias("avg_salary"),
            avg_engagement(),
            _avg_days_to_hire(),
        )
        .orderBy("department")
    )


def _percent_of_headcount(people: str, digits: int) -> Column:
    return percent(col(people), col("headcount"), digits)


def _avg_days_to_hire() -> Column:
    return rounded_mean("time_to_hire_days", 1).alias("avg_days_to_hire")


def _decimal_weighted_mean(value: Column, weight: Column) -> Column:
    """Return a weighted mean aggregate, rounded to 2 decimals, using each double's printed value.

    Integer and fractional parts are summed separately to avoid precision loss. Doubles of 10^20 or
    more overflow the decimal type and have no significant digits near the decimal point, so their
    contribution is added after rounding.
    """
    total_weight = F.sum(when(value.isNotNull(), weight))
    dec_value = value.try_cast("decimal(38,18)")
    dec_weight = weight.cast("decimal(13,0)")
    int_sum = F.sum(floor(dec_value) * dec_weight)
    frac_sum = F.sum(pmod(dec_value, lit(1)) * dec_weight)
    # Rounding ties only occur at multiples of 0.001, so any sum between two consecutive multiples
    # rounds the same way as their midpoint.
    scaled_frac_sum = ((floor(frac_sum, 3) + ceil(frac_sum, 3)) * 1000).cast("long")
    mean = rounded_ratio(int_sum * 2000 + scaled_frac_sum, total_weight * 2000, 2).cast(
        "double"
    )
    return mean + zeroifnull(
        F.sum(when(dec_value.isNull(), value * weight)) / total_weight
    )
