"""Time-series metrics computed from employment spells and dated tickets.

Spells are never joined to a calendar table. Each emits a +1 delta in its start month and a -1 delta
in its end month, and headcount is the running sum of those deltas, so cost does not grow with spell
length. Every window runs over rows pre-aggregated by month or day, so partition size is bounded by
the date range regardless of how many rows an employee, email or department has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    least,
    lit,
    posexplode,
    product,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from crewlens.functions.dates import month_number, month_start, utc_date
from crewlens.operators.governance import MIN_GROUP_SIZE
from crewlens.operators.joins import lookup_join, lookup_join_by_split
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import materialize_table

# Worker types excluded from headcount.
NON_STAFF_TYPES = ("Contractor", "Intern")
WARNING_WINDOW_DAYS = 90
RETENTION_MONTHS = 12

# Maps each separation count column to its rate column.
_TURNOVER_RATES = {
    "separations": "turnover_rate",
    "voluntary": "voluntary_rate",
    "involuntary": "involuntary_rate",
    "regretted": "regretted_rate",
}


def filter_valid_staff_spells(spells: DataFrame) -> DataFrame:
    """Return staff spells with valid dates. A spell is active over [start_date, end_date)."""
    start = col("start_date")
    end = col("end_date")
    worker_type = col("worker_type")
    is_staff = worker_type.isNull() | ~worker_type.isin(*NON_STAFF_TYPES)
    return spells.where(start.isNotNull() & (end.isNull() | (end >= start)) & is_staff)


def employee_months(spells: DataFrame) -> DataFrame:
    """Return one row per employee and `month` in which a valid staff spell starts or ends.

    `change` is +1 when the employee enters the month-end headcount and -1 when they leave it, so
    overlapping spells count once. Each separation type is a 0/1 indicator column.
    """
    is_end = col("is_end") == 1
    is_voluntary = is_end & (col("separation_type") == "Voluntary")
    separation_flags = {
        "separations": is_end,
        "voluntary": is_voluntary,
        "involuntary": is_end & (col("separation_type") == "Involuntary"),
        "regretted": is_voluntary & (col("regretted") == 1),
    }
    active_after = F.sum("opened").over(
        Window.partitionBy("employee_id").orderBy("month")
    )
    active_before = active_after - col("opened")
    return (
        filter_valid_staff_spells(spells)
        .select("*", posexplode(array("start_date", "end_date")).alias("is_end", "day"))
        .where(col("day").isNotNull())
        .groupBy("employee_id", month_number("day").alias("month"))
        .agg(
            F.sum(when(is_end, -1).otherwise(1)).alias("opened"),
            *(
                F.max(when(flag, 1).otherwise(0)).alias(name)
                for name, flag in separation_flags.items()
            ),
        )
        .withColumn(
            "change", (active_after > 0).cast("int") - (active_before > 0).cast("int")
        )
    )


def department_headcounts(
    spells: DataFrame, employees: DataFrame, as_of: date
) -> DataFrame:
    """Compute month-end headcount per non-empty department through the month of `as_of`."""
    changes = (
        employee_months(spells)
        .join(employees.select("employee_id", "department"), "employee_id", "left")
        .groupBy("department", "month")
        .agg(F.sum("change").alias("change"))
    )
    return (
        _forward_fill_months(changes, as_of, by=["department"])
        .where(col("headcount") > 0)
        .select(
            last_day(month_start("each_month")).alias("month_end"),
            "department",
            "headcount",
        )
    )


def monthly_turnover(spells: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly turnover by type: separations / mean of opening and closing headcount."""
    count_cols = ["change", *_TURNOVER_RATES]
    changes = employee_months(spells).groupBy("month").agg(*_sum_columns(count_cols))
    is_event_month = col("each_month") == col("month")
    closing = col("headcount")
    opening = closing - col("change")
    mean_headcount = (opening + closing) / 2
    return (
        _forward_fill_months(changes, as_of)
        .withColumns(
            {name: when(is_event_month, col(name)).otherwise(0) for name in count_cols}
        )
        .select(
            month_start("each_month").alias("month_start"),
            opening.alias("opening_headcount"),
            closing.alias("closing_headcount"),
            *_TURNOVER_RATES,
            *(
                try_divide(name, mean_headcount).alias(rate)
                for name, rate in _TURNOVER_RATES.items()
            ),
        )
    )


def retention_by_source(spells: DataFrame, hires: DataFrame, as_of: date) -> DataFrame:
    """Compute 12-month retention of employees' first valid spells by hire_source and hire year.

    Cohorts are split by year because early leavers are often unrecorded, which inflates retention
    for older cohorts. Employees whose first anniversary is after `as_of` are excluded because their
    outcome is not yet known.
    """
    anniversary = add_months("start_date", RETENTION_MONTHS)
    end = col("end_date")
    left_early = coalesce(end <= anniversary, lit(False))
    outcome = struct("start_date", left_early.alias("left_early"))
    first_spells = (
        filter_valid_staff_spells(spells)
        .groupBy("employee_id")
        .agg(F.min(outcome).alias("first"))
    )
    return (
        first_spells.select("employee_id", "first.*")
        .where(anniversary <= as_of)
        .join(hires.select("employee_id", "hire_source"), "employee_id")
        .groupBy("hire_source", year("start_date").alias("hire_year"))
        .agg(count("*").alias("hires"), count_if(~col("left_early")).alias("retained"))
        .withColumn("retention_rate", col("retained") / col("hires"))
    )


def retention_by_tenure(
    spells: DataFrame, employees: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve over tenure for each department.

    A spell is at risk only from `since` to `as_of`, including its last day. Spells that started
    earlier enter at their tenure on `since` (left truncation); ongoing spells are right-censored.
    """
    end = col("end_date")
    tenure_days = col("tenure_days")
    entry_tenure = greatest(datediff(lit(since), "start_date"), lit(0))
    exit_tenure = datediff(least(end, lit(as_of)), "start_date")
    observed_spells = filter_valid_staff_spells(spells).where(
        entry_tenure <= exit_tenure
    )
    departments = employees.select("employee_id", "department")
    is_exit = col("is_exit") == 1
    running_window = Window.partitionBy("department").orderBy(tenure_days)
    at_risk = F.sum(col("entries") - col("exits")).over(running_window) + col("exits")
    return (
        lookup_join(observed_spells, departments, "employee_id", spread_by="spell_id")
        .select(
            "*",
            posexplode(array(entry_tenure, exit_tenure)).alias(
                "is_exit", "tenure_days"
            ),
        )
        .groupBy("department", tenure_days)
        .agg(
            count_if(~is_exit).alias("entries"),
            count_if(is_exit).alias("exits"),
            count_if(is_exit & (end <= as_of)).alias("separations"),
        )
        .select("department", tenure_days, at_risk.alias("at_risk"), "separations")
        .where(col("separations") > 0)
        .withColumn(
            "retention", product(expr("1 - separations / at_risk")).over(running_window)
        )
    )


def monthly_case_volume(cases: DataFrame, spells: DataFrame) -> DataFrame:
    """Compute distinct tickets, month-end headcount and their ratio for each month with tickets."""
    tickets = _deduplicate_tickets(cases, _opened_month()).select(
        "month", lit(1).alias("tickets")
    )
    changes = employee_months(spells).select("month", "change")
    return (
        union_by_name([tickets, changes])
        .groupBy("month")
        .agg(*_sum_columns(["tickets", "change"]))
        .withColumn("headcount", F.sum("change").over(Window.orderBy("month")))
        .where(col("tickets") > 0)
        .select(
            month_start("month").alias("month_start"),
            "tickets",
            "headcount",
            _tickets_per_employee(),
        )
    )


def department_signals(
    employees: DataFrame, spells: DataFrame, bridge: DataFrame, cases: DataFrame
) -> DataFrame:
    """Compute headcount, separations, tickets and engagement per department and ticket month."""
    change = col("change").cast("long")
    score = col("engagement_score")
    staffing_changes = (
        employee_months(spells)
        .join(employees, "employee_id")
        .select(
            "department",
            "month",
            "change",
            "separations",
            (change * score).alias("score_change"),
            when(score.isNotNull(), change).alias("scored_change"),
        )
    )
    ticket_months = (
        cases.select(_opened_month()).distinct().agg(collect_list("month")).scalar()
    )
    month_spine = (
        employees.select("department")
        .distinct()
        .withColumn("months", ticket_months)
        .select(
            "department", explode("months").alias("month"), lit(1).alias("reported")
        )
    )
    events = union_by_name(
        [
            staffing_changes,
            _count_department_tickets(employees, bridge, cases),
            month_spine,
        ]
    )
    running_window = Window.partitionBy("department").orderBy("month")
    scored_count = F.sum("scored_change").over(running_window)
    engagement = when(
        scored_count >= MIN_GROUP_SIZE,
        F.sum("score_change").over(running_window) / scored_count,
    )
    return (
        events.groupBy("department", "month")
        .agg(*_sum_columns(events.drop("department", "month").columns))
        .withColumns(
            {
                "headcount": F.sum("change").over(running_window),
                "avg_engagement": engagement,
            }
        )
        .where(col("reported") > 0)
        .select(
            month_start("month").alias("month_start"),
            "department",
            "headcount",
            "separations",
            "tickets",
            _tickets_per_employee(),
            "avg_engagement",
        )
    )


def tickets_before_separation(
    spells: DataFrame, bridge: DataFrame, cases: DataFrame
) -> DataFrame:
    """Compare tickets in a spell's last 90 days with the prior 90 days, by separation type.

    Tickets and separations are unioned and aggregated by email and day, which avoids a
    many-to-many join when several leavers share a mailbox.
    """
    ended_spells = spells.where(col("end_date").isNotNull())
    emails = bridge.select("employee_id", "email")
    separations = materialize_table(
        lookup_join(ended_spells, emails, "employee_id", spread_by="spell_id")
        .select("email", unix_date("end_date").alias("day"), "separation_type")
        .withColumn("spells", lit(1))
    )
    tickets = _get_tickets_near_separations(separations, cases).withColumn(
        "tickets", lit(1)
    )
    email_window = Window.partitionBy("email").orderBy("day")
    window_days = WARNING_WINDOW_DAYS
    frame_bounds = {
        "last": (1 - window_days, 0),
        "prior": (1 - 2 * window_days, -window_days),
    }
    spell_count = col("spells")
    recent_tickets = col("last")
    prior_tickets = col("prior")
    return (
        union_by_name([separations, tickets])
        .groupBy("email", "day", "separation_type")
        .agg(*_sum_columns(["spells", "tickets"]))
        .withColumns(
            {
                name: zeroifnull(
                    F.sum("tickets").over(email_window.rangeBetween(*bounds))
                )
                for name, bounds in frame_bounds.items()
            }
        )
        .where(spell_count > 0)
        .groupBy("separation_type")
        .agg(
            F.sum(spell_count).alias("separations"),
            F.sum(spell_count * recent_tickets).alias("tickets_last_90"),
            F.sum(spell_count * prior_tickets).alias("tickets_prior_90"),
            F.sum(when(recent_tickets > prior_tickets, spell_count).otherwise(0)).alias(
                "separations_with_rise"
            ),
        )
    )


def _get_tickets_near_separations(
    separations: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return `email` and `day` of distinct tickets that may be in a separation's lookback range."""
    day_ranges = separations.groupBy("email").agg(
        (F.min("day") - 2 * WARNING_WINDOW_DAYS).alias("since"),
        F.max("day").alias("until"),
    )
    tickets = cases.select(
        "case_id", "email", unix_date(utc_date("opened_at")).alias("day")
    )
    return (
        lookup_join_by_split(tickets, day_ranges, "email", "inner")
        .where(col("day").between(col("since"), col("until")))
        .select(*tickets.columns)
        .distinct()
        .drop("case_id")
    )


def _forward_fill_months(
    changes: DataFrame, as_of: date, by: Sequence[str] = ()
) -> DataFrame:
    """Add the running `headcount` and forward-fill each row over `each_month` until the next."""
    last_month = month_number(lit(as_of))
    month_window = Window.partitionBy(*by).orderBy("month")
    fill_end = coalesce(lead("month").over(month_window) - 1, last_month)
    return (
        changes.where(col("month") <= last_month)
        .withColumns(
            {"headcount": F.sum("change").over(month_window), "until": fill_end}
        )
        .withColumn("each_month", explode(sequence("month", "until")))
    )


def _count_department_tickets(
    employees: DataFrame, bridge: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return (department, month, tickets), counting a ticket once per employee with its email."""
    employees_per_email = (
        employees.join(bridge, "employee_id")
        .groupBy("email", "department")
        .agg(count("*").alias("holders"))
    )
    monthly_counts = (
        _deduplicate_tickets(cases, "email", _opened_month())
        .groupBy("email", "month")
        .count()
    )
    joined = lookup_join(
        employees_per_email,
        monthly_counts,
        "email",
        "inner",
        spread_by="department",
        keys_like=bridge,
    )
    return joined.select(
        "department", "month", (col("holders") * col("count")).alias("tickets")
    )


def _deduplicate_tickets(cases: DataFrame, *columns: Column | str) -> DataFrame:
    return (
        cases.where(col("opened_at").isNotNull()).select("case_id", *columns).distinct()
    )


def _opened_month() -> Column:
    return month_number(utc_date("opened_at")).alias("month")


def _tickets_per_employee() -> Column:
    return try_divide("tickets", "headcount").alias("tickets_per_employee")


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in columns]
