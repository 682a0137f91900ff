"""Data quality checks for referential integrity and invalid values. Issues are only reported."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    some,
    when,
)

from crewlens.functions.bands import has_left
from crewlens.operators.identity import link_candidates
from crewlens.operators.joins import lookup_join_by_split
from crewlens.runtime.frames import union_by_name

# SQL predicates that define the valid values, by source table and column.
ALLOWED_VALUES = {
    "hris": {
        "age": "BETWEEN 21 AND 64",
        "tenure_years": ">= 0.1D",
        "annual_salary": "BETWEEN 34000 AND 220000",
        "job_satisfaction": "BETWEEN 1 AND 4",
        "engagement_score": "BETWEEN 1 AND 4",
        "work_life_balance": "BETWEEN 1 AND 4",
        "over_time": "IN ('Yes', 'No')",
        "years_since_last_promotion": "BETWEEN 0 AND coalesce(tenure_years, double('infinity'))",
        "performance_rating": "BETWEEN 2 AND 4",
        "attrition": "IN ('Yes', 'No')",
    },
    "ats": {"time_to_hire_days": "BETWEEN 7 AND 95"},
    "case_log": {"days_to_resolve": "BETWEEN 0 AND 30", "escalated": "IN (0, 1)"},
}


def audit_keys(
    employees: DataFrame, bridge: DataFrame, ats: DataFrame, cases: DataFrame
) -> DataFrame:
    """Check referential integrity across the three systems; one row per `issue` and `record_id`."""
    return (
        _find_employee_issues(employees, bridge, ats)
        .union(_find_candidate_issues(bridge, ats))
        .union(_find_ticket_issues(bridge, cases))
    )


def audit_values(employees: DataFrame, ats: DataFrame, cases: DataFrame) -> DataFrame:
    """Return one row per record and column that is 'missing' or 'invalid' per `ALLOWED_VALUES`."""
    violations = [
        validate_columns(employees, "hris", ALLOWED_VALUES["hris"]),
        validate_columns(ats, "ats", ALLOWED_VALUES["ats"]),
        validate_columns(cases, "case_log", ALLOWED_VALUES["case_log"]).distinct(),
    ]
    return union_by_name(violations)


def audit_spells(spells: DataFrame, employees: DataFrame) -> DataFrame:
    """Check employment spells, returning one row per `issue` and `record_id`.

    The issue's prefix indicates whether `record_id` is a spell_id or an employee_id.
    """
    start = col("start_date")
    end = col("end_date")
    separation_type = col("separation_type")
    spell_checks = {
        "spell_without_start": start.isNull(),
        "spell_ends_before_start": end < start,
        "spell_without_worker_type": col("worker_type").isNull(),
        "spell_without_separation_type": end.isNotNull() & separation_type.isNull(),
        "spell_with_regretted_dismissal": (separation_type == "Involuntary")
        & (col("regretted") == 1),
    }
    is_leaver = col("has_left")
    is_employed = col("is_employed")
    employee_checks = {
        "employee_without_spell": is_employed.isNull(),
        "employee_not_in_hris": is_leaver.isNull(),
        "employee_with_overlapping_spells": col("overlaps"),
        "employee_status_contradicts_spells": is_leaver == is_employed,
    }
    statuses = employees.select("employee_id", has_left().alias("has_left"))
    employee_summary = statuses.join(_summarize_spells(spells), "employee_id", "full")
    return _explode_issues(spells, spell_checks, "spell_id").union(
        _explode_issues(employee_summary, employee_checks, "employee_id")
    )


def validate_columns(df: DataFrame, source: str, rules: Mapping[str, str]) -> DataFrame:
    """Check columns against SQL predicates in one scan. The first column is the record id."""
    checks = {
        column: expr(
            f"CASE WHEN {column} IS NULL THEN 'missing' "
            f"WHEN NOT ({column} {rule}) THEN 'invalid' END"
        )
        for column, rule in rules.items()
    }
    return (
        df.where(coalesce(*checks.values()).isNotNull())
        .select(
            lit(source).alias("source"),
            col(df.columns[0]).alias("record_id"),
            *(check.alias(column) for column, check in checks.items()),
        )
        .unpivot(["source", "record_id"], list(checks), "column_name", "problem")
        .where(col("problem").isNotNull())
    )


def _find_employee_issues(
    employees: DataFrame, bridge: DataFrame, ats: DataFrame
) -> DataFrame:
    hris_ids = employees.select("employee_id", lit(True).alias("in_hris"))
    links = link_candidates(bridge, ats.select("candidate_id")).withColumn(
        "in_bridge", lit(True)
    )
    in_hris = col("in_hris")
    in_bridge = col("in_bridge")
    checks = {
        "employee_not_in_bridge": in_bridge.isNull(),
        "bridge_unknown_employee": in_hris.isNull(),
        "employee_without_candidate": in_hris
        & in_bridge
        & col("has_candidate").isNull(),
    }
    return _explode_issues(
        hris_ids.join(links, "employee_id", "full"), checks, "employee_id"
    )


def _find_candidate_issues(bridge: DataFrame, ats: DataFrame) -> DataFrame:
    link_counts = (
        bridge.where(col("candidate_id").isNotNull()).groupBy("candidate_id").count()
    )
    num_links = col("count")
    checks = {
        "candidate_not_in_bridge": num_links.isNull(),
        "candidate_shared": num_links > 1,
    }
    return _explode_issues(
        ats.join(link_counts, "candidate_id", "full"), checks, "candidate_id"
    )


def _find_ticket_issues(bridge: DataFrame, cases: DataFrame) -> DataFrame:
    emails = bridge.select("email").distinct()
    unmatched = lookup_join_by_split(
        cases.select("case_id", "email"), emails, "email", "left_anti"
    )
    tickets = unmatched.select("case_id").distinct()
    return _explode_issues(tickets, {"case_unknown_email": lit(True)}, "case_id")


def _summarize_spells(spells: DataFrame) -> DataFrame:
    """Flag whether each employee has an open spell and whether any of their spells overlap.

    Spells are pre-aggregated by start date, so each window partition has at most one row per day.
    """
    start = col("start_date")
    end = coalesce("end_date", lit(date.max))
    nonempty_end = when(end > start, end)
    window = Window.partitionBy("employee_id").orderBy(start)
    max_prior_end = F.max("until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    active_count = col("starts") + when(max_prior_end > start, 1).otherwise(0)
    return (
        spells.groupBy("employee_id", start)
        .agg(
            count(nonempty_end).alias("starts"),
            F.max(nonempty_end).alias("until"),
            some(col("end_date").isNull()).alias("is_open"),
        )
        .withColumn("overlaps", active_count > 1)
        .groupBy("employee_id")
        .agg(some("is_open").alias("is_employed"), some("overlaps").alias("overlaps"))
    )


def _explode_issues(
    df: DataFrame, checks: Mapping[str, Column], id_col: str
) -> DataFrame:
    """Return one row per record and named issue whose condition is true."""
    issue_exprs = [when(condition, name) for name, condition in checks.items()]
    return (
        df.where(coalesce(*issue_exprs).isNotNull())
        .select(
            explode(array(*issue_exprs)).alias("issue"), col(id_col).alias("record_id")
        )
        .where(col("issue").isNotNull())
    )
