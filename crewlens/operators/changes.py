"""Apply changes to employee records and detect drift between systems."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    struct,
    when,
)

from crewlens.functions.bands import risk_segment
from crewlens.functions.rules import rule_score
from crewlens.operators.latest import get_latest_per_key
from crewlens.runtime.frames import union_by_name
from crewlens.schemas import HRIS, TIMESTAMP, LONG
from crewlens.sources.payloads import PULL_ORDER

# Sort order for an employee's updates; the last one takes precedence.
UPDATE_ORDER = ("changed_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per employee. Each update is a full record, including nulls."""
    return get_latest_per_key(updates.drop("logged_at"), ["employee_id"], UPDATE_ORDER)


def upsert(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Upsert `updates` into `target`, using the target's first column as the key."""
    key = target.columns[0]
    return union_by_name([target.join(updates.select(key), key, "left_anti"), updates])


def to_initial_state(employees: DataFrame) -> DataFrame:
    """Initialize the change-tracking columns that `get_effective_changes` maintains."""
    return employees.withColumns(
        {
            "last_update_id": lit(None).cast(LONG),
            "change_type": lit("untouched"),
            "last_changed_at": lit(None).cast(TIMESTAMP),
        }
    )


def get_effective_changes(current_state: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert: each employee's latest update, unless stale or already applied."""
    stored_versions = current_state.select(
        "employee_id",
        col("change_type").alias("stored_type"),
        struct(
            col("last_changed_at").alias("changed_at"),
            col("last_update_id").alias("update_id"),
        ).alias("stored_order"),
    )
    in_initial_load = col("stored_type").isin("untouched", "updated")
    return (
        get_latest_updates(updates)
        .join(stored_versions, "employee_id", "left")
        .where(
            col("stored_order").isNull() | (struct(*UPDATE_ORDER) > col("stored_order"))
        )
        .select(
            *HRIS.names,
            col("update_id").alias("last_update_id"),
            when(in_initial_load, "updated").otherwise("inserted").alias("change_type"),
            col("changed_at").alias("last_changed_at"),
        )
    )


def detect_drift(pulled: DataFrame, employees: DataFrame) -> DataFrame:
    """Compare each employee's latest pulled record to the loaded one: 'new', 'changed' or 'same'."""
    latest = get_latest_per_key(
        pulled.dropna(subset="employee_id"), ["employee_id"], PULL_ORDER
    )
    value_cols = HRIS.names[1:]
    loaded = employees.select("employee_id", struct(*value_cols).alias("loaded"))
    diff_exprs = (
        expr(f"IF({name} <=> loaded.{name}, NULL, '{name}')") for name in value_cols
    )
    status = (
        when(col("loaded").isNull(), "new")
        .when(col("differing") != "", "changed")
        .otherwise("same")
    )
    return (
        latest.join(loaded, "employee_id", "left")
        .withColumn("differing", concat_ws(",", *diff_exprs))
        .select(
            "employee_id",
            "payload_id",
            status.alias("status"),
            when(status == "changed", col("differing")).alias("changed_columns"),
        )
    )


def count_segment_transitions(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Count updated employees by their rule-based risk segment before and after the update."""
    segment = coalesce(risk_segment(), lit("None"))
    score = rule_score().alias("risk_score")
    before = employees.select("employee_id", score).select(
        "employee_id", segment.alias("before")
    )
    after = get_latest_updates(updates.select("employee_id", *UPDATE_ORDER, score))
    return (
        after.join(before, "employee_id", "left")
        .groupBy(
            coalesce("before", lit("New")).alias("from_segment"),
            segment.alias("to_segment"),
        )
        .agg(count("*").alias("employees"))
    )
