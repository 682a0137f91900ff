"""Slowly changing dimension (SCD Type 2) history of employee records.

Records are shuffled once by employee, and a window assigns version numbers. Hot keys (employees
with a large share of all updates) would skew that window, so their records are versioned in hourly
buckets instead. The per-employee window then runs over only one summary row per hour.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    unix_seconds,
    when,
)

from crewlens.operators.joins import hot_keys
from crewlens.operators.latest import get_latest_per_key
from crewlens.runtime.scratch import materialize_table
from crewlens.schemas import HRIS

RECORD_COLUMNS = (*HRIS.names, "update_id", "valid_from")

_SECONDS_PER_HOUR = 3600
_MIN_HOUR_SENTINEL = -(2**63)


def with_versions(records: DataFrame) -> DataFrame:
    """Return one RECORD_COLUMNS row per employee and `valid_from`, with `version` and `valid_to`.

    A null `valid_from` sorts first, and duplicates are resolved by the highest `update_id`. A
    record identical to the previous one starts no new version and has a null `version`. It is
    retained because a late-arriving update that precedes it could turn it into a change.
    """
    records = records.select(*RECORD_COLUMNS).where(col("employee_id").isNotNull())
    hot_ids = hot_keys(records.where(col("valid_from").isNotNull()), "employee_id")
    if not hot_ids:
        return _version_by_employee(records)
    is_hot = col("employee_id").isin(hot_ids)
    return _version_by_employee(records.where(~is_hot)).unionByName(
        _version_by_hour(records.where(is_hot))
    )


def select_versions(history: DataFrame) -> DataFrame:
    """Select the `with_versions` rows that start a version, flagging the latest as `is_current`."""
    is_current = col("valid_to").isNull().alias("is_current")
    return history.dropna(subset="version").select(
        "employee_id", "version", *RECORD_COLUMNS[1:], "valid_to", is_current
    )


def _version_by_employee(records: DataFrame) -> DataFrame:
    """Assign versions using a single shuffle shared by the aggregation and the windows."""
    changes = _with_changes(
        _deduplicate_by_timestamp(records.repartition("employee_id")), []
    )
    return changes.select(
        *RECORD_COLUMNS,
        when(col("differs"), col("place")).cast("int").alias("version"),
        col("next_from").alias("valid_to"),
    )


def _version_by_hour(records: DataFrame) -> DataFrame:
    """Assign versions in hourly buckets for hot keys that would overload a single task."""
    hour = floor(unix_seconds("valid_from") / _SECONDS_PER_HOUR)
    bucketed = _deduplicate_by_timestamp(records).withColumn(
        "hour", coalesce(hour, lit(_MIN_HOUR_SENTINEL))
    )
    changes = materialize_table(_with_changes(bucketed, ["hour"]))
    version_in_hour = col("place") - col("continued")
    version = when(
        col("differs") & (version_in_hour > 0), col("versions_before") + version_in_hour
    )
    return changes.join(_summarize_hours(changes), ["employee_id", "hour"]).select(
        *RECORD_COLUMNS,
        version.cast("int").alias("version"),
        coalesce("next_from", "next_hours_from").alias("valid_to"),
    )


def _deduplicate_by_timestamp(records: DataFrame) -> DataFrame:
    return get_latest_per_key(records, ["employee_id", "valid_from"], ["update_id"])


def _with_changes(records: DataFrame, extra_partition_columns: list[str]) -> DataFrame:
    """Add a change flag (`differs`), its running count (`place`) and the next change time."""
    window = Window.partitionBy("employee_id", *extra_partition_columns).orderBy(
        "valid_from"
    )
    return (
        records.withColumn(
            "differs", ~_record_struct().eqNullSafe(lag(_record_struct()).over(window))
        )
        .withColumn("changed_at", _change_time())
        .withColumn("place", count_if("differs").over(window))
        .withColumn("next_from", _next_non_null("changed_at", window))
        .drop("changed_at")
    )


def _record_struct() -> Column:
    return struct(*HRIS.names)


def _change_time() -> Column:
    return when(col("differs"), col("valid_from"))


def _next_non_null(time_column: str, window: WindowSpec) -> Column:
    # Use lead() instead of min(): Spark recomputes a forward-looking window frame for every row.
    return expr(f"lead({time_column}) IGNORE NULLS").over(window)


def _summarize_hours(changes: DataFrame) -> DataFrame:
    """Return the prior version count and next version start time for each employee and hour.

    `continued` is 1 if the hour's first record is identical to the preceding hour's last record.
    """
    window = Window.partitionBy("employee_id").orderBy("hour")
    is_continuation = col("first").eqNullSafe(lag("last").over(window)).cast("int")
    num_new_versions = col("changes") - col("continued")
    first_version_start = when(col("continued") == 1, col("second_from")).otherwise(
        col("first_from")
    )
    return (
        changes.where("differs")
        .groupBy("employee_id", "hour")
        .agg(
            count("*").alias("changes"),
            min_by(_record_struct(), "place").alias("first"),
            max_by(_record_struct(), "place").alias("last"),
            F.min("valid_from").alias("first_from"),
            F.min("next_from").alias("second_from"),
        )
        .withColumn("continued", is_continuation)
        .withColumn("opens_at", first_version_start)
        .select(
            "employee_id",
            "hour",
            "continued",
            (F.sum(num_new_versions).over(window) - num_new_versions).alias(
                "versions_before"
            ),
            _next_non_null("opens_at", window).alias("next_hours_from"),
        )
    )
