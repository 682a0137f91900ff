"""Daily ticket counts from a stream with late and duplicate rows.

Duplicates can arrive at any time, so every counted case must be tracked indefinitely. Cases are
stored in a Parquet table rather than the state store: `dropDuplicates` would shuffle all duplicates
of a case to one task and require unbounded state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from crewlens.functions.dates import month_number, utc_date
from crewlens.runtime.scratch import materialize_table
from crewlens.sinks.releases import OutputFolder, Release
from crewlens.sinks.upserts import KeyedTable
from crewlens.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_source_stream,
)

LATE_AFTER_HOURS = 48
DAILY_COUNTS = "daily_case_volume"
COUNTED_CASES = "counted_cases"

_MICROS_PER_HOUR = 3_600_000_000
_GROUP_COLUMNS = ("opened_date", "ticket_category")
_COUNT_COLUMNS = ("tickets", "escalated_tickets", "late_tickets")


def stream_daily_case_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ticket counts per UTC day and category, counting each case exactly once."""
    output = OutputFolder(spark, output_dir)
    delay_micros = unix_micros("logged_at") - unix_micros("opened_at")
    cases = read_source_stream(data_dir, "case_log", output, files_per_batch).select(
        "case_id",
        month_number(utc_date("logged_at")).alias("logged_month"),
        utc_date("opened_at").alias("opened_date"),
        "ticket_category",
        (col("escalated") == 1).alias("is_escalated"),
        (delay_micros > LATE_AFTER_HOURS * _MICROS_PER_HOUR).alias("is_late"),
    )
    process_available_batches(cases, output, _add_to_daily_counts)
    return output.read(DAILY_COUNTS)


def _add_to_daily_counts(batch: DataFrame, release: Release) -> None:
    counted_cases = _get_counted_cases_table(release.folder)
    new_cases = materialize_table(batch.distinct())
    if release.folder.releases:
        new_cases = materialize_table(
            new_cases.join(counted_cases.rows_for(new_cases), "case_id", "left_anti")
        )
    counted_cases.upsert(release, new_cases)
    counts = new_cases.groupBy(*_GROUP_COLUMNS).agg(
        count("*").alias("tickets"),
        count_if("is_escalated").alias("escalated_tickets"),
        count_if("is_late").alias("late_tickets"),
    )
    if release.folder.releases:
        combined = counts.unionByName(release.folder.read(DAILY_COUNTS))
        counts = combined.groupBy(*_GROUP_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
    release.write(DAILY_COUNTS, counts)


def _get_counted_cases_table(output: OutputFolder) -> KeyedTable:
    """Return the counted cases table, partitioned by log month since duplicates share a log date."""
    return KeyedTable(output, COUNTED_CASES, "case_id", col("logged_month"))
