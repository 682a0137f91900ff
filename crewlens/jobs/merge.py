"""Incrementally merge change records into the stored employee table and its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, unix_micros

from crewlens.operators import history
from crewlens.operators.changes import to_initial_state, get_effective_changes
from crewlens.operators.joins import lookup_join
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import materialize_table
from crewlens.sinks.releases import OutputFolder
from crewlens.sinks.upserts import KeyedTable, hash_bucket
from crewlens.sources.tables import read_tables


def merge_hris_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge HRIS updates into the stored employee table without a full reload."""
    employees, updates = read_tables(spark, data_dir, "hris", "hris_updates")
    return merge_updates(employees, updates, OutputFolder(spark, output_dir))


def merge_updates(
    employees: DataFrame, updates: DataFrame, output: OutputFolder
) -> DataFrame:
    """Upsert `updates` and return the full table. `employees` seeds it on the first call.

    Each row stores the effective timestamp of its last change, so updates may be late, duplicated
    or batched arbitrarily. Only changed rows are written.
    """
    table = KeyedTable(output, "employees", "employee_id")
    if not output.releases:
        with output.publish() as release:
            table.upsert(release, to_initial_state(employees))
    with output.publish() as release:
        table.upsert(release, get_effective_changes(table.read(near=updates), updates))
    return table.read().drop("last_changed_at")


def employee_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain every version of each employee record with its validity interval (SCD Type 2)."""
    employees, updates = read_tables(spark, data_dir, "hris", "hris_updates")
    return update_history(employees, updates, OutputFolder(spark, output_dir))


def update_history(
    employees: DataFrame, updates: DataFrame, output: OutputFolder
) -> DataFrame:
    """Apply `updates` and return the full history. `employees` seeds it on the first call.

    Only updated employees are recomputed, using all their stored records, so a late-arriving update
    is inserted in chronological order and the adjacent versions are corrected.
    """
    table = KeyedTable(
        output, "employee_history", "record_id", hash_bucket("employee_id")
    )
    existing_df = employees
    if output.releases:
        updated_ids_df = materialize_table(updates.select("employee_id").distinct())
        stored_df = table.read(near=updated_ids_df)
        existing_df = lookup_join(
            stored_df, updated_ids_df, "employee_id", "left_semi", spread_by="record_id"
        )
        # These records are reused, so materialize them to merge the table's layers only once.
        existing_df = materialize_table(existing_df)
    records_df = union_by_name(
        [existing_df, updates.withColumnRenamed("changed_at", "valid_from")]
    )
    record_id = concat_ws("@", "employee_id", unix_micros("valid_from"))
    with output.publish() as release:
        table.upsert(
            release,
            history.with_versions(records_df).withColumn("record_id", record_id),
        )
    return history.select_versions(table.read())
