"""Incrementally update the per-requester ticket summary from incoming API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from crewlens.operators.latest import get_latest_per_key
from crewlens.operators.tickets import aggregate_tickets
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import materialize_table
from crewlens.sinks.releases import OutputFolder, Release
from crewlens.sinks.upserts import KeyedTable
from crewlens.sources.payloads import (
    PULL_ORDER,
    validate_and_materialize,
    parse_endpoint_records,
    get_rejected_payloads,
)
from crewlens.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_source_stream,
)

QUARANTINE = "quarantine"


def stream_payload_ticket_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert tickets from incoming API responses and update the per-requester summary.

    A newer version of a case retracts the previous version's contribution to the summary, even if
    its email changed, so each batch rewrites only the affected requesters.
    """
    output = OutputFolder(spark, output_dir)
    payloads = read_source_stream(data_dir, "api_payloads", output, files_per_batch)
    process_available_batches(
        payloads.where(col("endpoint") == "cases"), output, _apply_payloads
    )
    avg_resolve_days = try_divide("resolve_days", "resolved_tickets").alias(
        "avg_resolve_days"
    )
    totals = get_totals_table(output).read().where(col("ticket_rows") > 0)
    return totals.select("email", "ticket_count", "escalated_count", avg_resolve_days)


def get_cases_table(output: OutputFolder) -> KeyedTable:
    """Return the table that stores the latest accepted record for each case."""
    return KeyedTable(output, "cases", "case_id")


def get_totals_table(output: OutputFolder) -> KeyedTable:
    """Return the table of `aggregate_tickets` totals for the stored cases, keyed by email."""
    return KeyedTable(output, "ticket_totals", "email")


def _apply_payloads(batch: DataFrame, release: Release) -> None:
    cases = get_cases_table(release.folder)
    totals = get_totals_table(release.folder)
    validated = validate_and_materialize(batch)
    release.append(QUARANTINE, get_rejected_payloads(validated))
    records = parse_endpoint_records(validated, "cases").dropna(subset="case_id")
    latest = materialize_table(get_latest_per_key(records, ["case_id"], PULL_ORDER))
    if release.folder.releases:
        existing = materialize_table(cases.rows_for(latest))
        latest = materialize_table(
            get_latest_per_key(
                union_by_name([latest, existing]), ["case_id"], PULL_ORDER
            )
        )
        totals.upsert(release, _adjust_totals(totals, added=latest, removed=existing))
    else:
        totals.upsert(release, aggregate_tickets(latest))
    cases.upsert(release, latest)


def _adjust_totals(
    totals: KeyedTable, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Return updated totals for each email with added or removed cases."""
    additions = aggregate_tickets(added)
    measures = additions.drop("email").columns
    retractions = aggregate_tickets(removed).withColumns(
        {name: -col(name) for name in measures}
    )
    deltas = materialize_table(union_by_name([additions, retractions]))
    sums = (F.sum(name).alias(name) for name in measures)
    return union_by_name([totals.rows_for(deltas), deltas]).groupBy("email").agg(*sums)
