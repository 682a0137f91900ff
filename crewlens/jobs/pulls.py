"""Stage raw API responses as typed snapshots partitioned by pull date.

A run publishes only the dates in its input. Readers use the latest release covering each date,
so reprocessing a date replaces only that partition.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
)

from crewlens.errors import require
from crewlens.functions.dates import utc_date
from crewlens.operators.latest import get_latest_per_key
from crewlens.operators.tickets import summarize_requesters
from crewlens.runtime.frames import union_by_name
from crewlens.schemas import ENDPOINT_RECORDS
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.payloads import (
    PULL_ORDER,
    validate_and_materialize,
    parse_endpoint_records,
    is_rejected,
    get_rejected_payloads,
)
from crewlens.sources.tables import read_table

PULL_DATE = "pull_date"

_PULL_COUNTS_TABLE = "pull_counts"


def ingest_api_pulls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pull_date: date | None = None,
) -> DataFrame:
    """Stage the API responses for one UTC date or all dates, and reconcile their record counts."""
    payloads = read_table(spark, data_dir, "api_payloads")
    if pull_date:
        day_start = datetime.combine(pull_date, time(), UTC)
        pulled_at = col("pulled_at")
        payloads = payloads.where(
            (pulled_at >= day_start) & (pulled_at < day_start + timedelta(days=1))
        )
    return stage_pulls(payloads, OutputFolder(spark, output_dir))


def stage_pulls(payloads: DataFrame, output: OutputFolder) -> DataFrame:
    """Publish staging tables partitioned by pull date, and return counts per endpoint and date.

    Writes all accepted records to `employees`, `candidates` and `cases`, case aggregates per email
    and date to `ticket_summary`, rejected payloads to `quarantine`, and payloads with an incorrect
    declared total to `miscounted_payloads`.
    """
    validated_df = validate_and_materialize(
        payloads.where(col("endpoint").isin(*ENDPOINT_RECORDS))
    )
    payload_status_df = validated_df.drop("records")
    tables = {
        **{
            endpoint: parse_endpoint_records(validated_df, endpoint)
            for endpoint in ENDPOINT_RECORDS
        },
        "quarantine": get_rejected_payloads(payload_status_df),
        "miscounted_payloads": payload_status_df.where(
            col("status") == "mismatch"
        ).drop("body"),
    }
    with output.publish() as release:
        # Rebalance by date to avoid small files; otherwise every task writes one file per date.
        rebalanced_tables = {
            name: _with_pull_date(df).hint("rebalance", PULL_DATE)
            for name, df in tables.items()
        }
        staged_tables = release.write_all(rebalanced_tables, PULL_DATE)
        release.write(
            "ticket_summary", _summarize_tickets(staged_tables["cases"]), PULL_DATE
        )
        release_counts_df = _compute_pull_counts(
            payload_status_df, staged_tables
        ).withColumn("release", lit(release.number))
        counts_df = release.append(_PULL_COUNTS_TABLE, release_counts_df)
        mismatch = counts_df.where(
            col("received_records") != col("staged_records")
        ).first()
        require(
            mismatch is None,
            f"a snapshot does not hold the records received: {mismatch}",
        )
    return counts_df.drop("received_records", "release")


def read_staged(output: OutputFolder, name: str) -> DataFrame:
    """Read a staged table across all pull dates, using the latest release for each date."""
    latest_releases_df = (
        output.read_all(_PULL_COUNTS_TABLE)
        .groupBy(PULL_DATE)
        .agg(F.max("release").alias("release"))
    )
    dates_by_release = dict(
        latest_releases_df.groupBy("release").agg(collect_list(PULL_DATE)).collect()
    )
    return union_by_name(
        release.read(name).where(
            col(PULL_DATE).isin(dates_by_release.get(release.number, []))
        )
        for release in output.releases
        if release.number in dates_by_release or release is output.latest()
    )


def _with_pull_date(df: DataFrame) -> DataFrame:
    return df.withColumn(PULL_DATE, utc_date("pulled_at"))


def _summarize_tickets(cases: DataFrame) -> DataFrame:
    """Deduplicate retries to the latest record per case and date, then summarize by requester."""
    latest_cases_df = get_latest_per_key(
        cases.dropna(subset="case_id"), [PULL_DATE, "case_id"], PULL_ORDER
    )
    return summarize_requesters(latest_cases_df, by=[PULL_DATE])


def _compute_pull_counts(
    payload_status_df: DataFrame, staged_tables: dict[str, DataFrame]
) -> DataFrame:
    received_counts_df = (
        _with_pull_date(payload_status_df)
        .groupBy("endpoint", PULL_DATE)
        .agg(
            count("*").alias("payloads"),
            count_if(is_rejected()).alias("rejected_payloads"),
            count_if(col("status") == "mismatch").alias("mismatched_payloads"),
            F.sum("received_records").alias("received_records"),
        )
    )
    staged_counts_df = union_by_name(
        staged_tables[endpoint]
        .groupBy(lit(endpoint).alias("endpoint"), PULL_DATE)
        .agg(
            count("*").alias("staged_records"),
            count_distinct(schema.names[0]).alias("distinct_ids"),
        )
        for endpoint, schema in ENDPOINT_RECORDS.items()
    )
    return received_counts_df.join(
        staged_counts_df, ["endpoint", PULL_DATE], "left"
    ).fillna(0)
