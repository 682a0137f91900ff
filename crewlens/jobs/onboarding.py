"""Ingest CSV exports into source tables that all other jobs can read.

Downstream jobs require one record per ID, which exports do not guarantee, so duplicate and
conflicting IDs are quarantined along with malformed lines. The output can be used as a `data_dir`.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewlens.errors import require
from crewlens.operators.admission import with_rejection_reason
from crewlens.runtime.frames import create_literal_df, count_rows, union_by_name
from crewlens.runtime.scratch import materialize_table
from crewlens.runtime.session import run_concurrently
from crewlens.schemas import (
    EXPORT_LINES,
    EXPORT_RECORDS,
    LONG,
    TABLES,
    STRING,
    build_schema,
)
from crewlens.sinks.releases import OutputFolder, Release
from crewlens.sources.csv_files import read_csv_lines
from crewlens.sources.exports import bad_lines, is_data_line, parse_export_rows
from crewlens.sources.tables import CORE_TABLES, find_existing_tables, read_tables

QUARANTINE = "quarantine"

_OUTCOMES_SCHEMA = build_schema(export_name=STRING, outcome=STRING, lines=LONG)


def onboard_business_unit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a new business unit's exports to the source tables and return line counts by outcome.

    Only the unit's rows are written. The output links to `data_dir` for all existing rows.
    """
    lines, *tables = read_tables(spark, data_dir, "export_lines", *CORE_TABLES)
    with OutputFolder(spark, output_dir).publish() as release:
        outcomes_df = ingest_export_lines(
            lines, dict(zip(CORE_TABLES, tables, strict=True)), release
        )
        for name, locations in find_existing_tables(spark, data_dir).items():
            release.link(name, locations)
    return outcomes_df


def load_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the source tables from a folder of CSV files named `<table>*.csv`."""
    lines = read_csv_lines(spark, data_dir)
    require(not lines.isEmpty(), f"there are no CSV exports in {data_dir}")
    empty_tables = {
        name: create_literal_df(spark, [], TABLES[name]) for name in EXPORT_RECORDS
    }
    with OutputFolder(spark, output_dir).publish() as release:
        return ingest_export_lines(lines, empty_tables, release)


def ingest_export_lines(
    lines: DataFrame, existing_tables: Mapping[str, DataFrame], release: Release
) -> DataFrame:
    """Validate lines against `existing_tables`, write the valid ones and quarantine the rest.

    Returns line counts per export and `outcome`, which is 'added' or the rejection reason.
    Raises if the counts do not reconcile with the number of data lines read.
    """
    spark = release.folder.spark
    classified_dfs = run_concurrently(
        spark,
        [partial(_classify_lines, lines, *item) for item in existing_tables.items()],
    )
    is_valid = col("reason").isNull()
    valid_tables = {}
    rejected_dfs = [bad_lines(lines)]
    for (name, table), classified_df in zip(
        existing_tables.items(), classified_dfs, strict=True
    ):
        valid_tables[name] = classified_df.where(is_valid).to(table.schema)
        rejected_dfs.append(
            classified_df.where(~is_valid).select(*EXPORT_LINES.names, "reason")
        )

    written_tables = release.write_all(
        {**valid_tables, QUARANTINE: union_by_name(rejected_dfs)}
    )
    outcome_counts = (
        written_tables.pop(QUARANTINE)
        .groupBy("export_name", "reason")
        .count()
        .collect()
    )
    outcome_counts += [
        (name, "added", count)
        for name, count in count_rows(written_tables).items()
        if count
    ]
    input_count = lines.where(
        col("export_name").isin(*existing_tables) & is_data_line()
    ).count()
    require(
        sum(count for *_, count in outcome_counts) == input_count,
        "export lines are unaccounted for",
    )
    return create_literal_df(spark, sorted(outcome_counts), _OUTCOMES_SCHEMA)


def _classify_lines(lines: DataFrame, export: str, table: DataFrame) -> DataFrame:
    parsed_df = materialize_table(
        parse_export_rows(lines, export, kept=EXPORT_LINES.names)
    )
    return materialize_table(
        with_rejection_reason(parsed_df, table.select(*EXPORT_RECORDS[export].names))
    )
