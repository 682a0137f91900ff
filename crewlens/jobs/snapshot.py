"""Snapshot the source tables as one version so that all downstream jobs read the same rows."""

from pyspark.sql import DataFrame, SparkSession

from crewlens.errors import require
from crewlens.runtime.frames import create_literal_df, count_parquet_rows
from crewlens.schemas import LONG, STRING, build_schema
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import CORE_TABLES, link_unwritten_tables, read_tables

_ROW_COUNTS_SCHEMA = build_schema(table_name=STRING, row_count=LONG)


def load_source_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four source tables as one snapshot and return their validated row counts."""
    row_counts = publish_snapshot(data_dir, OutputFolder(spark, output_dir))
    return create_literal_df(spark, row_counts.items(), _ROW_COUNTS_SCHEMA)


def publish_snapshot(data_dir: str, output: OutputFolder) -> dict[str, int]:
    """Replace the previous snapshot only if every written table's row count matches its source."""
    sources = dict(
        zip(CORE_TABLES, read_tables(output.spark, data_dir, *CORE_TABLES), strict=True)
    )
    with output.publish() as release:
        loaded_counts = count_parquet_rows(output.spark, release.write_all(sources))
        expected_counts = count_parquet_rows(output.spark, sources)
        require(
            loaded_counts == expected_counts,
            f"loaded {loaded_counts} rows instead of {expected_counts}",
        )
        link_unwritten_tables(release, data_dir)
    return loaded_counts
