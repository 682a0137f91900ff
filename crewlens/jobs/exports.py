"""Load CSV exports into typed source tables, and export tickets to downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    size,
    zeroifnull,
)

from crewlens.errors import require
from crewlens.runtime.frames import union_by_name
from crewlens.schemas import CASE_RECORD, EXPORT_RECORDS
from crewlens.sinks.envelopes import write_envelopes
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.exports import bad_lines, is_data_line, parse_export_rows
from crewlens.sources.tables import read_table


def load_source_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four CSV exports as typed tables, quarantine malformed lines and return the counts.

    The tables mirror the exports, including duplicate IDs. To report on the data, use the jobs in
    `onboarding` instead.
    """
    lines = read_table(spark, data_dir, "export_lines")
    return load_exports(lines, OutputFolder(spark, output_dir))


def load_exports(lines: DataFrame, output: OutputFolder) -> DataFrame:
    """Publish one table per export, `quarantine` and `load_counts`, replacing the previous load.

    Nothing is published unless each export's loaded and quarantined counts sum to its data lines.
    """
    tables = {
        name: parse_export_rows(lines, name).drop("line_id") for name in EXPORT_RECORDS
    }
    with output.publish() as release:
        written_tables = release.write_all({**tables, "quarantine": bad_lines(lines)})
        counts = release.write(
            "load_counts", _compute_load_counts(lines, written_tables)
        )
        for row in counts.collect():
            require(
                row.data_lines == row.loaded_rows + row.bad_lines,
                f"lines of an export are unaccounted for: {row}",
            )
    return counts


def export_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every malformed export line unmodified, with its rejection reason."""
    lines = read_table(spark, data_dir, "export_lines")
    return OutputFolder(spark, output_dir).replace("quarantine", bad_lines(lines))


def case_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ticket log as JSON envelopes with record counts, and return the records."""
    cases = read_table(spark, data_dir, "case_log").select(*CASE_RECORD.names)
    with OutputFolder(spark, output_dir).publish() as release:
        envelopes = write_envelopes(cases, "case_log", release.location("case_listing"))
        declared_total, mismatches = envelopes.agg(
            zeroifnull(F.sum("total_records")),
            count_if(~col("total_records").eqNullSafe(size("data"))),
        ).first()
        require(
            mismatches == 0, f"{mismatches} envelopes declare a wrong number of records"
        )
        require(
            declared_total == cases.count(),
            "the envelopes do not add up to the ticket log",
        )
    return envelopes.select(inline("data"))


def _compute_load_counts(
    lines: DataFrame, written_tables: dict[str, DataFrame]
) -> DataFrame:
    input_counts = (
        lines.where(col("export_name").isin(*EXPORT_RECORDS))
        .groupBy("export_name")
        .agg(
            count_distinct("file_name").alias("files"),
            count_if(is_data_line()).alias("data_lines"),
        )
    )
    profiles = union_by_name(
        _profile_export(name, written_tables[name]) for name in EXPORT_RECORDS
    )
    quarantine_counts = written_tables["quarantine"].groupBy("export_name").count()
    return (
        input_counts.join(profiles, "export_name")
        .join(quarantine_counts, "export_name", "left")
        .select(
            *input_counts.columns,
            "loaded_rows",
            zeroifnull("count").alias("bad_lines"),
            "distinct_ids",
            "null_fields",
        )
    )


def _profile_export(export_name: str, df: DataFrame) -> DataFrame:
    nulls_per_row = expr(" + ".join(f"int({column} IS NULL)" for column in df.columns))
    return df.agg(
        lit(export_name).alias("export_name"),
        count("*").alias("loaded_rows"),
        count_distinct(df.columns[0]).alias("distinct_ids"),
        zeroifnull(F.sum(nulls_per_row)).alias("null_fields"),
    )
