"""Read source tables from a data directory using their declared schemas.

A data directory stores each table as `<name>.parquet`, either a single file or a directory of files.
The output of a load or merge job is also a valid data directory: tables written or linked by its
latest release resolve to that release, and other tables can be added alongside them as usual.
Files are listed at read time, so everything derived from one DataFrame sees the same snapshot.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from crewlens import schemas
from crewlens.runtime import files
from crewlens.runtime.frames import create_literal_df, union_by_name
from crewlens.sinks.releases import OutputFolder, Release

# The three source systems and their ID crosswalk, in the order the integration step expects.
CORE_TABLES = ("hris", "id_bridge", "ats", "case_log")

# By default, a file stream ignores new files with timestamps over a week older than the newest.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single source table."""
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named source tables, returning them in the order given."""
    locations = get_table_locations(spark, data_dir, names)
    return [
        spark.read.schema(schemas.TABLES[name]).parquet(*locations[name])
        for name in names
    ]


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table, or return an empty DataFrame if it does not exist."""
    if name in find_existing_tables(spark, data_dir):
        return read_table(spark, data_dir, name)
    return create_literal_df(spark, [], schemas.TABLES[name])


def stream_files(
    spark: SparkSession, name: str, locations: Iterable[str], files_per_batch: int
) -> DataFrame:
    """Read a table's locations as a file stream, oldest files first."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    path_parts = (location.rpartition("/") for location in locations)
    return union_by_name(
        reader.parquet(f"{parent}/{{{basename}}}") for parent, _, basename in path_parts
    )


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the existing source tables as temporary views and return their names."""
    table_names = list(find_existing_tables(spark, data_dir))
    for name, df in zip(
        table_names, read_tables(spark, data_dir, *table_names), strict=True
    ):
        df.createOrReplaceTempView(name)
    return table_names


def link_unwritten_tables(release: Release, data_dir: str) -> None:
    """Link the source tables a release has not written, making it a complete data directory."""
    spark = release.folder.spark
    for name, locations in find_existing_tables(spark, data_dir).items():
        if not files.exists(spark, release.location(name)):
            release.link(name, locations)


def find_existing_tables(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Return the locations of the source tables that exist in `data_dir`, keyed by table name."""
    candidates = get_table_locations(spark, data_dir, schemas.TABLES).items()
    return {
        name: locations
        for name, locations in candidates
        if files.exists(spark, locations[0])
    }


def get_table_locations(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, list[str]]:
    """Resolve each table name to its file or directory paths, preferring the latest release."""
    locations = {name: [files.child(data_dir, f"{name}.parquet")] for name in names}
    for release in OutputFolder(spark, data_dir).releases[-1:]:
        release_tables = [
            name for name in locations if files.exists(spark, release.location(name))
        ]
        locations |= {name: release.locations(name) for name in release_tables}
    return locations
