"""Stable catalog views over published tables, so SQL and BI tools need not read commit markers."""

from collections.abc import Iterable

from crewlens.runtime import files
from crewlens.sinks.releases import Release


def create_or_replace_views(
    release: Release, table_names: Iterable[str], database: str
) -> None:
    """Create or replace one view per table in `database`, pointing at the given release."""
    spark = release.folder.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name in table_names:
        source = _quote_identifier(files.to_absolute_uri(spark, release.location(name)))
        view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{source}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
