"""Merge API pulls into the source tables and run the integration.

The output folder contains the staged pulls under `pulls`, the merged source tables under `sources`
(usable as the `data_dir` of any other job), and the integration output tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewlens.jobs.integration import publish_integration
from crewlens.jobs.pulls import PULL_DATE, read_staged, stage_pulls
from crewlens.operators.changes import upsert
from crewlens.operators.joins import lookup_join
from crewlens.operators.latest import get_latest_per_key
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import materialize_table
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.payloads import PULL_ORDER
from crewlens.sources.tables import (
    CORE_TABLES,
    link_unwritten_tables,
    read_table,
    read_tables,
)

PULLS = "pulls"
SOURCES = "sources"
ENDPOINTS = {"hris": "employees", "ats": "candidates"}


def integrate_pulled_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest pulled employees and candidates into the sources, then integrate them.

    Returns the analytics-ready rows with lineage columns: the IDs of the payloads, if any, that
    supplied each employee record and hiring record.
    """
    output = OutputFolder(spark, output_dir)
    staging_folder = output.subfolder(PULLS)
    sources_folder = output.subfolder(SOURCES)
    stage_pulls(read_table(spark, data_dir, "api_payloads"), staging_folder)
    latest_pulls = merge_pulls(data_dir, staging_folder, sources_folder)
    analytics_df = result_df = publish_integration(
        *read_tables(spark, sources_folder.root, *CORE_TABLES), output
    )
    for name, entity in (("hris", "employee"), ("ats", "candidate")):
        payload_id = col("payload_id").alias(f"{entity}_payload_id")
        lineage_df = (
            latest_pulls[name]
            .dropna(subset="payload_id")
            .select(f"{entity}_id", payload_id)
        )
        result_df = lookup_join(
            result_df, lineage_df, f"{entity}_id", keys_like=analytics_df
        )
    return result_df.select(
        *analytics_df.columns, "employee_payload_id", "candidate_payload_id"
    )


def merge_pulls(
    data_dir: str, staging_folder: OutputFolder, sources_folder: OutputFolder
) -> dict[str, DataFrame]:
    """Upsert the latest pulled record per ID and publish the merged tables as a data folder.

    Rows retain their pull metadata, so a late-arriving older pull cannot overwrite them. Pulls are
    partial, so all other rows are preserved. Returns the pulled records now in each table.
    """
    latest_pulls, merged_tables = {}, {}
    for name in ENDPOINTS:
        base_df = read_table(sources_folder.spark, data_dir, name)
        primary_key = base_df.columns[0]
        pulled_dfs = [
            read_staged(staging_folder, ENDPOINTS[name])
            .drop(PULL_DATE)
            .dropna(subset=primary_key)
        ]
        if sources_folder.releases:
            pulled_dfs.append(sources_folder.read(name).dropna(subset="payload_id"))
        latest_pulls[name] = materialize_table(
            get_latest_per_key(union_by_name(pulled_dfs), [primary_key], PULL_ORDER)
        )
        merged_tables[name] = upsert(latest_pulls[name], base_df)

    with sources_folder.publish() as release:
        release.write_all(merged_tables)
        link_unwritten_tables(release, data_dir)
    return latest_pulls
