"""Incrementally update risk scores from the HRIS change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from crewlens.functions.bands import risk_segment
from crewlens.functions.rules import rule_score
from crewlens.operators.changes import UPDATE_ORDER
from crewlens.sinks.releases import OutputFolder
from crewlens.sinks.upserts import KeyedTable
from crewlens.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_source_stream,
)


def stream_risk_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest and peak rule-based risk scores for each updated employee.

    Both are stateful max aggregations, so late or duplicate updates cannot overwrite newer ones.
    Each batch upserts only the employees that appear in it.
    """
    output = OutputFolder(spark, output_dir)
    record = struct(*UPDATE_ORDER, "department", "risk_score")
    current_risk = (
        read_source_stream(data_dir, "hris_updates", output, files_per_batch)
        .withColumn("risk_score", rule_score())
        .groupBy("employee_id")
        .agg(
            F.max(record).alias("latest"), F.max("risk_score").alias("peak_risk_score")
        )
        .select(
            "employee_id",
            "latest.update_id",
            "latest.department",
            "latest.risk_score",
            risk_segment("latest.risk_score").alias("risk_segment"),
            "peak_risk_score",
        )
    )
    table = KeyedTable(output, "employee_risk", "employee_id")
    process_available_batches(
        current_risk, output, lambda batch, release: table.upsert(release, batch)
    )
    return table.read()
