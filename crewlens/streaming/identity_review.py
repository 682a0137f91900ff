"""Validate incoming hiring records against the ID crosswalk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crewlens.functions.names import is_match
from crewlens.operators.identity import link_candidates, with_name_score
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import materialize_table
from crewlens.sinks.releases import OutputFolder, Release
from crewlens.sources.tables import read_table
from crewlens.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_source_stream,
)

REVIEW_QUEUE = "review_queue"


def stream_identity_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Queue incoming candidates for review if they have no crosswalk row or a mismatched name."""
    output = OutputFolder(spark, output_dir)
    enqueue = partial(_enqueue_for_review, read_table(spark, data_dir, "id_bridge"))
    process_available_batches(
        read_source_stream(data_dir, "ats", output, files_per_batch), output, enqueue
    )
    return output.read_all(REVIEW_QUEUE)


def _enqueue_for_review(
    bridge: DataFrame, candidates: DataFrame, release: Release
) -> None:
    # Use two joins: a single outer join could not split a skewed candidate ID with many bridge rows.
    linked = with_name_score(link_candidates(bridge, candidates, "inner"))
    linked = materialize_table(
        linked.select("candidate_id", "employee_id", "name_match_score")
    )
    name_mismatches = linked.where(~is_match()).withColumn(
        "reason", lit("name_mismatch")
    )
    unmatched = (
        candidates.select("candidate_id")
        .join(linked.select("candidate_id").distinct(), "candidate_id", "left_anti")
        .withColumns({"name_match_score": lit(0.0), "reason": lit("no_bridge_row")})
    )
    release.append(REVIEW_QUEUE, union_by_name([name_mismatches, unmatched]))
