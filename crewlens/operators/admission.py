"""Validate exported records before loading so that each id in a source table maps to one record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from crewlens.operators.joins import lookup_join


def with_rejection_reason(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Add a rejection `reason`, which is null for rows that can be inserted into `target`.

    The first column of `target` is its key. `incoming` has the target's columns plus export line
    metadata. The first line for a new key is accepted. Later lines are marked 'repeated_line' if
    their values match it and 'conflicting_id' otherwise. Keys already in `target` are marked
    'known_id'.
    """
    key = target.columns[0]
    record = struct(*target.columns)
    line = struct("file_name", "line_no", "line_id", record.alias("record"))
    known_keys = target.select(key).distinct().withColumn("is_known", lit(True))
    first_seen = (
        incoming.groupBy(key)
        .agg(F.min(line).alias("first"))
        .join(known_keys, key, "left")
    )
    reason = (
        when(col("is_known"), "known_id")
        .when(record != col("first.record"), "conflicting_id")
        .when(col("line_id") != col("first.line_id"), "repeated_line")
    )
    joined = lookup_join(incoming, first_seen, key, "inner", spread_by="line_id")
    return joined.select(*incoming.columns, reason.alias("reason"))
