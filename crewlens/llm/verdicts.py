"""Match verdicts back to their source rows by fingerprint, even when IDs are duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from crewlens.runtime.scratch import materialize_table


def fingerprint(*input_cols: str) -> Column:
    """Hash a row's `doc_id` and the columns that its verdict depends on."""
    return xxhash64("doc_id", *input_cols).alias("fingerprint")


def drop_rejected(
    docs_df: DataFrame, rejected_df: DataFrame, *input_cols: str
) -> DataFrame:
    """Anti-join `docs_df` against `rejected_df` on `doc_id` and `fingerprint`."""
    rejected_df = materialize_table(
        rejected_df.select("doc_id", "fingerprint").distinct()
    )
    doc_fingerprint = xxhash64(*(docs_df[name] for name in ("doc_id", *input_cols)))
    join_condition = docs_df["doc_id"].eqNullSafe(rejected_df["doc_id"]) & (
        doc_fingerprint == rejected_df["fingerprint"]
    )
    return docs_df.join(rejected_df, join_condition, "left_anti")
