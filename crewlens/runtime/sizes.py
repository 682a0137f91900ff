"""Join and partitioning heuristics based on Spark's size estimates."""

from pyspark.sql import DataFrame

# Compressed sizes: the minimum input that justifies a separate task, and a large row group.
MIN_TASK_BYTES = 1 << 20
ROW_GROUP_BYTES = 128 << 20
# Maximum compressed partition size that keeps a task's hash table reasonably small.
MAX_HASH_PARTITION_BYTES = 8 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (total file size for a scan) without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark estimates the table within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def fits_hash_tables(df: DataFrame) -> bool:
    """Return whether each shuffle partition fits in an in-memory hash table, assuming no skew."""
    return estimate_size_bytes(df) <= MAX_HASH_PARTITION_BYTES * get_shuffle_partitions(
        df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition for expensive per-row work if the input may have fewer row groups than cores.

    Each row group is read by one task. Larger inputs already use every core and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    num_tasks = min(cores, size // MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks, key)
        if num_tasks > 1 and size < cores * ROW_GROUP_BYTES
        else df
    )
