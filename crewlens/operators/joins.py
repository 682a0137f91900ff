"""Skew-aware lookup joins and hot key detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from crewlens.runtime.sizes import (
    fits_broadcast,
    fits_hash_tables,
    get_shuffle_partitions,
)

# A key is hot if it has roughly 2,000 rows or more and would fill half a partition by itself. The
# sample used to detect hot keys affects only partitioning, never results.
KEY_SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
HOT_KEYS_PER_PARTITION = 2
MIN_SALTS = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: Column | str = "employee_id",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys (including null), to a `lookup_df` with few rows per key.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise, hot keys
    are salted by `spread_by`, and only their lookup rows are replicated. Adaptive query execution
    is not enough, since it cannot split a skewed join whose input is an aggregate. A shuffle hash
    join avoids the sort when the lookup table's partitions fit in memory.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. `keys_like` is an optional DataFrame to
    sample instead of `df`; it should have the same hot keys and be cheaper to scan.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    can_hash_join = fits_hash_tables(lookup_df)
    join_keys = [key]
    # A salt derived from the join key cannot reduce skew, so skip the hot key scan in that case.
    can_salt = isinstance(spread_by, Column) or spread_by != key
    if can_salt and (
        hot_values := hot_keys(df if keys_like is None else keys_like, key)
    ):
        num_salts = max(MIN_SALTS, get_shuffle_partitions(df))
        is_hot = col(key).isNull() | col(key).isin(
            [v for v in hot_values if v is not None]
        )
        row_salt = when(is_hot, pmod(F.hash(spread_by), lit(num_salts))).otherwise(0)
        exploded_salts = explode(
            sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
        )
        df = df.withColumn("_salt", row_salt)
        lookup_df = lookup_df.where(col(key).isNotNull()).withColumn(
            "_salt", exploded_salts
        )
        join_keys.append("_salt")
    return df.join(
        lookup_df.hint("shuffle_hash") if can_hash_join else lookup_df, join_keys, how
    ).drop("_salt")


def lookup_join_by_split(
    source_df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Run `lookup_join` on rows read directly from files, where duplicates may cause hot keys.

    No column distinguishes exact duplicates, so salt by input split, which is stable on task retry.
    """
    return lookup_join(source_df, lookup_df, key, how, spread_by=spark_partition_id())


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of `key` that are frequent enough to cause skew, based on a sample."""
    counts = df.select(key).sample(KEY_SAMPLE_FRACTION, seed=0).rollup(key).count()
    frequent_keys = counts.where(col("count") >= MIN_SAMPLED_ROWS).orderBy(
        desc("count"), key
    )
    # Upper bound on the number of hot keys. The rollup's grand total row sorts before them.
    max_hot_keys = HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df)
    (_, total), *top_counts = frequent_keys.take(max_hot_keys + 1) or [(None, 0)]
    return [value for value, count in top_counts if count * max_hot_keys >= total]


def group_key(name: str) -> Column:
    """Build a null-safe join key from a string column."""
    return coalesce(concat(lit("="), name), lit("")).alias("group_key")
