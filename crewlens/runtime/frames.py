"""Helpers for creating, unioning and counting DataFrames."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each named table in a single query."""
    counts = (
        df.select(lit(name).alias("name"), F.count("*")) for name, df in tables.items()
    )
    return dict(union_by_name(counts).collect())


def count_parquet_rows(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Count the rows of unfiltered Parquet tables by reading file footers on the executors."""
    # Only the V2 reader supports count pushdown. Clone the session to preserve the caller's config.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")

    def read_with_pushdown(df: DataFrame) -> DataFrame:
        # inputFiles() returns URIs, but the reader expects glob patterns, so decode and escape.
        paths = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
        )
        return session.read.schema(df.schema).parquet(*paths)

    counts = count_rows({name: read_with_pushdown(df) for name, df in tables.items()})
    # A pushed-down count sums over row groups, so it is null when there are none.
    return {name: count or 0 for name, count in counts.items()}
