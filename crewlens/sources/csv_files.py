"""Read a directory of CSV exports as numbered lines with the `export_lines` schema."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_substr,
)

from crewlens.runtime.scratch import materialize_table
from crewlens.schemas import EXPORT_LINES, EXPORT_RECORDS


def read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw lines from files matching `<export>*.csv`, such as `hris.csv` or `case_log_07.csv`.

    Large files are read in splits. Line numbers are derived from the line counts of preceding
    splits, so no single task has to process an entire file.
    """
    pattern = "{" + ",".join(EXPORT_RECORDS) + "}*.csv"
    lines = materialize_table(
        spark.read.text(input_dir, pathGlobFilter=pattern).select(
            monotonically_increasing_id().alias("line_id"),
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            col("value").alias("line"),
        )
    )
    last_line_no = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = lines.groupBy("file_name", "split").agg(
        (last_line_no - F.max("line_id")).alias("offset")
    )
    return (
        lines.join(split_offsets, ["file_name", "split"])
        .withColumn(
            "export_name", regexp_substr("file_name", lit("|".join(EXPORT_RECORDS)))
        )
        .withColumn("line_no", (col("line_id") + col("offset")).cast("int"))
        .select(*EXPORT_LINES.names)
    )
