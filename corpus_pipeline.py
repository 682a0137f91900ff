"""Filter, deduplicate, decontaminate, redact and tokenize raw documents for training.

Each stage takes a SparkSession, the previous stage's output and the data directory.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from crewlens.llm import bpe, decontamination, jaccard_join, pii, quality
from crewlens.llm.queries import read_corpus_table
from crewlens.runtime.frames import create_literal_df
from crewlens.runtime.scratch import materialize_table, tracked_scratch
from crewlens.runtime.session import build_session
from crewlens.schemas import LONG, STRING, build_schema
from crewlens.sinks.releases import OutputFolder

_REPORT_SCHEMA = build_schema(
    stage=STRING, rows_in=LONG, rows_out=LONG, location=STRING
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or fall outside their language's perplexity range."""
    return quality.without_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_join.keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `data_dir`."""
    return decontamination.remove_contaminated_docs(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`."""
    redacted = pii.redact(docs, pii.default_span_model(spark))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`; `round_trips` flags lossless decoding."""
    tokens = bpe.encode(docs, bpe.load_vocabulary(spark), verify=True)
    return tokens.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    The first stage drops null and empty texts, and the second drops duplicate rows. Other nulls and
    extra columns pass through, unless a stage documents that it sets a column of that name. Empty
    input produces empty output.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    with tracked_scratch(spark) as free_scratch:
        for _, stage in STAGES:
            docs = materialize_table(stage(spark, docs, data_dir))
            free_scratch(keep=1)
    return docs


def publish(
    spark: SparkSession, data_dir: str, output_dir: str, run_id: str
) -> DataFrame:
    """Like `run`, but publish each stage's output so an interrupted run can resume by `run_id`.

    Returns one row per stage with its input and output row counts and its Parquet `location`.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    report = []
    rows_in = docs.count()
    for name, stage in STAGES:
        folder = OutputFolder(spark, output_dir).subfolder(name)
        if not (release := folder.find(run_id)):
            with tracked_scratch(spark) as free_scratch, folder.publish(
                run_id
            ) as release:
                release.write("documents", stage(spark, docs, data_dir))
                free_scratch()
        docs = release.read("documents")
        rows_out = docs.count()
        report.append((name, rows_in, rows_out, release.location("documents")))
        rows_in = rows_out
    return create_literal_df(spark, report, _REPORT_SCHEMA)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line and print per-stage row counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--output-dir", required=True, help="the folder for each stage's result"
    )
    parser.add_argument(
        "--run-id", required=True, help="names the run; a repeat resumes it"
    )
    args = vars(parser.parse_args(argv))
    publish(build_session(), **args).show(truncate=False)


if __name__ == "__main__":
    main()
