"""PII detection and redaction using only Spark SQL functions, without a shuffle.

Email and IP addresses, card numbers and international phone numbers that pass format validation
are always reported. Looser generators produce many more candidate spans, which boosted trees
filter based on format and context.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from crewlens.llm.expressions import let, make_struct, prefix_scan
from crewlens.llm.pii_candidates import find_base_spans, find_candidates
from crewlens.llm.pii_examples import generate_labelled_examples
from crewlens.llm.pii_model import SpanModel, train_span_model


def default_span_model(spark: SparkSession) -> SpanModel:
    """Train a span model on the library's synthetic examples."""
    return train_span_model(generate_labelled_examples(spark))


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and its PII `spans`, sorted by position, for each input row.

    A span has `start` and `end` (code points, half-open), `kind`, and `base`, which is true if it
    was detected by format alone. Spans may overlap, but the model never adds a span that is
    contained in another.

    A null or empty text has no spans, and long texts are not truncated. Rows are processed
    independently, so IDs may be null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    return _with_spans(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "spans"
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that `detect_pii` finds in `text` with a tag such as [EMAIL].

    Overlapping spans are merged and take the tag of the first. A null text stays null, and all rows
    and other columns are preserved.
    """
    text, spans = col("text"), col("spans")

    def replace_spans(max_ends: Column) -> Column:
        def redact_span(span: Column, i: Column) -> Column:
            prefix = substring(text, max_ends[i] + 1, span["start"] - max_ends[i])
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(span["start"] >= max_ends[i], concat(prefix, tag))

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    redacted = let(prefix_scan(spans["end"], greatest), replace_spans)
    row = col("row").withField("text", when(col("row.text").isNotNull(), redacted))
    return _with_spans(docs, model).select(row.alias("row")).select("row.*")


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each input row as a `row` struct, along with its `text` and detected `spans`."""

    def to_sort_keys(spans: Column, learned: bool) -> Column:
        return transform(
            spans,
            lambda span: make_struct(
                start=span["start"],
                back=-span["end"],
                learned=lit(learned),
                kind=span["kind"],
            ),
        )

    def from_sort_key(key: Column) -> Column:
        end, is_base = -key["back"], ~key["learned"]
        return make_struct(start=key["start"], end=end, kind=key["kind"], base=is_base)

    def drop_nested_model_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            )

        return let(prefix_scan(spans["end"], greatest), filter_spans)

    text = col("text")
    df = docs.select(struct("*").alias("row"), coalesce(text, lit("")).alias("text"))
    df = df.withColumn("candidates", find_candidates(text))
    model_spans = to_sort_keys(model.accepted("candidates"), learned=True)
    all_spans = concat(to_sort_keys(find_base_spans(text), learned=False), model_spans)
    spans = let(
        transform(sort_array(all_spans), from_sort_key), drop_nested_model_spans
    )
    return df.select("row", "text", spans.alias("spans"))
