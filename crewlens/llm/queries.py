"""Queries that run the operators on a data directory's tables, returning texts as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from crewlens.llm import (
    bpe,
    chat,
    decontamination,
    jaccard_join,
    language,
    pii,
    quality,
    substring_dedup,
    suffix_dedup,
)
from crewlens.llm.expressions import make_struct
from crewlens.llm.pii_candidates import BASE_KINDS, KINDS
from crewlens.runtime import files
from crewlens.runtime.scratch import materialize_table


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(files.child(data_dir, f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return decontamination.flag_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count (4-word shingles, Jaccard similarity >= 85%)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join.find_near_duplicate_groups(
        docs, shingle_words=4, min_percent=85, count_links=True
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and return counts and a digest for each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return counts and a digest for each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return suffix_dedup.remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, with counts and a digest of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans,
            lambda span: make_struct(
                place=array_position(lit(list(KINDS)), span["kind"]),
                start=span["start"],
                entry=concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )
        return array_join(sort_array(entries)["entry"], ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["base"])
    return pii.detect_pii(docs, pii.default_span_model(spark)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(spark, tokenizer_path)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, vocabulary, packed=True), vocabulary).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexity and `kept` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.assess_quality(docs).drop("fingerprint")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (`conv_id`, `turn`, `role`, `text`), parse them back and hash them.

    SHA-256 digests cannot be merged, so this check reassembles conversations that span multiple
    formatted rows. All others are hashed in the partition where they were formatted, so their
    text is not shuffled again.
    """

    def compute_digests(lines: Column, loss_text: Column) -> Column:
        return make_struct(
            turns_sha256=sha2(lines, 256),
            loss_chars=length(loss_text).cast("long"),
            loss_sha256=sha2(loss_text, 256),
        )

    is_complete = col("whole")
    piece = struct("segment", "piece", "lines", "loss")
    by_conversation = _parse_formatted_segments(conversations).groupBy("conv_id")
    totals = by_conversation.agg(
        F.sum("n_turns").alias("n_turns"),
        F.max(when(is_complete, compute_digests(col("lines"), col("loss")))).alias(
            "digests"
        ),
        sort_array(collect_list(when(~is_complete, piece))).alias("pieces"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    reassembled_digests = compute_digests(
        array_join("pieces.lines", ""), array_join("pieces.loss", "")
    )
    return totals.withColumn(
        "digests", coalesce("digests", reassembled_digests)
    ).select("conv_id", "n_turns", "digests.*", "formatted_chars")


def _parse_formatted_segments(conversations: DataFrame) -> DataFrame:
    """Extract each segment's `lines` and `loss` text; `whole` flags known complete conversations."""
    template = chat.ChatTemplate()
    text = col("text")
    newline = lit("\n")
    formatted = chat.format_conversations(
        conversations.withColumn("parts", chat.text_to_parts(text))
    )
    # The segments are already partitioned by both join keys, so the join shuffles no text.
    multi_segment_ids = (
        conversations.where(chat.segment_index(col("turn")) != 0)
        .select("conv_id")
        .distinct()
    )
    continuation_flags = multi_segment_ids.withColumns(
        {"segment": lit(0).cast("long"), "continued": lit(True)}
    )
    segments = formatted.join(
        materialize_table(continuation_flags), ["conv_id", "segment"], "left"
    )
    is_unsplit_first_segment = (col("segment") == 0) & (col("piece") == 0)
    is_complete = (
        col("conv_id").isNotNull()
        & is_unsplit_first_segment
        & col("continued").isNull()
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return segments.withColumn("turns", template.turns(text)).select(
        "conv_id",
        "segment",
        "piece",
        is_complete.alias("whole"),
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("lines"),
        template.text_under(text, col("loss_spans")).alias("loss"),
        length(text).alias("formatted_chars"),
    )
