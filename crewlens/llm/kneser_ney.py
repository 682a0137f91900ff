"""Per-language byte-level models with interpolated modified Kneser-Ney smoothing (Chen and Goodman).

Bytes need no tokenizer and work for any script. They also prevent skew: an n-gram has at most 256
continuations, so every aggregation and join below is balanced. Each n-gram is packed into one
little-endian integer.

A model assigns high probability to its own training data, even noise. Each language therefore uses
two-fold cross-fitting: every text trains one model and is scored by the other, and duplicates are
assigned to the same fold.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    rint,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from crewlens.llm import arrays
from crewlens.llm.costs import cost, preaggregate
from crewlens.llm.expressions import make_struct
from crewlens.llm.texts import Texts, chunks
from crewlens.operators.joins import lookup_join
from crewlens.runtime.scratch import materialize_table

ORDER = 4
MAX_ORDER = 5
# Discounts for counts of 1, 2 and 3+, used when a language has too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
COUNT_CHUNK_BYTES = 1 << 20

# This byte never occurs in valid UTF-8, so it is safe to use as start-of-text padding.
_START_SYMBOL = 0xFF

ReferencePredicate = Callable[[Texts], np.ndarray]


def scoring_model_id(lang: Column, duplicate_group: Column) -> Column:
    """Return the scoring model ID for a duplicate group. A language's two IDs differ in the lowest bit."""
    return xxhash64(lang.cast("string")).bitwiseXOR(duplicate_group.bitwiseAND(1))


def ngram_keys(texts: Texts, model_ids: np.ndarray, order: int) -> np.ndarray:
    """Return the lookup key of the n-gram ending at each byte, scoped to its text's model."""
    return _hash_ngrams(
        _extract_ngrams(texts, order), np.repeat(model_ids, np.diff(texts.offsets))
    )


def estimate_ngram_costs(
    docs: DataFrame,
    is_reference: ReferencePredicate,
    order: int = ORDER,
    weight: Column | float = 1.0,
) -> DataFrame:
    """Return the `key`, `uses` and `costs` of every n-gram needed to score `docs`.

    `docs` must contain `text` and its scoring `model`. Probabilities are estimated from all texts
    that satisfy `is_reference`. Unseen n-grams are included with their backoff precomputed, so
    scoring takes one lookup per byte. `weight` is each row's training weight. The weights of
    identical texts must sum to an integer, because discounts are defined on integer counts.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 2 to {MAX_ORDER}")
    counts = materialize_table(
        _counted(docs.withColumn("weight", lit(weight)), is_reference, order)
    )
    terms = materialize_table(
        _compute_interpolation_terms(
            materialize_table(_compute_adjusted_counts(counts, order))
        )
    )

    def select_terms(length: int) -> DataFrame:
        return terms.where(col("length") == length).withColumn(
            "suffix", shiftright("gram", 8)
        )

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _hash_ngrams(
                batch["gram"].to_numpy(), batch["model"].to_numpy()
            ).view(np.int64)
            yield batch.select(["uses", "costs"]).append_column("key", pa.array(keys))

    probability = col("own") + col("backoff") * col("shorter")
    ngrams = select_terms(1).withColumn("shorter", lit(1 / 256))
    for length in range(2, order + 1):
        lower_order = ngrams.select(
            "model", col("gram").alias("suffix"), probability.alias("shorter")
        )
        ngrams = select_terms(length).join(lower_order, ["model", "suffix"])
    ngrams = ngrams.where(col("uses") > 0)
    ngrams = ngrams.select(
        "model", "gram", "uses", array(cost(probability)).alias("costs")
    )
    return materialize_table(
        ngrams.mapInArrow(add_keys, "uses long, costs array<int>, key long")
    )


def _hash_ngrams(ngrams: np.ndarray, model_ids: np.ndarray) -> np.ndarray:
    return arrays.mix64(ngrams.view(np.uint64)) ^ model_ids.view(np.uint64)


def _extract_ngrams(texts: Texts, order: int) -> np.ndarray:
    sizes = np.diff(texts.offsets)
    starts = texts.offsets + (order - 1) * np.arange(len(texts.offsets))
    padded = Texts(
        np.insert(texts.data, np.repeat(texts.offsets[:-1], order - 1), _START_SYMBOL),
        starts,
    )
    is_ngram_start = arrays.ranges_to_mask(
        len(padded.data), starts[:-1], starts[:-1] + sizes
    )
    return padded.octets().view(np.int64)[is_ngram_start] & ((1 << 8 * order) - 1)


def _counted(
    docs: DataFrame, is_reference: ReferencePredicate, order: int
) -> DataFrame:
    """Count each n-gram's occurrences in every model's scoring (`uses`) and training (`n`) data."""

    def count_chunk(chunk: pa.RecordBatch) -> pa.Table:
        texts = Texts.of(chunk["text"])
        model_ids = chunk["model"].to_numpy()
        weights = chunk["weight"].to_numpy() * is_reference(texts)
        group_keys = np.column_stack([model_ids, weights.view(np.int64)])
        _, first_rows, row_group_ids = np.unique(
            group_keys, axis=0, return_index=True, return_inverse=True
        )
        group_ids = np.repeat(row_group_ids, np.diff(texts.offsets))
        packed_keys, uses = np.unique(
            group_ids << 8 * order | _extract_ngrams(texts, order), return_counts=True
        )
        group_ids, ngrams = np.divmod(packed_keys, 1 << 8 * order)
        rows = first_rows[group_ids]
        columns = {
            "model": model_ids[rows],
            "gram": ngrams,
            "n": weights[rows] * uses,
            "uses": uses,
        }
        return pa.table(columns)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return preaggregate(
            map(count_chunk, chunks(batches, limit=COUNT_CHUNK_BYTES)),
            ["model", "gram"],
        )

    def sum_for_fold(col_name: str, fold: int) -> Column:
        return F.sum(
            when(col("model").bitwiseAND(1) == fold, col(col_name)).otherwise(0)
        )

    def aggregate_fold(fold: int) -> Column:
        n = rint(sum_for_fold("n", 1 - fold)).cast("long")
        return make_struct(half=lit(fold), n=n, uses=sum_for_fold("uses", fold))

    schema = "model long, gram long, n double, uses long"
    return (
        docs.select("text", "model", col("weight").cast("double"))
        .mapInArrow(count_partition, schema)
        .groupBy(col("model").bitwiseAND(~1).alias("pair"), "gram")
        .agg(array(aggregate_fold(0), aggregate_fold(1)).alias("halves"))
        .select("pair", "gram", inline("halves"))
        .where(col("n") + col("uses") > 0)
        .select((col("pair") + col("half")).alias("model"), "gram", "n", "uses")
    )


def _compute_adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return n-grams of all orders. For lower orders, `n` counts the distinct preceding bytes."""
    exploded = counts.withColumn("length", explode(sequence(lit(1), lit(order - 1))))
    extended = expr(f"shiftright(gram, 8 * ({order - 1} - length))").alias("extended")
    extensions = exploded.groupBy("model", "length", extended).agg(
        F.max(col("n") > 0).alias("seen")
    )
    lower_order = extensions.groupBy(
        "model", "length", shiftright("extended", 8).alias("gram")
    )
    lower_order = lower_order.agg(count_if("seen").alias("n"))
    return counts.withColumn("length", lit(order)).unionByName(
        lower_order, allowMissingColumns=True
    )


def _compute_interpolation_terms(ngrams: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability and the backoff weight of its context."""

    def estimate_discount(count: int) -> Column:
        n1, n2, n_count, n_next = (
            count_if(col("n") == n) for n in (1, 2, count, count + 1)
        )
        scale = try_divide(n1, n1 + 2 * n2)
        estimate = count - (count + 1) * scale * try_divide(n_next, n_count)
        is_valid = (estimate > 0) & (estimate < count)
        return when(is_valid, estimate).otherwise(FALLBACK_DISCOUNTS[count - 1])

    ngrams = ngrams.withColumn("table", xxhash64("model", "length"))
    discounts_by_count = array(lit(0.0), *map(estimate_discount, (1, 2, 3))).alias(
        "by_count"
    )
    discounts = materialize_table(ngrams.groupBy("table").agg(discounts_by_count))
    discount = col("by_count")[least("n", lit(3))]
    context_window = Window.partitionBy(
        "table", expr("gram % shiftleft(1L, 8 * (length - 1))")
    )
    total = F.sum("n").over(context_window)
    return lookup_join(ngrams, discounts, "table", spread_by="gram").select(
        "model",
        "length",
        "gram",
        "uses",
        coalesce(try_divide(col("n") - discount, total), lit(0.0)).alias("own"),
        coalesce(
            try_divide(F.sum(discount).over(context_window), total), lit(1.0)
        ).alias("backoff"),
    )
