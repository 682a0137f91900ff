"""Document quality filtering with count-based rules and per-language perplexity bounds.

No reference corpus is needed. Prose documents that pass the base rules train per-language
Kneser-Ney models, and each is scored by a model that was not trained on it. Perplexity far above
the model's median indicates noise or markup; far below indicates templated text. Each family of
exact or near duplicates counts once in both the models and the bounds, regardless of its size.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, percentile, try_divide

from crewlens.llm import arrays
from crewlens.llm.characters import is_leading_byte
from crewlens.llm.costs import (
    COST_UNIT,
    MAX_HEAD_BYTES,
    split_head_and_tail,
    get_missed_keys,
    add_tail_costs,
)
from crewlens.llm.documents import select_id_and_text
from crewlens.llm.families import assign_duplicate_families
from crewlens.llm.kneser_ney import (
    ORDER,
    estimate_ngram_costs,
    ngram_keys,
    scoring_model_id,
)
from crewlens.llm.texts import Spans, Texts, chunks, to_list_array
from crewlens.llm.verdicts import fingerprint, drop_rejected
from crewlens.operators.joins import lookup_join
from crewlens.runtime.scratch import materialize_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
# Maximum fraction of ASCII punctuation bytes for a text to count as prose.
PROSE_PUNCTUATION_RATIO = 0.06

# The bounds lie this many interquartile ranges from the median log perplexity, and at least these
# fractions of the median away from it, so that nothing is dropped from a uniform corpus.
BAND_RANGES = 4.0
MIN_SHARE_BELOW = 0.5
MIN_SHARE_ABOVE = 0.4
# Tolerance above the upper bound, in nats per text, so one address or key cannot fail a short text.
ALLOWANCE = 150.0

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    f"doc_id long, fingerprint long, family long, model long, {' long, '.join(COUNT_COLUMNS)} long,"
    " base_failed boolean, n_bytes long, costs array<long>, missed array<long>"
)


def assess_quality(
    docs: DataFrame, order: int = ORDER, max_head_bytes: int = MAX_HEAD_BYTES
) -> DataFrame:
    """Return quality metrics and a keep flag for each row of `docs` (`doc_id`, `text`, `lang`).

    - `n_words`, `word_chars`: counts of words (split on ASCII whitespace) and their code points;
    - `n_symbols`: number of characters from SYMBOLS;
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: number of words in 5-word windows that repeat within the text;
    - `base_failed`: the text has under 10 words, or over 20% of them are in repeated windows;
    - `perplexity`: per byte, with the `min_perplexity` and `max_perplexity` allowed for this text;
    - `kept`: the text passes the base rules and is within the perplexity bounds;
    - `fingerprint`: the row's fingerprint.

    Null text is treated as empty: its counts are 0, it has no perplexity and it fails. A null
    `lang` is treated as a separate language. Bounds are inclusive, and only the base rules apply
    to a language with no prose. Each duplicate gets its own score and flag, and ids may be null.
    Other columns are ignored, and empty input returns no rows. `max_head_bytes` limits the size of
    each broadcast and does not affect results.
    """
    df = select_id_and_text(docs, fingerprint("text", "lang"), col("lang"))
    df = assign_duplicate_families(df, _is_prose, max_head_bytes)
    df = df.withColumn("model", scoring_model_id(col("lang"), col("family"))).drop(
        "lang"
    )
    head, tail = split_head_and_tail(
        estimate_ngram_costs(df, _is_prose, order, col("weight")), 1, max_head_bytes
    )
    has_tail = tail is not None

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts = Texts.of(chunk["text"])
            keys = ngram_keys(texts, chunk["model"].to_numpy(), order)
            in_head, head_costs = head.find(keys)
            total_costs = arrays.segment_sums(head_costs.ravel(), texts.offsets)
            yield pa.record_batch(
                {
                    name: chunk[name]
                    for name in ("doc_id", "fingerprint", "family", "model")
                }
                | _compute_base_metrics(texts)
                | {
                    "n_bytes": np.diff(texts.offsets),
                    "costs": to_list_array(total_costs, np.arange(len(chunk) + 1)),
                    "missed": get_missed_keys(keys, ~in_head & has_tail, texts.offsets),
                }
            )

    metrics = add_tail_costs(df.mapInArrow(compute_metrics, _METRICS_SCHEMA), tail, 1)
    log_perplexity = try_divide(col("costs")[0] * COST_UNIT, "n_bytes")
    metrics = materialize_table(metrics.withColumn("surprise", log_perplexity))
    lower = col("lower")
    upper = col("upper") + try_divide(lit(ALLOWANCE), "n_bytes")
    return lookup_join(
        metrics, _compute_perplexity_bounds(metrics), "model", spread_by="fingerprint"
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & col("surprise").between(lower, upper)).alias("kept"),
        exp("surprise").alias("perplexity"),
        exp(lower).alias("min_perplexity"),
        exp(upper).alias("max_perplexity"),
        "fingerprint",
    )


def without_low_quality(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, preserving all columns."""
    return drop_rejected(
        docs, assess_quality(docs, **options).where(~col("kept")), "text", "lang"
    )


def _compute_perplexity_bounds(metrics: DataFrame) -> DataFrame:
    """Compute each model's `lower` and `upper` log perplexity bounds from one value per family."""
    log_perplexity = (F.sum(col("costs")[0]) / F.sum("n_bytes") * COST_UNIT).alias(
        "surprise"
    )
    families = (
        metrics.where(~col("base_failed"))
        .groupBy("model", "family")
        .agg(log_perplexity)
    )
    # Rounding leaves a few thousand distinct values, which the exact percentile counts map-side.
    quartiles = percentile(F.round("surprise", 3), [0.25, 0.5, 0.75]).alias("quartiles")
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    margin = BAND_RANGES * (q3 - q1)
    model_quartiles = families.groupBy("model").agg(quartiles)
    return materialize_table(
        model_quartiles.select(
            "model",
            (median - greatest(margin, MIN_SHARE_BELOW * median)).alias("lower"),
            (median + greatest(margin, MIN_SHARE_ABOVE * median)).alias("upper"),
        )
    )


def _compute_base_metrics(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words()
    n_words = np.diff(words.offsets)
    n_repeat_words = _count_repeated_words(texts, words)
    word_bytes = arrays.segment_sums(words.ends - words.starts, words.offsets)
    return {
        "n_words": n_words,
        "word_chars": word_bytes
        - _count_marked_bytes(texts, ~is_leading_byte(texts.data)),
        "n_symbols": _count_characters(texts, SYMBOLS),
        "n_dup_lines": np.fromiter(_count_duplicate_lines(texts), np.int64),
        "n_repeat_words": n_repeat_words,
        "base_failed": _fails_base_checks(n_words, n_repeat_words),
    }


def _is_prose(texts: Texts) -> np.ndarray:
    words = texts.words()
    low_punctuation = _count_characters(
        texts, string.punctuation
    ) <= PROSE_PUNCTUATION_RATIO * np.diff(texts.offsets)
    return low_punctuation & ~_fails_base_checks(
        np.diff(words.offsets), _count_repeated_words(texts, words)
    )


def _fails_base_checks(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _count_marked_bytes(texts: Texts, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))


def _count_characters(texts: Texts, characters: str) -> np.ndarray:
    table = bytes(chr(byte) in characters for byte in range(256))
    return _count_marked_bytes(
        texts, np.frombuffer(texts.data.tobytes().translate(table), bool)
    )


def _count_duplicate_lines(texts: Texts) -> Iterator[int]:
    data = texts.data.tobytes()
    for start, end in pairwise(texts.offsets.tolist()):
        lines = [line for line in data[start:end].split(b"\n") if line.strip()]
        yield len(lines) - len(set(lines))


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    n_windows = np.maximum(np.diff(words.offsets) - REPEAT_WINDOW + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
    hashes = arrays.gram_hashes(texts.hashes(words.starts, words.ends), REPEAT_WINDOW)[
        starts
    ]
    hashes += arrays.parent_indices(n_windows).view(np.uint64)
    sorted_hashes = np.sort(hashes)
    duplicates = arrays.SortedHashIndex.of(
        np.unique(sorted_hashes[~arrays.run_start_mask(sorted_hashes)])
    )
    starts = starts[duplicates.find(hashes) >= 0]
    is_repeated = arrays.ranges_to_mask(
        len(words.starts), starts, starts + REPEAT_WINDOW
    )
    return arrays.segment_sums(is_repeated, words.offsets)
