"""Word-based language identification with backoff to character n-grams.

Implements HeLI (Jauhiainen, Lindén and Jauhiainen). For a word seen in any language, the cost per
language is its negative log frequency in that language. An out-of-vocabulary (OOV) word gets the
mean cost of its longest character n-grams seen in any language. The language with the lowest total
cost is predicted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_prepend,
    col,
    desc,
    element_at,
    exp,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    max_by,
    when,
)

from crewlens.llm import arrays
from crewlens.llm.characters import classify_bytes, is_leading_byte
from crewlens.llm.costs import (
    COST_UNIT,
    MAX_HEAD_BYTES,
    BroadcastCostTable,
    cost,
    split_head_and_tail,
    get_missed_keys,
    preaggregate,
    add_tail_costs,
)
from crewlens.llm.documents import select_id_and_text
from crewlens.llm.texts import Spans, Texts, chunks, to_list_array
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import materialize_table

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 500
# A feature unseen in a language costs as much as this count would in the largest language.
UNSEEN_PSEUDOCOUNT = 0.5

_DOC_COSTS_SCHEMA = "doc_id long, n_words long, costs array<long>, missed array<long>"
_WORD_COSTS_SCHEMA = (
    "key long, length int, guess array<long>, costs array<long>, missed array<long>"
)


class LanguageModel(NamedTuple):
    """Per-language word and n-gram costs, with the most common language first."""

    languages: list[str]
    words: BroadcastCostTable
    grams: BroadcastCostTable
    # For words too rare to broadcast in `words`: word costs minus n-gram backoff costs.
    rare_words: DataFrame | None
    # Costs of the n-grams too rare to broadcast in `grams`.
    rare_grams: DataFrame | None


def train_language_model(
    docs: DataFrame,
    max_word_bytes: int = MAX_HEAD_BYTES,
    max_gram_bytes: int = MAX_HEAD_BYTES,
) -> LanguageModel:
    """Train a model by counting words (lowercased letter runs) and their n-grams in `text` by `lang`.

    Rows with a null language or text are dropped, and duplicate rows are counted each time. The
    vocabulary is not pruned: `max_word_bytes` and `max_gram_bytes` only limit the size of the
    broadcast tables and do not affect results.
    """
    labelled = docs.select(
        make_valid_utf8("text").alias("text"), col("lang").cast("string")
    )
    labelled = labelled.dropna()
    doc_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in doc_counts.take(MAX_LANGUAGES + 1)] or [
        UNDETERMINED
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    num_langs = len(languages)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = (_word_counts(chunk, languages) for chunk in chunks(batches))
        return preaggregate(partial_counts, ["word", "language"])

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            counts for batch in batches for counts in _ngram_counts(batch, num_langs)
        )
        return preaggregate(partial_counts, ["key", "language"])

    words = labelled.mapInArrow(count_words, "word string, language int, n long")
    words = materialize_table(_pivot_by_language(words, "word", num_langs))
    ngrams = words.mapInArrow(count_ngrams, "key long, language int, n long")
    letter_totals = _totals_by_language(words, F.length("word"), num_langs)
    ngrams = materialize_table(
        _counts_to_costs(_pivot_by_language(ngrams, "key", num_langs), letter_totals)
    )
    ngrams, rare_ngrams = split_head_and_tail(ngrams, num_langs, max_gram_bytes)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "key", pa.array(_hash_words(batch["word"]).view(np.int64))
            )

    def subtract_backoff_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deltas = _list_array_to_matrix(batch["costs"], num_langs) - _backoff_costs(
                batch["word"], ngrams, num_langs
            )
            yield pa.record_batch(
                {"key": batch["key"], "costs": _matrix_to_list_array(deltas)}
            )

    words = _counts_to_costs(words, _totals_by_language(words, lit(1), num_langs))
    words = words.mapInArrow(
        add_keys, "word string, uses long, costs array<int>, key long"
    )
    head, tail = split_head_and_tail(
        materialize_table(words), num_langs, max_word_bytes
    )
    if tail is not None:
        tail = tail.mapInArrow(subtract_backoff_costs, "key long, costs array<long>")
    return LanguageModel(languages, head, ngrams, tail, rare_ngrams)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each input row, based only on its full text.

    The score is the predicted language's per-word likelihood, normalised across languages. Ties go
    to the language with more training rows. The result is `und` with score 0 if the text is null or
    has no letters, or if the model is empty. IDs are passed through, so they may be null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    languages, words, ngrams, *_ = model
    df = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    corrections = _compute_cost_corrections(df, model)
    num_langs = len(languages)
    has_tail = corrections is not None

    def compute_doc_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts, spans = _tokenize(chunk["text"])
            keys = texts.hashes(spans.starts, spans.ends)
            is_known, costs = words.find(keys)
            unknown_spans = spans._replace(
                starts=spans.starts[~is_known], ends=spans.ends[~is_known]
            )
            costs[~is_known] = _backoff_costs(
                texts.strings(unknown_spans), ngrams, num_langs
            )
            needs_tail_lookup = ~is_known & has_tail
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": np.diff(spans.offsets),
                    "costs": _matrix_to_list_array(
                        arrays.segment_sums(costs, spans.offsets)
                    ),
                    "missed": get_missed_keys(keys, needs_tail_lookup, spans.offsets),
                }
            )

    df = df.mapInArrow(compute_doc_costs, _DOC_COSTS_SCHEMA)
    min_cost = array_min("costs")
    predicted_lang = element_at(
        lit(languages), array_position("costs", min_cost).cast("int")
    )
    per_word_scale = COST_UNIT / col("n_words")
    normaliser = aggregate(
        "costs", lit(0.0), lambda acc, x: acc + exp((min_cost - x) * per_word_scale)
    )
    has_prediction = (col("n_words") > 0) & lit(languages != [UNDETERMINED])
    return add_tail_costs(df, corrections, num_langs).select(
        "doc_id",
        when(has_prediction, predicted_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_prediction, 1 / normaliser).otherwise(0.0).alias("score"),
    )


def _compute_cost_corrections(
    docs: DataFrame, model: LanguageModel
) -> DataFrame | None:
    """Return the `costs` to add to the broadcast-only estimate for each word `key`, if any.

    Corrections for rare words are stored in the model. OOV words need a correction only if some
    n-grams were not broadcast; each distinct OOV word is then joined with those n-grams once.
    """
    languages, words, ngrams, rare_words, rare_ngrams = model
    if rare_ngrams is None:
        return rare_words
    num_langs = len(languages)

    def find_broadcast_misses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts, spans = _tokenize(chunk["text"])
            distinct_words = texts.strings(spans).unique()
            keys = _hash_words(distinct_words)
            is_known, _ = words.find(keys)
            yield pa.record_batch(
                {"key": keys.view(np.int64), "word": distinct_words}
            ).filter(~is_known)

    def sum_ngram_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the number of known n-grams followed by their total costs, per word and length."""
        for chunk in chunks(batches, "word"):
            estimates = _matrix_to_list_array(
                _backoff_costs(chunk["word"], ngrams, num_langs)
            )
            for length in range(1, MAX_NGRAM_LENGTH + 1):
                keys, sizes = _hash_ngrams(chunk["word"], length)
                offsets, (is_known, costs) = arrays.sizes_to_offsets(
                    sizes
                ), ngrams.find(keys)
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        "length": np.full(len(chunk), length, np.int32),
                        "guess": estimates,
                        "costs": _matrix_to_list_array(
                            arrays.segment_sums(
                                np.column_stack([is_known, costs]), offsets
                            )
                        ),
                        "missed": get_missed_keys(keys, ~is_known, offsets),
                    }
                )

    oov_words = (
        docs.select("text")
        .mapInArrow(find_broadcast_misses, "key long, word string")
        .distinct()
    )
    if rare_words is not None:
        oov_words = oov_words.join(rare_words, "key", "left_anti")
    tail_with_counts = rare_ngrams.select(
        "key", array_prepend("costs", 1).alias("costs")
    )
    totals = add_tail_costs(
        oov_words.mapInArrow(sum_ngram_costs, _WORD_COSTS_SCHEMA),
        tail_with_counts,
        num_langs + 1,
    )
    deltas = expr(
        "transform(guess, (guessed, at) -> costs[at + 1] div costs[0] - guessed)"
    )
    totals_by_word = totals.where(col("costs")[0] > 0).groupBy("key")
    oov_corrections = materialize_table(
        totals_by_word.agg(max_by(deltas, "length").alias("costs"))
    )
    return union_by_name(
        table for table in (oov_corrections, rare_words) if table is not None
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    texts = Texts.of(words)
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:])


def _tokenize(column: pa.Array) -> tuple[Texts, Spans]:
    texts = Texts.of(pc.utf8_lower(column))
    return texts, Spans.marked(
        classify_bytes(texts.data, str.isalpha).view(bool), texts.offsets
    )


def _hash_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and the n-gram count per word. Words are space-padded except for unigrams."""
    words = words.cast(pa.string())
    texts = Texts.of(
        pc.binary_join_element_wise(" ", words, " ", "") if length > 1 else words
    )
    char_offsets = np.append(
        np.flatnonzero(is_leading_byte(texts.data)), len(texts.data)
    )
    word_offsets = np.searchsorted(char_offsets, texts.offsets)
    sizes = np.maximum(np.diff(word_offsets) - length + 1, 0)
    starts = arrays.concat_ranges(word_offsets[:-1], sizes)
    return texts.hashes(char_offsets[starts], char_offsets[starts + length]), sizes


def _backoff_costs(
    words: pa.Array, ngrams: BroadcastCostTable, num_langs: int
) -> np.ndarray:
    """Return each word's mean costs over its known n-grams, using the longest length with a match."""
    means = np.zeros((len(words), num_langs), np.int64)
    pending = np.arange(len(words))
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        keys, sizes = _hash_ngrams(words.take(pending), length)
        hits, totals = (
            arrays.segment_sums(values, arrays.sizes_to_offsets(sizes))
            for values in ngrams.find(keys)
        )
        means[pending] = totals // np.maximum(hits, 1)[:, None]
        pending = pending[hits == 0]
    return means


def _word_counts(chunk: pa.RecordBatch, languages: list[str]) -> pa.Table:
    texts, spans = _tokenize(chunk["text"])
    lang_ids = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
    lang_ids = np.repeat(lang_ids, np.diff(spans.offsets))
    ones = np.ones(len(lang_ids), np.int64)
    return pa.table({"word": texts.strings(spans), "language": lang_ids, "n": ones})


def _ngram_counts(batch: pa.RecordBatch, num_langs: int) -> Iterator[pa.Table]:
    counts = _list_array_to_matrix(batch["counts"], num_langs)
    rows, lang_ids = np.nonzero(counts)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        keys, sizes = _hash_ngrams(batch["word"].take(rows), length)
        yield pa.table(
            {
                "key": keys.view(np.int64),
                "language": np.repeat(lang_ids.astype(np.int32), sizes),
                "n": np.repeat(counts[rows, lang_ids], sizes),
            }
        )


def _pivot_by_language(
    counts: DataFrame, feature_col: str, num_langs: int
) -> DataFrame:
    lang_counts = (
        F.sum(when(col("language") == i, col("n")).otherwise(0))
        for i in range(num_langs)
    )
    return counts.groupBy(feature_col).agg(
        F.sum("n").alias("uses"), array(*lang_counts).alias("counts")
    )


def _totals_by_language(words: DataFrame, weight: Column, num_langs: int) -> list[int]:
    totals = words.agg(
        *(F.sum(col("counts")[i] * weight) for i in range(num_langs))
    ).first()
    return [total or 1 for total in totals]


def _counts_to_costs(counts: DataFrame, totals: list[int]) -> DataFrame:
    min_frequency = lit(UNSEEN_PSEUDOCOUNT / max(totals))
    frequencies = (
        greatest(col("counts")[i] / total, min_frequency)
        for i, total in enumerate(totals)
    )
    return counts.withColumn("costs", array(*map(cost, frequencies))).drop("counts")


def _list_array_to_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
