"""Word-level substring deduplication using super-k-mer partitioning.

Adapts genomic k-mer counting (Deorowicz et al., "KMC 2"), with words in place of bases:
`minimisers` shuffles each run of windows to its bucket as one string, and each bucket counts its
windows by sorting.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crewlens.llm import arrays
from crewlens.llm.minimisers import (
    MAX_GROUP_BYTES,
    WindowStrategy,
    mark_repeated_units,
    with_repeats,
)
from crewlens.llm.texts import Spans, Texts, chunks, to_list_array

WINDOW_WORDS = 35
MINIMISER_WORDS = 5
TYPICAL_WORD_BYTES = 6
SAMPLE_FRACTION = 0.01

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_group_bytes: int = MAX_GROUP_BYTES,
) -> DataFrame:
    """Remove every sequence of `window_words` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input, and all occurrences are removed, including those within a single document.
    Returns one row per input row: `doc_id`, `text` (the remaining words joined by single spaces),
    `n_words`, `n_removed` and `removed` (half-open ranges of word positions).

    Null text has no words, and a text shorter than a window keeps all its words. Duplicate rows
    count as separate occurrences. Ids are passed through, so they may be null or non-unique. Other
    columns are ignored, and empty input returns no rows. `max_group_bytes` limits memory use and
    does not affect results.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    strategy = WindowStrategy(
        length=window_words,
        gram=MINIMISER_WORDS,
        unit_bytes=TYPICAL_WORD_BYTES,
        sample_fraction=SAMPLE_FRACTION,
        units=Texts.words,
        gram_hashes=_hash_ngrams,
        repeated=_find_repeated_windows,
    )
    return with_repeats(docs, strategy, max_group_bytes).mapInArrow(
        _remove_repeats, _RESULT_SCHEMA
    )


def _hash_ngrams(texts: Texts, words: Spans, width: int) -> np.ndarray:
    return arrays.gram_hashes(texts.hashes(words.starts, words.ends), width)


def _find_repeated_windows(texts: Texts, words: Spans, length: int) -> np.ndarray:
    """Mark the starts of exact duplicate windows using dictionary encoding and prefix doubling."""

    def rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left << 32 | right, return_inverse=True)[1]

    word_ids = (
        texts.strings(words).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    starts = arrays.concat_ranges(
        words.offsets[:-1], np.diff(words.offsets) - length + 1
    )
    window_ids = arrays.sliding_reduce(rank_pairs, word_ids, length)[starts]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts] = np.bincount(window_ids)[window_ids] > 1
    return is_repeated


def _remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        texts = Texts.of(chunk["text"])
        words = texts.words()
        is_removed, removed_spans = mark_repeated_units(chunk["repeats"], words.offsets)
        n_words = np.diff(words.offsets)
        n_removed = arrays.segment_sums(is_removed, words.offsets)
        kept_words = to_list_array(
            texts.strings(words).filter(~is_removed),
            arrays.sizes_to_offsets(n_words - n_removed),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.binary_join(kept_words, " "),
                "n_words": n_words,
                "n_removed": n_removed,
                "removed": removed_spans,
            }
        )
