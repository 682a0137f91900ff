"""Byte-level deduplication of long substrings using suffix arrays.

A suffix array of the whole corpus would not fit in one task, so `minimisers` partitions the corpus
into bounded-size shards that co-locate equal substrings, and `burrows_wheeler` searches each shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crewlens.llm import arrays
from crewlens.llm.burrows_wheeler import find_repeat_starts
from crewlens.llm.minimisers import (
    MAX_GROUP_BYTES,
    WindowStrategy,
    mark_repeated_units,
    with_repeats,
)
from crewlens.llm.texts import Spans, Texts, chunks

MIN_BYTES = 400
MINIMISER_BYTES = 32
SAMPLE_FRACTION = 0.004

_RESULT_SCHEMA = (
    "doc_id long, kept binary, n_bytes long, n_removed long,"
    " removed array<struct<start: long, end: long>>"
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8. Matches are detected on the original input. They may overlap or
    occur within a single document, but never cross document boundaries. Returns one row per input
    row: `doc_id`, `kept` (binary, since removal may split a character), `n_bytes`, `n_removed` and
    `removed` (maximal removed runs, as half-open byte ranges).

    Null text is treated as empty, and a text shorter than `min_bytes` is unchanged. Duplicate rows
    count as separate occurrences. Ids are passed through, so they may be null or non-unique. Other
    columns are ignored, and empty input returns no rows. Lowering `max_group_bytes` reduces memory
    use and does not affect results.
    """
    if min_bytes < 1:
        raise ValueError("a match needs at least one byte")
    strategy = WindowStrategy(
        length=min_bytes,
        gram=MINIMISER_BYTES,
        unit_bytes=1,
        sample_fraction=SAMPLE_FRACTION,
        units=_get_byte_spans,
        gram_hashes=_hash_ngrams,
        repeated=_find_repeated_windows,
    )
    limit = min(max_group_bytes, MAX_GROUP_BYTES)
    return with_repeats(docs, strategy, limit).mapInArrow(
        _remove_repeats, _RESULT_SCHEMA
    )


def _get_byte_spans(texts: Texts) -> Spans:
    boundaries = np.arange(len(texts.data) + 1)
    return Spans(boundaries[:-1], boundaries[1:], texts.offsets)


def _hash_ngrams(texts: Texts, _: Spans, width: int) -> np.ndarray:
    if width < 8:
        return arrays.gram_hashes(texts.data.astype(np.uint64) + 1, width)
    return arrays.gram_hashes(texts.octets()[:-7], width, covered=8)


def _find_repeated_windows(texts: Texts, _: Spans, length: int) -> np.ndarray:
    return find_repeat_starts(texts, length)


def _remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        data, offsets = Texts.of(chunk["text"])
        is_removed, removed_spans = mark_repeated_units(chunk["repeats"], offsets)
        n_bytes = np.diff(offsets)
        n_removed = arrays.segment_sums(is_removed, offsets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "kept": Texts(
                    data[~is_removed], arrays.sizes_to_offsets(n_bytes - n_removed)
                ).to_arrow(),
                "n_bytes": n_bytes,
                "n_removed": n_removed,
                "removed": removed_spans,
            }
        )
