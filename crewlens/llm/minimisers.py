"""Minimiser partitioning, which co-locates identical windows of a corpus in the same task.

A window is a fixed number of units (words or bytes), and its minimiser is the smallest hash among
its shorter n-grams. Identical windows have the same minimiser. Consecutive windows usually share
one, so they are shuffled together as a *segment* (a super-k-mer). The shuffle is then about three
times the size of the text, instead of one row per window. Each operator defines how co-located
windows are matched.

Three measures limit bucket skew: frequent n-grams are chosen as minimisers only as a last resort,
segments are deduplicated before and after the shuffle, and the segments of any minimiser that is
still skewed are split again with longer n-grams.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from crewlens.llm import arrays
from crewlens.llm.documents import select_id_and_text, ensure_materialized
from crewlens.llm.frequent import FrequentHashFilter, find_frequent_hashes
from crewlens.llm.texts import Spans, Texts, chunks, to_list_array
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import materialize_table
from crewlens.runtime.sizes import get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 4 << 20
# Bytes of segments that a task buffers before deduplicating them.
HELD_BYTES = 24 << 20
# Segments are searched in shards of about SHARD_BYTES. A minimiser group never spans shards.
SHARD_BYTES = 1 << 19
MAX_GROUP_BYTES = 1 << 20

# A segment has `windows` windows starting at unit `first` of the document keyed by `id` and `digest`.
# `echo` is set if its minimiser occurs in it more than once, so it may repeat its own windows.
_HEADER_DTYPE = np.dtype(
    {
        "names": [
            "bucket",
            "minimiser",
            "id",
            "digest",
            "first",
            "windows",
            "size",
            "echo",
        ],
        "formats": ["<u4", "<u4", "<i8", "<i8", "<i4", "<i4", "<i4", "?"],
    }
)
_MATCHES_SCHEMA = "id long, digest long, first int, windows int, text binary"


class WindowStrategy(NamedTuple):
    """Defines how an operator splits texts into units and finds repeated windows in a shard."""

    length: int
    gram: int
    # The typical size of a unit, and the fraction of texts sampled to find frequent n-grams.
    unit_bytes: int
    sample_fraction: float
    units: Callable[[Texts], Spans]
    gram_hashes: Callable[[Texts, Spans, int], np.ndarray]
    # Returns a mask of the units that start a window which also occurs elsewhere in the given texts.
    repeated: Callable[[Texts, Spans, int], np.ndarray]


class _Segments(NamedTuple):
    """Segment headers and texts. Size 0 marks a resolved segment, whose windows are all repeated."""

    heads: np.ndarray
    texts: pa.Array

    @classmethod
    def joined(cls, batches: list[Self]) -> Self:
        headers, texts = zip(*batches)
        return cls(np.concatenate(headers), pa.concat_arrays(texts))

    def take(self, indices: np.ndarray) -> Self:
        return _Segments(self.heads.take(indices), self.texts.take(indices))

    def where(self, mask: np.ndarray) -> Self:
        return self.take(np.flatnonzero(mask))


def with_repeats(
    docs: DataFrame, strategy: WindowStrategy, max_group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Return `doc_id`, `text` and `repeats`, the possibly overlapping unit ranges of repeated windows."""
    keyed_docs = ensure_materialized(select_id_and_text(docs)).withColumns(
        {"id": coalesce("doc_id", lit(0)), "digest": xxhash64("text")}
    )
    pending = keyed_docs.select(
        "id", "digest", lit(0).alias("first"), col("text").cast("binary")
    )
    ngram_length = min(strategy.gram, strategy.length)
    match_dfs = []
    while True:
        # Once n-grams are as long as windows, a minimiser has one distinct segment and cannot be skewed.
        limit = max_group_bytes if ngram_length < strategy.length else np.inf
        results = materialize_table(
            _find_repeats(pending, strategy._replace(gram=ngram_length), limit)
        )
        match_dfs.append(results.where(col("text").isNull()))
        pending = results.where(col("text").isNotNull()).drop("windows")
        if pending.isEmpty():
            break
        ngram_length = min(2 * ngram_length, strategy.length)
    end = col("first") + col("windows") + (strategy.length - 1)
    ranges = collect_set(struct(col("first").alias("start"), end.alias("end")))
    repeats = (
        union_by_name(match_dfs).groupBy("id", "digest").agg(ranges.alias("repeats"))
    )
    return keyed_docs.join(repeats, ["id", "digest"], "left").select(
        "doc_id", "text", "repeats"
    )


def mark_repeated_units(
    repeats: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return a mask of the chunk's units covered by `repeats`, and each text's merged ranges."""
    rows = arrays.parent_indices(repeats.value_lengths().fill_null(0).to_numpy())
    # Pad by one position between texts so that ranges do not merge across text boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = arrays.merge_ranges(
        *(
            bound.to_numpy() + padded_offsets[rows]
            for bound in repeats.flatten().flatten()
        )
    )
    run_offsets = np.searchsorted(starts, padded_offsets)
    rows = arrays.parent_indices(np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    return arrays.ranges_to_mask(
        offsets[-1], starts - rows, ends - rows
    ), to_list_array(runs, run_offsets)


def _find_repeats(
    texts: DataFrame, strategy: WindowStrategy, max_group_bytes: float
) -> DataFrame:
    """Return runs of repeated windows (null `text`) and the deferred segments of skewed minimisers."""

    def hash_ngrams(column: pa.Array) -> np.ndarray:
        sample = Texts.of(column)
        return strategy.gram_hashes(sample, strategy.units(sample), strategy.gram)

    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(texts), total_bytes // TEXT_BYTES_PER_BUCKET
    )
    frequent = find_frequent_hashes(
        texts, hash_ngrams, total_bytes // strategy.unit_bytes, strategy.sample_fraction
    )

    def build_shuffle_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segment_batches = (
            _split_by_minimiser(chunk, strategy, frequent, num_buckets)
            for chunk in chunks(batches)
        )
        for segments in _coalesce_segments(segment_batches):
            segments, duplicates = _deduplicate_segments(segments)
            duplicates["bucket"], duplicates["size"] = (
                duplicates["id"] ^ duplicates["digest"]
            ) % num_buckets, 0
            yield _serialize_segments(
                _Segments.joined(
                    [segments, _Segments(duplicates, pa.repeat(b"", len(duplicates)))]
                )
            )

    def find_bucket_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, skewed_keys = [], np.empty(0, np.uint32)
        for segments in _coalesce_segments(
            map(_deserialize_segments, chunks(batches, "texts"))
        ):
            is_resolved = segments.heads["size"] == 0
            yield _build_match_batch(segments.heads[is_resolved])
            segments, duplicates = _deduplicate_segments(
                _Segments.joined([*buffer, segments.where(~is_resolved)])
            )
            yield _build_match_batch(duplicates)
            minimisers, group_ids = np.unique(
                segments.heads["minimiser"], return_inverse=True
            )
            is_oversized = (
                np.bincount(group_ids, segments.heads["size"] + 1) > max_group_bytes
            )
            skewed_keys = np.union1d(skewed_keys, minimisers[is_oversized])
            is_deferred = np.isin(segments.heads["minimiser"], skewed_keys)
            yield _build_match_batch(*segments.where(is_deferred))
            buffer = [segments.where(~is_deferred)]
        for shard in _iter_shards(*buffer):
            yield _build_match_batch(_find_repeated_runs(shard, strategy))

    blocks = texts.mapInArrow(
        build_shuffle_blocks, "bucket long, heads binary, texts binary"
    )
    return blocks.groupBy("bucket").applyInArrow(find_bucket_matches, _MATCHES_SCHEMA)


def _split_by_minimiser(
    chunk: pa.RecordBatch,
    strategy: WindowStrategy,
    frequent: FrequentHashFilter,
    num_buckets: int,
) -> _Segments:
    texts = Texts.of(chunk["text"])
    units = strategy.units(texts)
    if units.offsets[-1] < strategy.length:
        return _Segments(np.empty(0, _HEADER_DTYPE), pa.array([], pa.binary()))
    hashes = frequent.last(strategy.gram_hashes(texts, units, strategy.gram))
    num_candidates = strategy.length - strategy.gram + 1
    minima = arrays.sliding_reduce(np.minimum, hashes, num_candidates)

    stops = np.maximum(units.offsets[1:] - strategy.length + 1, units.offsets[:-1])
    boundaries = np.unique(
        np.concatenate([arrays.run_offsets(minima), units.offsets, stops])
    )
    rows = np.searchsorted(units.offsets, boundaries[:-1], "right") - 1
    # Only periodic text has longer runs. Once split, they deduplicate to a few segments.
    segments_per_run = np.where(
        boundaries[:-1] < stops[rows], -(-np.diff(boundaries) // num_candidates), 0
    )
    run_ids = arrays.parent_indices(segments_per_run)
    first_units = boundaries[run_ids] + num_candidates * arrays.concat_ranges(
        np.zeros_like(segments_per_run), segments_per_run
    )
    window_counts = np.minimum(boundaries[run_ids + 1] - first_units, num_candidates)
    rows = rows[run_ids]
    starts = units.starts[first_units]
    ends = units.ends[first_units + window_counts + strategy.length - 2]

    minimisers = hashes[
        hashes
        == arrays.sliding_reduce(
            np.maximum, np.pad(minima, num_candidates - 1), num_candidates
        )
    ]
    partition_hashes = arrays.mix64(minima[first_units])
    headers = np.empty(len(first_units), _HEADER_DTYPE)
    headers["bucket"], headers["minimiser"] = (
        partition_hashes >> 32
    ) % num_buckets, partition_hashes & 0xFFFFFFFF
    headers["id"], headers["digest"] = (
        chunk["id"].to_numpy()[rows],
        chunk["digest"].to_numpy()[rows],
    )
    headers["first"] = (
        chunk["first"].to_numpy()[rows] + first_units - units.offsets[rows]
    )
    headers["windows"], headers["size"] = window_counts, ends - starts
    headers["echo"] = np.isin(
        minima[first_units], minimisers[~arrays.run_start_mask(minimisers)]
    )
    data = texts.data.tobytes()
    strings = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return _Segments(headers, pa.array(strings, pa.binary()))


def _coalesce_segments(batches: Iterable[_Segments]) -> Iterator[_Segments]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.heads.nbytes + batch.texts.nbytes
        if buffered_bytes >= HELD_BYTES:
            buffer = [_Segments.joined(buffer)]
            buffered_bytes = 0
            yield buffer.pop()
    if buffer:
        yield _Segments.joined(buffer)


def _deduplicate_segments(segments: _Segments) -> tuple[_Segments, np.ndarray]:
    """Return one segment per distinct text, and the headers of all segments that have a duplicate."""
    codes = segments.texts.dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    return segments.take(first_indices), segments.heads[counts[codes] > 1]


def _serialize_segments(segments: _Segments) -> pa.RecordBatch:
    """Serialize segments into one compressed row per bucket."""
    headers, strings = segments.take(
        np.argsort(segments.heads["bucket"], kind="stable")
    )
    data, offsets = Texts.of(strings)
    bucket_offsets = arrays.run_offsets(headers["bucket"])
    compress = zstandard.ZstdCompressor().compress

    def compress_blocks(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
        return pa.array(
            [compress(values[a:b].tobytes()) for a, b in pairwise(boundaries)],
            pa.binary(),
        )

    return pa.record_batch(
        {
            "bucket": headers["bucket"][bucket_offsets[:-1]].astype(np.int64),
            "heads": compress_blocks(headers, bucket_offsets),
            "texts": compress_blocks(data, offsets[bucket_offsets]),
        }
    )


def _deserialize_segments(blocks: pa.RecordBatch) -> _Segments:
    decompress = zstandard.ZstdDecompressor().decompress
    headers = np.frombuffer(
        b"".join(map(decompress, blocks["heads"].to_pylist())), _HEADER_DTYPE
    )
    data = np.frombuffer(
        b"".join(map(decompress, blocks["texts"].to_pylist())), np.uint8
    )
    return _Segments(
        headers, Texts(data, arrays.sizes_to_offsets(headers["size"])).to_arrow()
    )


def _iter_shards(segments: _Segments) -> Iterator[_Segments]:
    """Yield shards of complete minimiser groups, skipping minimisers that occur only once."""
    order = np.argsort(segments.heads["minimiser"])
    group_counts = np.diff(arrays.run_offsets(segments.heads["minimiser"][order]))
    order = order[
        np.repeat(group_counts > 1, group_counts) | segments.heads["echo"][order]
    ]
    group_offsets = arrays.run_offsets(segments.heads["minimiser"][order])
    group_bytes = arrays.segment_sums(segments.heads["size"][order] + 1, group_offsets)
    for start, end in arrays.iter_chunk_bounds(group_bytes, SHARD_BYTES):
        yield segments.take(order[group_offsets[start] : group_offsets[end]])


def _find_repeated_runs(shard: _Segments, strategy: WindowStrategy) -> np.ndarray:
    texts = Texts.of(shard.texts)
    units = strategy.units(texts)
    is_repeated = strategy.repeated(texts, units, strategy.length)
    starts, ends, offsets = Spans.marked(is_repeated, units.offsets)
    rows = arrays.parent_indices(np.diff(offsets))
    headers = shard.heads.take(rows)
    headers["first"] += starts - units.offsets[rows]
    headers["windows"] = ends - starts
    return headers


def _build_match_batch(
    heads: np.ndarray, texts: pa.Array | None = None
) -> pa.RecordBatch:
    columns = {
        name: heads[name].copy() for name in ("id", "digest", "first", "windows")
    }
    columns["text"] = pa.nulls(len(heads), pa.binary()) if texts is None else texts
    return pa.record_batch(columns)
