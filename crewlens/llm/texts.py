"""Process Arrow text columns as flat bytes, words and shingles, without per-word Python objects."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crewlens.llm import arrays

# Intermediate arrays are about 50 times the size of the text, so this limits memory per task.
CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 32


class Spans(NamedTuple):
    """Ranges within a batch of texts; `offsets[i]:offsets[i + 1]` selects those of text `i`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def marked(cls, mask: np.ndarray, boundaries: np.ndarray) -> Self:
        """Build spans from the maximal runs of True in `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[boundaries] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return cls(starts, ends, np.searchsorted(starts, boundaries))


class TokenSets(NamedTuple):
    """One sorted set of 64-bit tokens per text."""

    tokens: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def at(self, row: int) -> np.ndarray:
        return self.tokens[self.offsets[row] : self.offsets[row + 1]]


class Texts(NamedTuple):
    """A batch of texts stored as concatenated UTF-8 bytes."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self.offsets) - 1, buffers)

    def words(self) -> Spans:
        """Return the spans of words split on ASCII whitespace."""
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        return Spans.marked(~is_whitespace, self.offsets)

    def strings(self, spans: Spans) -> pa.StringArray:
        """Extract the text of each span."""
        sizes = spans.ends - spans.starts
        data = self.data[arrays.concat_ranges(spans.starts, sizes)]
        return Texts(data, arrays.sizes_to_offsets(sizes)).to_arrow(pa.string())

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,)).copy()

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte range."""
        blocks, sizes = self.octets(), ends - starts
        hashes = arrays.mix64(sizes.astype(np.uint64))
        pending = np.arange(len(sizes))
        for offset in range(0, _LONG_SPAN_THRESHOLD, 8):
            remaining = sizes[pending] - offset
            block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = arrays.mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : ends[span]]
            )
        return hashes


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `limit` bytes in `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in arrays.iter_chunk_bounds(sizes, limit):
            yield batch.slice(start, end - start)
    # Workers are reused and would otherwise retain the peak memory of earlier tasks.
    pa.default_memory_pool().release_unused()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_shingle_sets(
    texts: Texts,
    words: Spans,
    width: int,
    token_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> TokenSets:
    """Build the set of hashed `width`-word shingles for each text.

    A shorter text yields one shingle, and a text with no words yields none. `token_fn` optionally
    maps the shingles' hashes and byte lengths to tokens with a different sort order.
    """
    n_words = np.diff(words.offsets)
    padded_offsets = arrays.sizes_to_offsets(np.maximum(n_words, width))
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    positions = arrays.concat_ranges(padded_offsets[:-1], n_words)
    starts = arrays.concat_ranges(padded_offsets[:-1], n_shingles)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[positions] = texts.hashes(words.starts, words.ends)
    tokens = arrays.gram_hashes(hashes, width)[starts]
    if token_fn:
        lengths = np.zeros(padded_offsets[-1], np.int64)
        lengths[positions] = words.ends - words.starts
        prefix_sums = arrays.sizes_to_offsets(lengths)
        tokens = token_fn(tokens, prefix_sums[starts + width] - prefix_sums[starts])
    offsets = arrays.sizes_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    distinct = arrays.run_start_mask(tokens)
    distinct[offsets[:-1][n_shingles > 0]] = True
    return TokenSets(
        tokens[distinct],
        arrays.sizes_to_offsets(arrays.segment_sums(distinct, offsets)),
    )


def count_shared_tokens(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty token sets."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
