"""Find long repeated substrings within a text shard using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed in order of increasing length (Beller, Gog,
Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler
transform"). The search stops at the target length: any unresolved LCP is at least that long.
"""

import numpy as np

from crewlens.llm import arrays
from crewlens.llm.texts import Texts

SEPARATOR = 0
# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 1
_SYMBOL_BITS = 9
_INITIAL_PREFIX_LENGTH = 4


def find_repeat_starts(texts: Texts, length: int) -> np.ndarray:
    """Mark each byte that starts a repeated `length`-byte substring contained in a single text."""
    symbols = np.insert(texts.data.astype(np.uint16) + 1, texts.offsets[1:], SEPARATOR)
    suffixes = build_suffix_array(symbols)
    matches_previous = build_lcp_array(symbols[suffixes - 1], length) == length
    is_repeat = np.empty(len(symbols), bool)
    is_repeat[suffixes] = matches_previous[:-1] | matches_previous[1:]
    return is_repeat[symbols != SEPARATOR]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
    padded = np.pad(symbols.astype(np.int64) + 1, (0, _INITIAL_PREFIX_LENGTH))
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_PREFIX_LENGTH):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    tied = np.arange(size)
    rows = np.arange(size)
    prefix_length = _INITIAL_PREFIX_LENGTH
    while len(tied):
        keys = keys << _POSITION_BITS | tied
        keys.sort()
        suffixes[rows] = tied = keys & MAX_SYMBOLS
        is_start = arrays.run_start_mask(keys >> _POSITION_BITS)
        ranks[tied] = group_ranks = np.maximum.accumulate(rows * is_start) + 1
        unresolved = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        tied, rows = tied[unresolved], rows[unresolved]
        keys = group_ranks[unresolved] << _POSITION_BITS | ranks.take(
            tied + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffixes


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `limit`.

    Separators never match, and a trailing 0 is appended. The queue holds the intervals of rows
    whose suffixes share a prefix of `length` symbols. Each is extended backwards by every symbol
    that precedes it, and is kept only if the LCP value at its end boundary is not yet set.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable")
    first_column = bwt[sort_order]
    is_start = arrays.run_start_mask(first_column) | (first_column == SEPARATOR)
    # For each row: its last-to-first (LF) mapping, and the previous and next rows with its symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[sort_order] = np.arange(size)
    prev_occurrence[sort_order] = np.where(is_start, -1, np.roll(sort_order, 1))
    next_occurrence[sort_order] = np.where(
        np.roll(is_start, -1), size, np.roll(sort_order, -1)
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[0] = 0
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], size)
    for length in range(limit):
        is_unset = lcp.take(ends) == limit
        starts, ends = starts[is_unset], ends[is_unset]
        if not len(ends):
            break
        lcp[ends] = length
        sizes = ends - starts
        rows = arrays.concat_ranges(starts, sizes)
        first_rows = rows.compress(prev_occurrence.take(rows) < starts.repeat(sizes))
        last_rows = rows.compress(next_occurrence.take(rows) >= ends.repeat(sizes))
        # The new intervals are disjoint, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
    return lcp
