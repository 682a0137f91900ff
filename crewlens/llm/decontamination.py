"""Detect benchmark items in documents using size-partitioned MinHash containment search.

An item has very low Jaccard similarity with a long document that contains it, so no one signature
length suits all pairs. As in LSH Ensemble (Zhu et al.), items and documents are partitioned by
size, and each pair of partitions uses the length its worst case requires. Signatures use one
permutation hashing (Li, Owen and Zhang): the hash range is split into bins, each bin's minimum is
a signature value, and a single sort yields all lengths. A document and an item that share any
value form a candidate pair, which is verified by exact containment. Shingles common to many items,
such as those of a prompt template, are excluded from item signatures so that a document quoting
them does not become a candidate for all those items.

The index is broadcast in blocks of bounded size, so the search does not shuffle documents.
"""

import math
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from crewlens.llm import arrays
from crewlens.llm.characters import classify_bytes, is_leading_byte
from crewlens.llm.documents import select_id_and_text
from crewlens.llm.texts import (
    TokenSets,
    Spans,
    Texts,
    chunks,
    to_list_array,
    count_shared_tokens,
    build_shingle_sets,
)
from crewlens.llm.verdicts import fingerprint, drop_rejected
from crewlens.runtime.frames import union_by_name
from crewlens.runtime.scratch import materialize_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Accepted false negative rate: the chance a contained item shares no signature value with its document.
MISS_PROBABILITY = 1e-7
# Gives an index of about 80 MB per block.
SHINGLES_PER_BLOCK = 2_000_000
# Shingles found in more than this many items of a block count as common. Does not affect results.
COMMON_SHINGLE_THRESHOLD = 8
# Unicode character name prefixes for scripts written without spaces between words.
UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "BOPOMOFO",
    "YI ",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TAI ",
    "NEW TAI",
    "BALINESE",
    "JAVANESE",
)

_SEPARATOR, _LETTER, _UNSPACED = range(3)
_LEAKS_SCHEMA = "doc_id long, fingerprint long, item_id long, containment double"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Find pairs where a document contains at least `min_percent` of an item's distinct shingles.

    `benchmark` has `item_id` and `text`. Words are lowercased runs of letters and digits, so matching
    ignores case, punctuation and line breaks. In scripts without spaces, each letter is a word.
    Returns `doc_id`, the row's `fingerprint`, `item_id` and the exact `containment`.

    Null texts and texts without words never match. An item shorter than a shingle matches any
    document that contains its words consecutively. Items are deduplicated, documents are not, and
    IDs may be null. Other columns are ignored. Returns no pairs if either input is empty.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )

    def shingle_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            _, words = _tokenize(chunk["text"])
            widths = np.minimum(np.diff(words.offsets), shingle_words)
            for width in np.unique(widths[widths > 0]).tolist():
                sets = _build_shingle_sets(chunk["text"], width)
                tokens = to_list_array(sets.tokens.view(np.int64), sets.offsets)
                columns = {
                    "item_id": chunk["item_id"],
                    "width": widths,
                    "tokens": tokens,
                }
                yield pa.record_batch(columns).filter(widths == width)

    valid_text = make_valid_utf8("text").alias("text")
    items = benchmark.select(col("item_id").cast("long"), valid_text).distinct()
    items = materialize_table(
        items.mapInArrow(shingle_items, "item_id long, width long, tokens array<long>")
    )
    n_blocks = (
        items.agg(F.sum(size("tokens"))).first()[0] or 0
    ) // shingles_per_block + 1
    block_id = pmod(xxhash64("item_id", "tokens"), lit(n_blocks))
    doc_texts = select_id_and_text(docs, fingerprint("text")).withColumn(
        "text", valid_text
    )
    return union_by_name(
        _search_block(doc_texts, items.where(block_id == i).toArrow(), min_percent)
        for i in range(n_blocks)
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Summarize `find_leaks` results as one row per input row.

    Returns `doc_id`, `contaminated`, the sorted `item_ids` and the highest `containment` among
    them, which is 0 for a clean document.
    """
    leaks = find_leaks(docs, benchmark, **options).groupBy("doc_id", "fingerprint")
    leaks = leaks.agg(sort_array(collect_set("item_id")), F.max("containment"))
    leaks = leaks.toDF("leaked_id", "leaked", "item_ids", "containment")
    join_condition = col("doc_id").eqNullSafe(leaks.leaked_id) & (
        col("fingerprint") == leaks.leaked
    )
    joined = select_id_and_text(docs, fingerprint("text")).join(
        leaks, join_condition, "left"
    )
    return joined.select(
        "doc_id",
        col("leaked").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def remove_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` detects an item, preserving all columns."""
    return drop_rejected(docs, find_leaks(docs, benchmark, **options), "text")


def signature_bits(union_size: int, overlap: int) -> int:
    """Return log2 of the bin count that keeps the false negative rate within MISS_PROBABILITY."""
    for bits in range(1, 64):
        load_factor = union_size / 2**bits
        bin_min_probability = -math.expm1(-load_factor) / load_factor
        if (1 - bin_min_probability) ** overlap <= MISS_PROBABILITY:
            return bits
    return 64


def _classify_character(character: str) -> int:
    if not character.isalnum():
        return _SEPARATOR
    return (
        _UNSPACED
        if unicodedata.name(character, "").startswith(UNSPACED_SCRIPTS)
        else _LETTER
    )


def _tokenize(column: pa.Array) -> tuple[Texts, Spans]:
    texts = Texts.of(pc.utf8_lower(column))
    classes = classify_bytes(texts.data, _classify_character)
    is_unspaced = classes == _UNSPACED
    boundaries = (
        np.flatnonzero(
            (is_unspaced[:-1] | is_unspaced[1:]) & is_leading_byte(texts.data[1:])
        )
        + 1
    )
    words = Spans.marked(
        classes != _SEPARATOR, np.concatenate([texts.offsets, boundaries])
    )
    return texts, words._replace(offsets=words.offsets[: len(texts.offsets)])


def _build_shingle_sets(column: pa.Array, width: int) -> TokenSets:
    return build_shingle_sets(*_tokenize(column), width)


def _size_partitions(sets: TokenSets) -> np.ndarray:
    """Assign each set to the partition `p` for which 2 ** (p - 1) <= token count < 2 ** p."""
    return np.frexp(sets.sizes)[1]


def _is_bin_minimum(sets: TokenSets, bits: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens in each set's signature, using 2 ** `bits` bins per set."""
    is_minimum = arrays.run_start_mask(
        sets.tokens >> np.repeat((64 - bits).astype(np.uint64), sets.sizes)
    )
    is_minimum[sets.offsets[:-1][sets.sizes > 0]] = True
    return is_minimum


def _drop_common_shingles(
    items: TokenSets, min_percent: int
) -> tuple[TokenSets, np.ndarray]:
    """Return the items without common shingles, and the overlap each still requires to match.

    The most frequent shingles are dropped first, and always fewer than the item's required overlap.
    """
    _, inverse, counts = np.unique(
        items.tokens, return_inverse=True, return_counts=True
    )
    frequencies = counts[inverse]
    parents = arrays.parent_indices(items.sizes)
    ranks = np.empty(len(parents), np.int64)
    ranks[np.lexsort((-frequencies, parents))] = (
        np.arange(len(parents)) - items.offsets[parents] + 1
    )
    min_overlap = (items.sizes * min_percent + 99) // 100
    drop_mask = (frequencies > COMMON_SHINGLE_THRESHOLD) & (
        ranks < min_overlap[parents]
    )
    n_dropped = arrays.segment_sums(drop_mask, items.offsets)
    return (
        TokenSets(
            items.tokens[~drop_mask], arrays.sizes_to_offsets(items.sizes - n_dropped)
        ),
        min_overlap - n_dropped,
    )


def _build_lsh_ensemble(
    items: TokenSets, min_percent: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each item partition's signature bits per document partition and its inverted index.

    A longer signature contains all values of the shorter ones, so only the longest is stored.
    """
    items, min_overlap = _drop_common_shingles(items, min_percent)
    partitions = _size_partitions(items)
    parents = arrays.parent_indices(items.sizes)
    for partition in np.unique(partitions).tolist():
        in_partition = partitions == partition
        overlap = int(min_overlap[in_partition].min())
        bits = np.array(
            [
                signature_bits(2**doc_partition + 2**partition, overlap)
                for doc_partition in range(32)
            ]
        )
        positions = np.flatnonzero(
            in_partition[parents]
            & _is_bin_minimum(items, np.full(len(in_partition), bits[-1]))
        )
        positions = positions[np.argsort(items.tokens[positions])]
        posting_offsets = arrays.run_offsets(items.tokens[positions])
        index = arrays.SortedHashIndex.of(items.tokens[positions[posting_offsets[:-1]]])
        yield bits, *index, posting_offsets, parents[positions]


def _build_index(block: pa.Table, width: int, min_percent: int) -> tuple:
    """Return the IDs, shingle sets and LSH ensemble of the block's items with this shingle `width`."""
    block = block.filter(pc.equal(block["width"], width))
    tokens = block["tokens"].combine_chunks()
    sizes = tokens.value_lengths().to_numpy()
    item_sets = TokenSets(
        tokens.flatten().to_numpy().view(np.uint64), arrays.sizes_to_offsets(sizes)
    )
    return (
        block["item_id"].combine_chunks(),
        tuple(item_sets),
        list(_build_lsh_ensemble(item_sets, min_percent)),
    )


def _probe_index(
    docs: pa.RecordBatch, sets: TokenSets, index: tuple, min_percent: int
) -> Iterator[pa.RecordBatch]:
    item_ids, items, ensemble = index
    items = TokenSets(*items)
    item_sizes = items.sizes
    partitions = _size_partitions(sets)
    parents = arrays.parent_indices(sets.sizes)
    for bits, keys, directory, posting_offsets, postings in ensemble:
        in_signature = _is_bin_minimum(sets, bits[partitions])
        hits = arrays.SortedHashIndex(keys, directory).find(sets.tokens[in_signature])
        doc_idx, hits = parents[in_signature][hits >= 0], hits[hits >= 0]
        counts = posting_offsets[hits + 1] - posting_offsets[hits]
        item_idx = postings[arrays.concat_ranges(posting_offsets[hits], counts)]
        doc_idx, item_idx = np.divmod(
            np.unique(np.repeat(doc_idx, counts) << 32 | item_idx), 1 << 32
        )
        overlaps = np.array(
            [
                count_shared_tokens(items.at(i), sets.at(d))
                for d, i in zip(doc_idx, item_idx)
            ]
        )
        columns = {
            "doc_id": docs["doc_id"].take(doc_idx),
            "fingerprint": docs["fingerprint"].take(doc_idx),
            "item_id": item_ids.take(item_idx),
            "containment": overlaps / item_sizes[item_idx],
        }
        yield pa.record_batch(columns).filter(
            100 * overlaps >= min_percent * item_sizes[item_idx]
        )


def _search_block(docs: DataFrame, block: pa.Table, min_percent: int) -> DataFrame:
    widths = block["width"].unique().to_pylist()
    indexes = {width: _build_index(block, width, min_percent) for width in widths}
    broadcast_indexes = docs.sparkSession.sparkContext.broadcast(indexes)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts, words = _tokenize(chunk["text"])
            for width, index in broadcast_indexes.value.items():
                yield from _probe_index(
                    chunk, build_shingle_sets(texts, words, width), index, min_percent
                )

    return docs.mapInArrow(probe, _LEAKS_SCHEMA)
