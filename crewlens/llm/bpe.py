"""Byte-level BPE encoding with a pair occurrence index, and decoding.

Each task pre-tokenizes its texts into pieces (roughly words) and deduplicates them. An index holds
all positions of every adjacent pair that has a merge rank. Pending merges are applied in
ascending rank order, each to all its positions at once, and the index is updated only for the
pairs that a merge creates. No shuffle is required.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, StructType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from crewlens.llm import arrays
from crewlens.llm.characters import classify_bytes, is_leading_byte
from crewlens.llm.texts import Texts, chunks, to_list_array
from crewlens.runtime import files
from crewlens.schemas import INT, STRING

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Target number of text bytes covered by one pair index.
INDEX_CHUNK_BYTES = 4 << 20

# Components of the byte-level pre-tokenizer regex: character classes and English contractions.
CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_SPACE_CLASS = 0
_NO_TOKEN = -1


class Vocabulary(NamedTuple):
    """A byte-level BPE model stored as arrays."""

    byte_ids: np.ndarray
    # The (left, right, merged) token ids, indexed by rank.
    merges: np.ndarray
    # Sorted mergeable pairs, packed as `left << 32 | right`, and their ranks.
    pairs: np.ndarray
    ranks: np.ndarray
    added: dict[bytes, int]
    token_bytes: pa.BinaryArray


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a `tokenizer.json` from any file system, by default from TOKENIZER_DIR."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
    )
    if (content := files.read_text(spark, path)) is None:
        raise FileNotFoundError(path)
    config = json.loads(content)
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}

    ids = config["model"]["vocab"]
    raw_merges = config["model"]["merges"]
    token_pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in token_pairs]
    )
    pairs = merges[:, 0] << 32 | merges[:, 1]
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token)) for token, token_id in ids.items()
    }
    id_to_bytes |= {token_id: token for token, token_id in added_tokens.items()}
    return Vocabulary(
        byte_ids=np.array(
            [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        ),
        merges=merges,
        pairs=np.sort(pairs),
        ranks=np.argsort(pairs),
        added=added_tokens,
        token_bytes=pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        ),
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False, verify: bool = False
) -> DataFrame:
    """Replace the `text` column with `token_ids`, matching the tokenizers library's encoding.

    Special tokens are not inserted, but any that appear literally in a text map to their ids. Ids
    are an array or, with `packed`, little-endian 32-bit integers as in training files. `verify`
    decodes them in the same task and adds `round_trips`: whether the result equals the input text.

    Null or empty texts produce no tokens, and texts are never truncated. Rows are encoded
    independently, so duplicates are preserved and empty input returns no rows. Other columns are
    kept unless their name collides with an output column.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Vocabulary(*broadcast_vocab.value)
        for index_chunk in chunks(batches, limit=INDEX_CHUNK_BYTES):
            sub_batches = list(chunks([index_chunk]))
            for batch, ids in zip(
                sub_batches,
                encode_columns([batch["text"] for batch in sub_batches], model),
            ):
                batch = batch.append_column(
                    "token_ids", _pack_token_ids(ids) if packed else ids
                )
                if verify:
                    decoded = decode_column(ids, model.token_bytes)
                    batch = batch.append_column(
                        "round_trips", pc.equal(decoded, batch["text"])
                    )
                yield batch.drop_columns("text")

    new_fields = StructType().add(
        "token_ids", BinaryType() if packed else ArrayType(INT)
    )
    if verify:
        new_fields.add("round_trips", BooleanType())
    text = make_valid_utf8(coalesce("text", lit("")))
    input_df = docs.drop(*new_fields.names).withColumn("text", text)
    return input_df.mapInArrow(
        encode_batches, StructType([*input_df.drop("text").schema, *new_fields])
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` (array or packed) into a `text` column, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 bytes become
    U+FFFD. All rows and other columns are kept; an existing `text` column is replaced.
    """
    broadcast_token_bytes = tokens.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"]
            ids = ids if pa.types.is_list(ids.type) else _unpack_token_ids(ids)
            for start, end in arrays.iter_chunk_bounds(
                ids.value_lengths().fill_null(0).to_numpy(), 1 << 20
            ):
                texts = decode_column(ids[start:end], broadcast_token_bytes.value)
                yield batch[start:end].append_column("text", texts)

    input_df = tokens.drop("text")
    return input_df.mapInArrow(
        decode_batches, StructType([*input_df.schema]).add("text", STRING)
    )


def encode_columns(
    columns: list[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    """Yield the token ids of each text column, using one index over their distinct pieces."""
    pieces, column_offsets = zip(
        *(_split(Texts.of(column), vocabulary.added) for column in columns)
    )
    dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
    ids, offsets = _apply_merges(dict_encoded.dictionary, vocabulary)
    sizes = np.diff(offsets)
    codes = dict_encoded.indices.to_numpy()
    for text_offsets in column_offsets:
        column_codes, codes = np.split(codes, [text_offsets[-1]])
        tokens = ids[arrays.concat_ranges(offsets[column_codes], sizes[column_codes])]
        yield to_list_array(
            tokens, arrays.sizes_to_offsets(sizes[column_codes])[text_offsets]
        )


def decode_column(ids: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.StringArray:
    """Decode each list of token ids to a string."""
    flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
    unknown_id = len(token_bytes) - 1
    flat_ids = np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    data, offsets = Texts.of(token_bytes.take(flat_ids))
    bounds = offsets[
        arrays.sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ].tolist()
    return pa.array(
        [str(data[a:b], "utf-8", "replace") for a, b in pairwise(bounds)], pa.string()
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(name) for name in unsupported_options)
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_token_flags
        )
    )


def _classify_characters(data: np.ndarray) -> np.ndarray:
    # Character classes vary by Unicode version, so use the tokenizer's own regex engine.
    splitters = [Split(Regex(pattern), "removed") for pattern in CLASS_PATTERNS]

    def classify_char(char: str) -> int:
        unmatched = [bool(splitter.pre_tokenize_str(char)) for splitter in splitters]
        return [*unmatched, False].index(False)

    return classify_bytes(data, classify_char)


def _split(
    texts: Texts, added_tokens: dict[bytes, int]
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the pre-tokenized pieces, which merges cannot cross, and each text's piece offset."""
    data = texts.data
    classes = _classify_characters(texts.data)
    added_pattern = re.compile(
        b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
    )
    text_bounds = pairwise(texts.offsets.tolist()) if added_tokens else []
    added_spans = [
        match.span()
        for a, b in text_bounds
        for match in added_pattern.finditer(data, a, b)
    ]
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[
        [*texts.offsets, *(offset for span in added_spans for offset in span)]
    ] = True
    is_start = is_boundary.copy()
    is_start[: len(data)] |= arrays.run_start_mask(classes)

    # The last whitespace character before a piece prefixes it if a space, else is its own piece.
    space_ends = (
        np.flatnonzero((classes[:-1] == _SPACE_CLASS) & (classes[1:] != _SPACE_CLASS))
        + 1
    )
    space_ends = space_ends[~is_boundary[space_ends]]
    last_space = space_ends - 1
    while not (is_leading := is_leading_byte(data[last_space])).all():
        last_space -= ~is_leading
    is_start[last_space], is_start[space_ends] = True, data[last_space] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[: len(data)])
    for contraction in CONTRACTIONS:
        positions = apostrophes
        for i in range(1, len(contraction)):
            positions = positions[~is_boundary[positions + i]]
            positions = positions[data[positions + i] == contraction[i]]
        is_start[positions + 1], is_start[positions + len(contraction)] = False, True
    for start, end in added_spans:
        is_start[start + 1 : end] = False
    piece_offsets = np.flatnonzero(is_start)
    return Texts(data, piece_offsets).to_arrow(), np.searchsorted(
        piece_offsets, texts.offsets
    )


def _apply_merges(
    pieces: pa.BinaryArray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the flat token ids and each piece's offset into them."""
    data, offsets = Texts.of(pieces)
    # Each piece is a doubly linked list whose ends point to a shared sentinel in the last position.
    symbols = np.append(vocabulary.byte_ids[data], _NO_TOKEN)
    next_pos = np.arange(1, len(data) + 2)
    prev_pos = np.arange(-1, len(data))
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[-1] = len(data)
    for token, token_id in vocabulary.added.items():
        if (piece_index := pieces.index(token).as_py()) >= 0:
            symbols[offsets[piece_index] : offsets[piece_index + 1]] = _NO_TOKEN
            symbols[offsets[piece_index]] = token_id

    occurrences: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def index_pairs(positions: np.ndarray) -> None:
        pairs = symbols[positions] << 32 | symbols[next_pos[positions]]
        pair_indices = vocabulary.pairs.searchsorted(pairs)
        mergeable = vocabulary.pairs.take(pair_indices, mode="clip") == pairs
        entries = np.sort(
            vocabulary.ranks[pair_indices[mergeable]] << 32 | positions[mergeable]
        )
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        bounds = arrays.run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if rank not in occurrences:
                heapq.heappush(rank_heap, rank)
            occurrences.setdefault(rank, []).append(positions[start:end])

    index_pairs(np.arange(len(data)))
    while rank_heap:
        rank = heapq.heappop(rank_heap)
        left, right, merged = vocabulary.merges[rank].tolist()
        left_pos = np.concatenate(occurrences.pop(rank))
        left_pos = left_pos[
            (symbols[left_pos] == left) & (symbols[next_pos[left_pos]] == right)
        ]
        if not len(left_pos):
            continue
        if left == right:
            left_pos = _select_non_overlapping_pairs(np.unique(left_pos), next_pos)
        right_pos = next_pos[left_pos]
        symbols[left_pos], symbols[right_pos] = merged, _NO_TOKEN
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[left_pos]] = left_pos
        index_pairs(np.concatenate([prev_pos[left_pos], left_pos]))
    is_token = symbols[:-1] != _NO_TOKEN
    return symbols[:-1][is_token].astype(np.int32), arrays.sizes_to_offsets(
        arrays.segment_sums(is_token, offsets)
    )


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select non-overlapping pairs from left to right within each run of a repeated symbol."""
    indices = np.arange(len(positions))
    is_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_start)) % 2 == 0]


def _pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    values = ids.values.to_numpy().astype("<u4").view(np.uint8)
    return Texts(values, 4 * ids.offsets.to_numpy()).to_arrow()


def _unpack_token_ids(column: pa.BinaryArray) -> pa.ListArray:
    data, offsets = Texts.of(column)
    return to_list_array(data.view("<i4"), offsets // 4)
