"""Test BPE encoding and decoding against the `tokenizers` library."""

import os
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crewlens.llm import bpe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents_df,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003'aAé1²!\u088f😀\x00",
    "'s",
    "'ll",
    "re",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=40
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.load_vocabulary(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    )


@settings(deadline=None, database=None, max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=12))
def test_token_ids_match_reference_tokenizer(vocabulary, library, texts):
    (ids,) = bpe.encode_columns([pa.array(texts)], vocabulary)
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert bpe.decode_column(ids, vocabulary.token_bytes).to_pylist() == texts


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, library, packed):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 50_001,
        " " * 9000,
        generate_text(random.Random(1), 120_000),
        "one",
    ]
    rows = [(i % 9 or None, text) for i, text in enumerate(texts)]
    docs = make_documents_df(spark, rows, token_ids=["stale"] * len(rows))
    result = bpe.decode(bpe.encode(docs, vocabulary, packed), vocabulary)
    assert sorted(result.columns) == sorted(docs.columns)

    def unpack_ids(ids):
        return struct.unpack(f"<{len(ids) // 4}I", ids) if packed else tuple(ids)

    actual = Counter(
        (row.doc_id, unpack_ids(row.token_ids), row.text) for row in result.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(library.encode(text or "").ids), text or "")
        for doc_id, text in rows
    )


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary, library):
    ids = [[127], [10**6, 64], None, [None, -1, 65]]
    tokens = spark.createDataFrame(
        [(token_ids,) for token_ids in ids], "token_ids array<int>"
    )
    expected = [library.decode(ids[0]), library.decode(ids[1]), "", "b"]
    assert collect_multiset(bpe.decode(tokens, vocabulary), "text") == Counter(
        zip(expected)
    )


def test_empty_input_returns_no_tokens(spark, vocabulary):
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
