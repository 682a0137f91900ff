"""Tests for word- and byte-level substring deduplication against brute-force window counts."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewlens.llm import burrows_wheeler, minimisers
from crewlens.llm.substring_dedup import remove_repeated_passages
from crewlens.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    generate_text,
    generate_corpus_rows,
)


def build_removal_masks(sequences, length):
    windows_per_sequence = [
        [sequence[i : i + length] for i in range(len(sequence) - length + 1)]
        for sequence in sequences
    ]
    counts = Counter(window for windows in windows_per_sequence for window in windows)
    for sequence, windows in zip(sequences, windows_per_sequence):
        mask = [False] * len(sequence)
        for i, window in enumerate(windows):
            if counts[window] > 1:
                mask[i : i + length] = [True] * length
        yield [
            token for token, is_removed in zip(sequence, mask) if not is_removed
        ], mask


def assert_word_deduplication(spark, rows, length, **options):
    removals = build_removal_masks(
        [tuple((text or "").encode().split()) for _, text in rows], length
    )
    expected = Counter(
        (row[0], b" ".join(retained_words).decode(), len(mask), sum(mask))
        for row, (retained_words, mask) in zip(rows, removals)
    )
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), length, **options
    )
    assert (
        collect_multiset(result_df, "doc_id", "text", "n_words", "n_removed")
        == expected
    )


def assert_byte_deduplication(spark, rows, length, **options):
    removals = build_removal_masks([(text or "").encode() for _, text in rows], length)
    expected = Counter(
        (
            row[0],
            bytes(retained_bytes),
            len(mask),
            sum(mask),
            sum(is_removed for is_removed, _ in groupby(mask)),
        )
        for row, (retained_bytes, mask) in zip(rows, removals)
    )
    result_df = remove_repeated_bytes(make_documents_df(spark, rows), length, **options)
    assert (
        collect_multiset(
            result_df, "doc_id", "kept", "n_bytes", "n_removed", F.size("removed")
        )
        == expected
    )


@pytest.mark.parametrize("length", [1, 7, 35])
def test_word_deduplication_matches_brute_force(spark, length):
    assert_word_deduplication(spark, generate_corpus_rows(length), length)


@pytest.mark.parametrize("length", [5, 40, 400])
def test_byte_deduplication_matches_brute_force(spark, length):
    assert_byte_deduplication(spark, generate_corpus_rows(length), length)


def test_splitting_oversized_minimiser_groups_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(minimisers, "HELD_BYTES", 1)
    assert_word_deduplication(spark, generate_corpus_rows(2), 35, max_group_bytes=500)
    assert_byte_deduplication(
        spark, generate_corpus_rows(3, n_originals=10), 100, max_group_bytes=400
    )


def test_very_long_and_periodic_texts(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 120)
    rows = [
        (1, f"{passage} {generate_text(rng, 130_000)} {passage}"),
        (2, "ab " * 40_000),
        (3, "z" * 9000),
    ]
    assert_word_deduplication(spark, rows, 35)
    assert_byte_deduplication(spark, rows, 400)


def test_matches_can_overlap_but_cannot_span_documents(spark):
    rows = [
        (1, "a" * 400),
        (2, "b" * 401),
        (3, "c" * 300),
        (4, "c" * 300),
        (5, "c" * 300),
    ]
    result_df = remove_repeated_bytes(make_documents_df(spark, rows))
    assert dict(result_df.select("doc_id", "n_removed").collect()) == {
        1: 0,
        2: 401,
        3: 0,
        4: 0,
        5: 0,
    }


def test_single_byte_runs_of_varying_length_fit_in_one_shard(spark):
    result_df = remove_repeated_bytes(
        make_documents_df(spark, [(size, "-" * size) for size in range(400, 3000)])
    )
    assert collect_multiset(result_df, "kept") == {(b"",): 2600}


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_word_deduplication(spark, rows, 35)
    assert_byte_deduplication(spark, rows, 400)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=80), st.integers(1, 9))
def test_suffix_and_lcp_arrays_match_brute_force(symbols, limit):
    symbols = [*symbols, burrows_wheeler.SEPARATOR]
    text = np.array(symbols, np.uint16)
    suffix_array = burrows_wheeler.build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    prefixes = [
        symbols[start : symbols.index(0, start)][:limit] for start in suffix_array
    ]
    expected = [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
        0,
    ]
    assert (
        burrows_wheeler.build_lcp_array(text[suffix_array - 1], limit).tolist()
        == expected
    )
