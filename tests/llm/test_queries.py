"""Tests for the corpus queries against reference implementations on the sample documents."""

import os
import re
import struct
from hashlib import sha256
from itertools import groupby, permutations

import pytest
from tokenizers import Tokenizer

from crewlens.llm import bpe, queries
from tests.llm.test_jaccard_join import brute_force_components
from tests.llm.test_pii import REFERENCE_PATTERNS
from tests.llm.test_quality import reference_metrics
from tests.llm.test_repeats import build_removal_masks
from tests.support import assert_rows, read_rows


def sha256_hex(data):
    return sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(small_data):
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(small_data, "documents")
    }


def test_near_duplicate_groups(spark, small_data, texts):
    result_df = queries.near_duplicate_groups(spark, small_data).drop(
        "copy_of", "n_links"
    )
    assert_rows(result_df, brute_force_components(texts.items(), 4, 85))


def test_near_duplicate_groups_count_every_link(spark, small_data, texts):
    def build_shingles(text):
        words = text.encode().lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(len(words) - 4, 0) + 1)} - {
            ()
        }

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    link_counts = dict.fromkeys(texts, 0)
    for (doc_id, left), (_, right) in permutations(shingle_sets.items(), 2):
        link_counts[doc_id] += bool(left) and 100 * len(left & right) >= 85 * len(
            left | right
        )
    result_df = queries.near_duplicate_groups(spark, small_data)
    assert_rows(result_df.select("doc_id", "n_links"), list(link_counts.items()))
    assert any(link_counts.values())


def test_repeated_passages(spark, small_data, texts):
    removals = build_removal_masks(
        [tuple(text.encode().split()) for text in texts.values()], 35
    )
    expected = [
        (doc_id, len(mask), sum(mask), sha256_hex(b" ".join(retained_words)))
        for doc_id, (retained_words, mask) in zip(texts, removals)
    ]
    assert_rows(queries.repeated_passages(spark, small_data), expected)


def test_repeated_bytes(spark, small_data, texts):
    removals = build_removal_masks([text.encode() for text in texts.values()], 400)
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            sum(is_removed for is_removed, _ in groupby(mask)),
            sha256_hex(bytes(retained_bytes)),
        )
        for doc_id, (retained_bytes, mask) in zip(texts, removals)
    ]
    assert_rows(queries.repeated_bytes(spark, small_data), expected)


def test_personal_data_spans(spark, small_data, texts):
    rows = queries.personal_data_spans(spark, small_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, texts[row[0]])
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        ]
        base_spans = sum(spans_by_kind, [])
        assert row[1:6] == (
            *map(len, spans_by_kind),
            sha256_hex(",".join(base_spans).encode()),
        )
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans


def test_token_digests(spark, small_data, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    )

    def compute_digests(token_ids):
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            sha256_hex(packed),
            sha256_hex(tokenizer.decode(token_ids, False).encode()),
        )

    expected = [
        (doc_id, *compute_digests(tokenizer.encode(text).ids))
        for doc_id, text in texts.items()
    ]
    assert_rows(queries.token_digests(spark, small_data), expected)


def test_quality_verdicts(spark, small_data, texts):
    result_df = queries.quality_verdicts(spark, small_data)
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in texts.items()]
    assert_rows(result_df.select(result_df.columns[:7]), expected)
