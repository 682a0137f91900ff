"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from crewlens.llm import jaccard_join
from crewlens.llm.jaccard_join import keep_one_per_group, find_near_duplicate_groups
from tests.llm.corpora import (
    collect_multiset,
    apply_random_edits,
    make_documents_df,
    generate_text,
    generate_corpus_rows,
)


def brute_force_components(rows, width, percent):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width, 0) + 1)
        return {tuple(words[i : i + width]) for i in starts} - {()}

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        is_similar = left and 100 * len(left & right) >= percent * len(left | right)
        if is_similar and None not in (left_id, right_id):
            low, high = sorted([component_ids[left_id], component_ids[right_id]])
            component_ids = {
                doc_id: low if root == high else root
                for doc_id, root in component_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def assert_matches_brute_force(spark, rows, width, percent, **options):
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), width, percent, **options
    )
    assert collect_multiset(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(rows, width, percent)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 40)])
def test_groups_match_brute_force(spark, width, percent):
    assert_matches_brute_force(spark, generate_corpus_rows(percent), width, percent)


def test_splitting_large_near_duplicate_group_preserves_links(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(jaccard_join, "SAMPLE_FRACTION", 0.5)
    rng = random.Random(1)
    text = generate_text(rng, 160)
    rows = [
        (doc_id, apply_random_edits(rng, text, rng.randint(1, 4)))
        for doc_id in range(300)
    ]
    assert_matches_brute_force(spark, rows, 4, 85, block_bytes=20_000)


def test_links_are_counted_exactly_across_blocks(spark):
    rng = random.Random(5)
    texts = [generate_text(rng, n_words, 10**6) for n_words in (64, 130)]
    texts = [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 8)) for _ in range(90)
    ] + ["", "alone"]
    word_sets = [set(text.split()) for text in texts]
    link_counts = [
        sum(100 * len(a & b) >= 85 * len(a | b) for b in word_sets) - 1
        for a in word_sets
    ]
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, list(enumerate(texts))), 1, 85, 9000, count_links=True
    )
    assert collect_multiset(result_df, "doc_id", "n_links") == Counter(
        enumerate(link_counts)
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(20)]
    long_text = generate_text(random.Random(2), 120_000, vocabulary=10**6)
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    rows += [
        (4, long_text),
        (5, f"{long_text} end"),
        (6, long_text[: len(long_text) // 2]),
    ]
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), 1, 85
    ).select("doc_id", "component_id")
    assert dict(result_df.collect()) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6}


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(2, "a b"), (1, "A  B"), (1, "A  B"), (3, None), (4, None), (None, "a b")]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = keep_one_per_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(rows[2:])


def test_empty_input_returns_no_groups(spark):
    assert_matches_brute_force(spark, [], 4, 85)
