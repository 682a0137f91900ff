"""Test containment search against a brute-force comparison of all document-item pairs."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crewlens.llm import decontamination
from crewlens.llm.decontamination import (
    flag_contamination,
    find_leaks,
    signature_bits,
    remove_contaminated_docs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    apply_random_edits,
    make_documents_df,
    generate_text,
)


def shingles(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def all_shingles(text):
    return set().union(*(shingles(text, width) for width in range(1, 6)))


def brute_force_overlaps(rows, items):
    item_sets = [
        (item_id, item_shingles)
        for item_id, text in set(items)
        if (item_shingles := shingles(text))
    ]
    return Counter(
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, all_shingles(text)) for doc_id, text in rows
        )
        for item_id, item_shingles in item_sets
        if 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles)
    )


def make_items_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("shingles_per_block", [10**6, 700])
def test_leaks_match_brute_force(spark, shingles_per_block):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, rng.choice([5, 6, 14, 40, 90]), 5000))
        for item_id in range(40)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, items[3][1]),
        (8, items[4][1]),
        (8, items[4][1]),
    ]
    for doc_id in range(10, 160):
        leaked_text = apply_random_edits(
            rng, rng.choice(items)[1], rng.choice([0, 0, 1, 3])
        )
        leaked_text = (
            leaked_text.upper().replace(" ", "!\n") if doc_id % 5 == 0 else leaked_text
        )
        n_prefix_words = 60_000 if doc_id % 50 == 0 else rng.choice([0, 30, 900])
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, n_prefix_words)} {leaked_text} {generate_text(rng, 10)}",
            )
        )
    items += [items[0], (50, None), (51, ""), (52, "zwei wörter"), (None, items[1][1])]

    expected = brute_force_overlaps(rows, items)
    leaks = find_leaks(
        make_documents_df(spark, rows),
        make_items_df(spark, items),
        5,
        80,
        shingles_per_block,
    )
    assert collect_multiset(leaks, "doc_id", "item_id", "containment") == expected
    assert any(containment < 1 for *_, containment in expected)


def test_leaks_with_shared_template_match_brute_force(spark):
    rng = random.Random(2)
    template = generate_text(rng, 24, 5000)
    items = [
        (item_id, f"{template} {generate_text(rng, 1 + item_id % 30, 5000)}")
        for item_id in range(120)
    ]
    rows = [(-1, template)]
    for item_id, text in items:
        item_prefix = " ".join(text.split()[: rng.randint(24, len(text.split()))])
        rows.append(
            (
                item_id,
                f"{generate_text(rng, rng.choice([0, 3000]))} {item_prefix} {generate_text(rng, 10)}",
            )
        )
    expected = brute_force_overlaps(rows, items)
    leaks = find_leaks(make_documents_df(spark, rows), make_items_df(spark, items))
    assert collect_multiset(leaks, "doc_id", "item_id", "containment") == expected
    assert any(containment == 0.8 for *_, containment in expected)


def test_finds_short_items_in_longer_documents(spark):
    rng = random.Random(4)
    items = [
        (item_id, generate_text(rng, 1 + item_id % 6, 5000)) for item_id in range(24)
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS, 100)]
    for item_id, text in items:
        rows.append(
            (
                item_id,
                f"{generate_text(rng, rng.choice([1, 30, 9000]))} {text} {generate_text(rng, 3)}",
            )
        )
    expected = brute_force_overlaps(rows, items)
    leaks = find_leaks(make_documents_df(spark, rows), make_items_df(spark, items))
    assert collect_multiset(leaks, "doc_id", "item_id", "containment") == expected
    assert all((item_id, item_id, 1.0) in expected for item_id, _ in items)


def test_finds_items_in_text_without_word_separators(spark):
    # Synthetic questions and sentences written for this test.
    items = [(1, "世界上最高的山是哪一座"), (2, "ภูเขาลูกไหนสูงที่สุด"), (3, "Tower 7")]
    rows = [(1, f"老师问{items[0][1]}呢"), (2, f"ครูถามว่า{items[1][1]}ในโลก")]
    rows += [(3, "これはtower 7です"), (4, "世界上最长的河"), (5, "watchtower 7")]
    leaks = find_leaks(make_documents_df(spark, rows), make_items_df(spark, items))
    expected = Counter((item_id, item_id, 1.0) for item_id, _ in items)
    assert collect_multiset(leaks, "doc_id", "item_id", "containment") == expected


def test_posting_lists_stay_bounded_with_shared_template():
    rng = random.Random(3)
    template = generate_text(rng, 24, 5000)
    texts = pa.array([f"{template} {generate_text(rng, 10, 5000)}" for _ in range(500)])
    for *_, posting_offsets, _ in decontamination._build_lsh_ensemble(
        decontamination._build_shingle_sets(texts, 5), 80
    ):
        assert (
            np.diff(posting_offsets).max() <= decontamination.COMMON_SHINGLE_THRESHOLD
        )


def test_removes_only_contaminated_rows_when_ids_are_duplicated(spark):
    item = "what is the tallest tower in the land"
    rows = [(1, f"Quiz: {item}?"), (1, "clean"), (None, item), (None, None)]
    docs = make_documents_df(spark, rows)
    items = make_items_df(spark, [(7, item)])
    clean_docs = remove_contaminated_docs(docs, items)
    assert clean_docs.columns == docs.columns
    assert collect_multiset(clean_docs, "doc_id", "text") == Counter([rows[1], rows[3]])
    result_rows = flag_contamination(docs, items).collect()
    flags = [(row.doc_id, row.contaminated, *row.item_ids) for row in result_rows]
    assert Counter(flags) == Counter(
        [(1, True, 7), (1, False), (None, True, 7), (None, False)]
    )


def test_empty_input_returns_no_leaks(spark):
    rows = [(1, "a b c d e")]
    assert find_leaks(
        make_documents_df(spark, rows), make_items_df(spark, [])
    ).isEmpty()
    assert find_leaks(
        make_documents_df(spark, []), make_items_df(spark, rows)
    ).isEmpty()


def test_signature_bits_increase_with_doc_size_and_decrease_with_item_size():
    assert (
        signature_bits(1000, 200)
        < signature_bits(1000, 10)
        < signature_bits(100_000, 10)
    )
