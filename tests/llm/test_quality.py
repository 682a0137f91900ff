"""Tests for quality filtering against reference metrics, a reference Kneser-Ney model and labels."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from crewlens.llm import costs, kneser_ney
from crewlens.llm.quality import COUNT_COLUMNS, assess_quality, without_low_quality
from crewlens.llm.queries import read_corpus_table
from crewlens.llm.texts import Texts
from tests.llm.corpora import (
    collect_multiset,
    apply_random_edits,
    make_documents_df,
    generate_text,
    generate_corpus_rows,
)


def reference_metrics(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        len(re.findall(rb"[#*$%&|<>]", data)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def build_reference_model(ngrams, order):
    counts = {order: Counter(ngrams)}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for length, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        discounts[length] = [0, 0.5, 1.0, 1.5]
        for k in (1, 2, 3):
            d = (
                n[k]
                and n[1]
                and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            )
            if 0 < d < k:
                discounts[length][k] = d
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not ngram:
            return 1 / 256
        context_counts = counts_by_context[ngram[:-1]]
        order_discounts = discounts[len(ngram)]
        count = counts[len(ngram)][ngram]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(order_discounts[min(c, 3)] for c in context_counts)
        return (
            count
            - order_discounts[min(count, 3)]
            + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_probabilities_match_reference_kneser_ney_model(spark):
    def extract_trigrams(text):
        padded = b"\xff\xff" + text.encode()
        return [padded[i : i + 3] for i in range(len(padded) - 2)]

    rng = random.Random(1)
    training_texts = [generate_text(rng, 200, 3000) for _ in range(2)]
    eval_texts = [generate_text(rng, 90, 3000), "w1é unseen"]
    rows = [(6, text) for text in [*training_texts, "no reference"]] + [
        (7, text) for text in eval_texts
    ]
    docs_df = make_documents_df(spark, rows).withColumn("model", col("doc_id"))
    cost_table = kneser_ney.estimate_ngram_costs(
        docs_df, lambda batch: np.diff(batch.offsets) > 50, order=3
    )
    keys = kneser_ney.ngram_keys(Texts.of(pa.array(eval_texts)), np.full(2, 7), 3)
    is_known, actual_costs = costs.BroadcastCostTable.of(cost_table, 1).find(keys)

    probability = build_reference_model(
        extract_trigrams(training_texts[0]) + extract_trigrams(training_texts[1]), 3
    )
    assert sum(
        probability(b" w" + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    expected = [
        -math.log(probability(ngram))
        for text in eval_texts
        for ngram in extract_trigrams(text)
    ]
    assert is_known.all() and actual_costs.ravel() * costs.COST_UNIT == pytest.approx(
        expected, abs=1e-4
    )


def test_edge_case_metrics_match_reference_regardless_of_broadcast_limit(spark):
    rows = generate_corpus_rows(1) + [
        (900, "a # b\n\n \n \na # b\na # b\r\n<é>"),
        (901, "a b c d e " * 2 + " ".join(map(str, range(40)))),
        (902, "a b c d e " * 2 + " ".join(map(str, range(39)))),
        (903, generate_text(random.Random(2), 120_000)),
    ]
    docs_df = make_documents_df(
        spark, rows, lang=[("xx", "yy", None)[i % 3] for i in range(len(rows))]
    )
    columns = ("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "perplexity")
    actual = collect_multiset(assess_quality(docs_df), *columns)
    expected = Counter((doc_id, *reference_metrics(text)) for doc_id, text in rows)
    assert Counter(row[:-2] for row in actual.elements()) == expected
    assert all(kept is False for *_, base_failed, kept, _ in actual if base_failed)
    assert (
        collect_multiset(assess_quality(docs_df, max_head_bytes=5000), *columns)
        == actual
    )


def test_keeps_clean_documents_and_rejects_high_and_low_perplexity(spark, medium_data):
    rng = random.Random(3)
    # Synthetic outliers that pass the base rules: random letters, and many variants of one template.
    noise = " ".join("".join(rng.choices("bcdfgjkpqvxz", k=6)) for _ in range(100))
    template = " ".join("a" * length for length in range(40, 60))
    outliers = [(-1, noise, "en"), *((-2, f"{template} {i}", "en") for i in range(12))]
    outliers = spark.createDataFrame(outliers, ["doc_id", "text", "lang"])
    docs_df = read_corpus_table(spark, medium_data, "documents").unionByName(
        outliers, True
    )
    result_df = without_low_quality(docs_df)
    assert result_df.columns == docs_df.columns
    retained_ids = {row.doc_id for row in result_df.select("doc_id").collect()}
    labels = read_corpus_table(spark, medium_data, "labels").collect()
    low_quality_retained, clean_retained = (
        [row.doc_id in retained_ids for row in labels if row.quality == quality]
        for quality in (0, 1)
    )
    assert (
        np.mean(clean_retained) > 0.97
        and np.mean(low_quality_retained) < 0.1
        and not retained_ids & {-1, -2}
    )


@pytest.mark.parametrize(("is_junk", "edits"), [(True, 0), (True, 1), (False, 1)])
def test_large_duplicate_group_does_not_skew_perplexity_bounds(
    spark, medium_data, is_junk, edits
):
    rng = random.Random(4)
    docs_df = read_corpus_table(spark, medium_data, "documents").select(
        "doc_id", "text", "lang"
    )
    labels = read_corpus_table(spark, medium_data, "labels").collect()
    low_quality_ids, clean_ids = (
        {row.doc_id for row in labels if row.quality == quality} for quality in (0, 1)
    )
    rows = sorted(docs_df.collect())
    english_texts = (
        row.text for row in rows if row.doc_id in clean_ids and row.lang == "en"
    )
    # Synthetic data: random letters, near-duplicates with one word edited, and unrelated low-perplexity texts.
    noise = " ".join("".join(rng.choices("bcdfgjkpqvxz", k=6)) for _ in range(200))
    base_text = (
        noise
        if is_junk
        else next(text for text in english_texts if 200 < len(text.split()) < 600)
    )
    injected_rows = [
        (-1, apply_random_edits(rng, base_text, edits), "en")
        for _ in range(len(rows) // 2 + 6)
    ]
    low_perplexity_texts = [
        " ".join("a" * length for length in rng.sample(range(40, 90), 20))
        for _ in range(12)
    ]
    injected_rows += [(-2, text, "en") for text in low_perplexity_texts]
    verdicts = assess_quality(
        docs_df.union(spark.createDataFrame(injected_rows, docs_df.schema))
    ).collect()
    retained_counts = Counter(row.doc_id for row in verdicts if row.kept)
    assert len(verdicts) == len(rows) + len(injected_rows)
    assert retained_counts[-1] == (
        0 if is_junk else len(injected_rows) - len(low_perplexity_texts)
    )
    assert len(clean_ids & set(retained_counts)) > 0.97 * len(clean_ids) and len(
        low_quality_ids & set(retained_counts)
    ) < 0.1 * len(low_quality_ids)
    assert all(
        row.perplexity < row.min_perplexity for row in verdicts if row.doc_id == -2
    )


def test_duplicate_rows_do_not_change_perplexity_or_bounds(spark):
    def collect_scores(rows):
        verdicts_df = assess_quality(
            make_documents_df(spark, rows, lang=["xx"] * len(rows))
        )
        return set(
            collect_multiset(
                verdicts_df, "doc_id", "perplexity", "min_perplexity", "max_perplexity"
            )
        )

    rng = random.Random(5)
    rows = [(doc_id, generate_text(rng, 80)) for doc_id in range(40)]
    assert collect_scores(rows + rows[:1] * 48 + rows[1:2] * 2) == collect_scores(rows)


def test_empty_input_returns_no_verdicts(spark):
    assert assess_quality(make_documents_df(spark, [], lang=[])).isEmpty()
