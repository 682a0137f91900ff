"""Tests for PII detection: base spans against reference regexes, and the model on unseen text.

All addresses, numbers and credentials in this module are synthetic.
"""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import size

from crewlens.llm.pii import default_span_model, detect_pii, redact
from crewlens.llm.pii_examples import generate_labelled_examples
from crewlens.llm.pii_model import train_span_model
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_multiset, make_documents_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted_digits = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted_digits) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return default_span_model(spark)


def test_base_spans_match_reference_patterns(spark, model):
    rng = random.Random(1)
    fragments = [
        *"@.-+ ()_\né😀",
        "a",
        "7",
        "255",
        "256",
        "0" * 12,
        "1.2.3.4",
        "x@y.z",
        "+49 30",
    ]
    fragments += ["4111 1111 1111 1111", "123456"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1 " * 30_000,
        "a@b" + ".c" * 20_000,
        "é 1.2.3.4 " * 3000,
    ]
    expected = {
        (doc_id, kind, *match.span())
        for doc_id, text in enumerate(texts)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    }
    rows = detect_pii(make_documents_df(spark, list(enumerate(texts))), model).collect()
    assert len(rows) == len(texts)
    actual = {
        (row.doc_id, span.kind, span.start, span.end)
        for row in rows
        for span in row.spans
        if span.base
    }
    assert actual == expected and {kind for _, kind, *_ in actual} == set(
        REFERENCE_PATTERNS
    )


def test_redaction_depends_on_context(spark, model):
    cases = {
        "Write to kim@mail.example, or call (212) 555-0147.": "Write to [EMAIL], or call [PHONE].",
        "😀 paid with 5500 1234 5678 9012 today": "😀 paid with [CARD] today",
        'so token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" ok': 'so token = "[SECRET]" ok',
        "at +1 (826) 555-0181 192.0.2.204 now": "at [PHONE] [IP] now",
        "+4111111111111111@mail.example": "[EMAIL]",
    }
    non_pii_texts = [
        "Your order 5500123456789012 left on 2024-03-15 at 12:30:05.",
        "Note: nothing here",
    ]
    cases |= {
        text: text for text in [*non_pii_texts, *EDGE_CASE_TEXTS, "x" * 300_000 + "@"]
    }
    docs_df = make_documents_df(
        spark,
        [(None, text) for text in cases] * 2,
        candidates=["extra"] * 2 * len(cases),
    )
    result_df = redact(docs_df, model)
    assert result_df.columns == docs_df.columns
    assert collect_multiset(result_df, "text", "spans") == Counter(
        [(text, "extra") for text in cases.values()] * 2
    )


def test_error_rates_are_low_on_unseen_examples(spark, model):
    examples_df = generate_labelled_examples(spark, 1500, seed=9).withColumn(
        "doc_id", size("spans")
    )
    confusion_matrix = collect_multiset(
        detect_pii(examples_df, model), "doc_id", size("spans") > 0
    )
    assert (
        confusion_matrix[1, False]
        < 0.02 * confusion_matrix[1, True]
        > confusion_matrix[0, True] / 2
    )


def test_physical_plan_has_no_python_udfs_or_shuffles(spark, model):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = redact(docs_df, model)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_tables(spark, model):
    assert redact(make_documents_df(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="too few"):
        train_span_model(generate_labelled_examples(spark, 0))
