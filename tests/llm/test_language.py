"""Tests for language identification: held-out accuracy, n-gram backoff and edge cases."""

import random
from collections import Counter

import pytest

from crewlens.llm.language import identify_languages, train_language_model
from crewlens.llm.queries import predicted_languages, read_corpus_table
from tests.llm.corpora import collect_multiset, make_documents_df

TRAINING_SAMPLES = [
    ("en", "the cat is walking and the dog is talking"),
    ("en", "the weather"),
    ("de", "die Katze und die Zeitung und größer"),
    ("ru", "кошка и собака"),
    (None, "unlabelled words"),
    ("fr", None),
]


def make_training_df(spark):
    return make_documents_df(
        spark,
        [(1, text) for _, text in TRAINING_SAMPLES],
        lang=[lang for lang, _ in TRAINING_SAMPLES],
    )


def test_accuracy_on_held_out_documents(spark, medium_data):
    docs_df = read_corpus_table(spark, medium_data, "documents")
    rows = (
        predicted_languages(spark, medium_data)
        .where("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(spark):
    cases = {
        "The DOG": "en",
        "singing": "en",
        "Leitung": "de",
        "ß": "de",
        "ба": "ru",
        "кошка": "ru",
        "漢字": "en",
        "the " * 30_000 + "und " * 200_000: "de",
        "12 !?": "und",
        "": "und",
        None: "und",
    }
    docs_df = make_documents_df(
        spark, [*enumerate(cases), (None, "die"), (None, "die")]
    )
    columns = ("doc_id", "lang_pred", "score")
    actual = collect_multiset(
        identify_languages(docs_df, train_language_model(make_training_df(spark))),
        *columns,
    )
    expected = [*enumerate(cases.values()), (None, "de"), (None, "de")]
    assert Counter(row[:2] for row in actual.elements()) == Counter(expected)
    scores = {doc_id: score for doc_id, _, score in actual}
    # The word is 1 of 3 Russian tokens. Each other language gets a 0.5 pseudocount over the 11 English tokens.
    assert scores[5] == pytest.approx((1 / 3) / (1 / 3 + 2 * 0.5 / 11), abs=1e-3)
    assert (scores[6], scores[8], scores[10]) == (pytest.approx(1 / 3), 0, 0)

    partial_broadcast_model = train_language_model(
        make_training_df(spark), max_word_bytes=100
    )
    assert partial_broadcast_model.rare_words is not None
    assert (
        collect_multiset(identify_languages(docs_df, partial_broadcast_model), *columns)
        == actual
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(make_documents_df(spark, [], lang=[]))
    assert identify_languages(
        make_documents_df(spark, [(1, "word")]), model
    ).collect() == [(1, "und", 0.0)]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_unseen_word_scores_are_independent_of_broadcast_limits(spark):
    rng = random.Random(4)

    def generate_random_text(alphabet, n_words):
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(n_words)
        )

    training_df = make_documents_df(
        spark,
        [
            (1, generate_random_text("abcdé", 300)),
            (2, generate_random_text("cdéfg", 200)),
        ],
        lang=["x", "y"],
    )
    texts = [
        None,
        "",
        "12",
        "zzz",
        *(generate_random_text("abcdéfgz", rng.choice([1, 30])) for _ in range(60)),
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))

    def collect_predictions(model):
        return collect_multiset(
            identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
        )

    expected = collect_predictions(train_language_model(training_df))
    for limits in (
        {"max_gram_bytes": 0},
        {"max_gram_bytes": 6000, "max_word_bytes": 2000},
    ):
        model = train_language_model(training_df, **limits)
        assert model.rare_grams is not None and collect_predictions(model) == expected
