"""Edge-case tests for the shared column expressions. All names are fictional."""

import time
from datetime import date
from difflib import SequenceMatcher
from fractions import Fraction
from itertools import product
from random import Random

from pyspark.sql.functions import col

from crewlens.functions import bands, dates, names, rounding, rules
from crewlens.functions.similarity import similarity_ratio
from tests.support import assert_rows, utc_timestamp, collect_rows, table


def evaluate(spark, schema, rows, *columns):
    return collect_rows(
        spark.createDataFrame(rows, schema).coalesce(1).select(*columns)
    )


def assert_maps(spark, schema, column, expected):
    actual = evaluate(spark, schema, [(value,) for value in expected], column)
    assert dict(zip(expected, (result for (result,) in actual))) == expected


def test_ratios_are_rounded_from_exact_value(spark):
    near_tie = (285 * 10**9 - 1, 10**12)
    pairs = [*product(range(-60, 61), (8, 200, 3)), near_tie]
    numerator = col("top")
    denominator = col("bottom")
    actual = evaluate(
        spark,
        "top long, bottom long",
        pairs,
        rounding.rounded_ratio(numerator, denominator, 2),
        rounding.rounded_ratio(numerator, denominator, 2, half_even=True),
    )
    for pair, (half_up, half_even) in zip(pairs, actual, strict=True):
        exact = Fraction(*pair)
        half = Fraction(1 if exact > 0 else -1, 2)
        assert Fraction(half_up) == Fraction(int(exact * 100 + half), 100)
        assert Fraction(half_even) == round(exact, 2)


def test_formatting_uses_half_even_rounding(spark):
    rows = [(1_061_250 + n % 2, 2 + (n < 2), n == 0) for n in range(16)]
    actual = evaluate(
        spark,
        "pay long, score int, left boolean",
        rows,
        rounding.format_mean_dollars("pay"),
        rounding.format_mean("score", 2),
        rounding.format_percent(col("left")),
    )
    assert actual == [("$1,061,250", "2.12", "6.2%")]


def test_integer_mean_does_not_overflow_when_sum_exceeds_64_bits(spark):
    rows = [(2**63 - 1,), (2**63 - 3,)] * 600
    assert evaluate(spark, "pay long", rows, rounding.integer_mean("pay")) == [
        (2**63 - 2,)
    ]


def test_risk_segments_include_upper_bound(spark):
    expected = {
        0.0: None,
        1e-9: "Low",
        0.33: "Low",
        0.331: "Medium",
        0.66: "Medium",
        1.0: "High",
    }
    assert_maps(spark, "risk_score double", bands.risk_segment(), expected)


def test_tenure_bands_include_lower_bound(spark):
    expected = {
        -1.0: "0-1 years",
        1.0: "1-2 years",
        5.0: "5-10 years",
        None: "10+ years",
    }
    assert_maps(spark, "tenure_years double", bands.tenure_band(), expected)


def test_names_split_on_unicode_whitespace(spark):
    rows = [("\u00a0 ZOË\tvan\u3000Dijk\n",), ("Cher",), (" \t",), ("",), (None,)]
    tokens = names.first_token("name"), names.last_token("name")
    actual = evaluate(spark, "name string", rows, *tokens)
    assert actual == [("zoë", "dijk"), ("cher", "cher"), *[(None, None)] * 3]


def test_similarity_counts_code_points_and_is_asymmetric(spark):
    expected = {
        ("robert", "bob"): 4 / 9,
        ("katherine", "kate"): 8 / 13,
        ("tide", "diet"): 1 / 4,
        ("diet", "tide"): 1 / 2,
        ("𠮷an", "jan"): 2 / 3,
        ("ann", "ann"): 1.0,
        ("ann", "x" + "n" * 3000): 4 / 3004,
        ("ann", None): 0.0,
        (None, None): 0.0,
    }
    score = similarity_ratio("known", "typed")
    actual = evaluate(spark, "known string, typed string", list(expected), score)
    assert [value for (value,) in actual] == list(expected.values())


def test_similarity_matches_difflib_on_random_words(spark):
    rng = Random(1)

    def make_word(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    word_specs = [("ab", 8), ("abc", 14), ("aéж𠮷e", 9)] * 2000 + [("abcdefghij", 2000)]
    pairs = [(make_word(*spec), make_word(*spec)) for spec in word_specs]
    actual = evaluate(
        spark, "known string, typed string", pairs, similarity_ratio("known", "typed")
    )
    assert actual == [
        (SequenceMatcher(None, *pair, autojunk=False).ratio(),) for pair in pairs
    ]


def test_similarity_does_not_stall_on_long_repetitive_words(spark):
    pairs = [("a" * 3000, "ab" * 1500)]
    start_time = time.perf_counter()
    actual = evaluate(
        spark, "known string, typed string", pairs, similarity_ratio("known", "typed")
    )
    assert actual == [(0.5,)] and time.perf_counter() - start_time < 20


def test_email_key_keeps_only_ascii_letters_of_first_and_last_tokens(spark):
    expected = {
        " Dr. Ana  María O'Neil-Díaz ": "dr.oneildaz@corp.example",
        "Ann\tLee": "annlee@corp.example",
        "Иван Петров": None,
        None: None,
    }
    assert_maps(spark, "name string", names.email_key("name"), expected)


def test_utc_date_uses_utc_day_boundaries(spark):
    expected = {
        utc_timestamp("1969-12-31T23:59:59.999999"): date(1969, 12, 31),
        utc_timestamp("2025-03-31T23:59:59"): date(2025, 3, 31),
        utc_timestamp("2025-04-01T00:00:00"): date(2025, 4, 1),
    }
    assert_maps(spark, "at timestamp", dates.utc_date("at"), expected)


def test_risk_points_sum_over_triggered_signals(spark):
    all_signals = (1, 30, "Live Desk", "Editor", 1.5, 44999, 2, 0, 1, "Yes", 3.1)
    near_miss = (2, 30, "Live Desk ", "Editor", 1.6, 45000, 3, 3, 0, "yes", 3.0)
    tied_signals = {"employee_id": 3, "annual_salary": 0, "engagement_score": 1}
    employees = table(spark, "hris", [all_signals, near_miss, tied_signals, (4,)])
    assert_rows(
        employees.select("employee_id", rules.risk_points(), rules.strongest_signal()),
        [
            (1, 102, "tenure_years"),
            (2, 0, None),
            (3, 28, "engagement_score"),
            (4, 0, None),
        ],
    )
