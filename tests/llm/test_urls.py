"""Tests for URL rule matching on hand-written cases and the classifier on unseen synthetic URLs."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from crewlens.llm.urls import UrlModel, classify_urls, train_url_model
from tests.llm.corpora import collect_multiset, make_documents_df

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.net", "/en/", "allow"),
    ("Tied.example", None, "allow"),
    ("tied.example", "", "block"),
    (None, "/", "block"),
    ("org", "/", None),
]


def make_pages_df(spark, rows):
    column_mapping = {"doc_id": "page_id", "text": "url", "key": "host"}
    return make_documents_df(spark, rows).withColumnsRenamed(column_mapping)


def make_rules_df(spark, rows):
    return spark.createDataFrame(rows, "host string, path string, verdict string")


@pytest.mark.parametrize("rules_per_row", [0, 256])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_longest_matching_rule_takes_precedence(
    spark, configure, broadcast_limit, rules_per_row
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    long_path = "/en/" + "é" * 100_000
    cases = {
        "HTTP://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        f"x://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://b/": ("example.net", "", None, "allow"),
        "http://É.net:80/\n": ("É.net:80", "/\n", None, "allow"),
        "http://tied.example#/": ("tied.example", "", "tied.example", "block"),
        "http://a.org/": ("a.org", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained_model = train_url_model(
        spark.createDataFrame([], "url string, blocked boolean")
    )
    pages_df = make_pages_df(spark, [(None, url) for url in cases] * 2)
    result_df = classify_urls(
        pages_df,
        make_rules_df(spark, RULES),
        untrained_model,
        rules_per_row=rules_per_row,
    )
    assert collect_multiset(result_df, "host", "path", "rule", "verdict") == Counter(
        [*cases.values()] * 2
    )
    assert classify_urls(
        make_pages_df(spark, []), make_rules_df(spark, RULES), untrained_model
    ).isEmpty()


def test_host_with_thousands_of_rules_matches_brute_force(spark):
    rng = random.Random(2)
    hosts = ["example", "big.example", "a.big.example", "b.big.example", "other.test"]

    def generate_path(max_length):
        return "".join(rng.choices("ab/é", k=rng.randint(2, max_length)))

    rules = [
        (host, f"/{generate_path(12)}", rng.choice(["allow", "block"]))
        for host in ["big.example"] * 3000 + ["example", "a.big.example"] * 20
    ]
    url_parts = [(rng.choice(hosts), f"/{generate_path(14)}") for _ in range(300)]

    def classify_brute_force(host, path):
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matching_rules, default=(0, "allow", None))[1:]

    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
    )
    result_df = classify_urls(
        pages_df, make_rules_df(spark, rules), UrlModel([0.0], -9.0)
    )
    expected = Counter(
        (page_id, *classify_brute_force(*parts))
        for page_id, parts in enumerate(url_parts)
    )
    assert collect_multiset(result_df, "page_id", "verdict", "rule") == expected


def test_classifier_generalises_to_unseen_urls(spark):
    rng = random.Random(1)

    def generate_url(blocked):
        keyword = rng.choice(
            ["casino", "pills", "poker"] if blocked else ["garden", "news", "wiki"]
        )
        site, page = ("".join(rng.choices("abcdefghiklmnorstu", k=6)) for _ in range(2))
        return rng.choice(
            [
                f"https://{keyword}{site}.example/{page}",
                f"http://{site}.example/{keyword}",
            ]
        )

    training_rows = [(generate_url(i % 2), bool(i % 2)) for i in range(300)]
    training_rows += [(None, True), (generate_url(True), None)]
    model = train_url_model(
        spark.createDataFrame(training_rows, "url string, blocked boolean")
    )
    unseen_df = make_pages_df(spark, [(i % 2, generate_url(i % 2)) for i in range(200)])
    result_df = classify_urls(unseen_df, make_rules_df(spark, []), model)
    assert collect_multiset(
        result_df, "page_id", "verdict", col("score").between(0, 1)
    ) == {
        (0, "allow", True): 100,
        (1, "block", True): 100,
    }
