"""URL filtering with allow/block rules and a trained classifier, using only SQL functions.

The classifier is a logistic regression on hashed character n-grams of host and path. Its weights
are embedded in the query as a literal, so scoring needs neither a join nor a Python worker.
"""

import string
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exp,
    explode,
    greatest,
    left,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from crewlens.llm.expressions import make_struct
from crewlens.operators.joins import lookup_join
from crewlens.runtime.scratch import checkpoint_table, materialize_table

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 1 << 16
REGULARIZATION = 1e-3
MAX_LABELLED_ROWS = 200_000
BLOCK_THRESHOLD = 0.5
# Maximum rules per host to collect into one row. Hosts with more are joined on path prefix.
RULES_PER_ROW = 256


class UrlModel(NamedTuple):
    """Logistic regression model with one weight per hashed feature."""

    weights: list[float]
    intercept: float

    def probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        # A single string is much faster to pass to Spark than a list, and gets constant-folded.
        weights = split(lit(",".join(map(repr, self.weights))), ",").cast(
            "array<double>"
        )
        ngrams = _hash_ngrams(host, path)
        num_features = len(self.weights)
        indices = array_distinct(
            transform(ngrams, lambda ngram: pmod(F.hash(ngram), num_features))
        )
        margin = aggregate(
            indices, lit(self.intercept), lambda acc, i: acc + weights[i]
        )
        return 1 / (1 + exp(-margin))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if `url` is null or lacks `://`."""
    url = coalesce(url, lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def train_url_model(
    labelled_df: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> UrlModel:
    """Train the classifier on a DataFrame with `url` and boolean `blocked` columns.

    Rows with nulls are dropped, and at most `max_rows` of the rest are sampled by hash.
    Unless both classes are present, the result is a model that blocks nothing.
    """
    train_df = labelled_df.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    train_df = train_df.orderBy(xxhash64("url"), "label").limit(max_rows)
    train_df = checkpoint_table(
        train_df.select(
            _hash_ngrams(*parse_host_and_path(col("url"))).alias("grams"), "label"
        )
    )
    if train_df.select("label").distinct().count() < 2:
        return UrlModel([0.0], float("-inf"))
    # For integer terms, HashingTF yields the same feature indices as the SQL function `hash`.
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    learner = LogisticRegression(
        regParam=REGULARIZATION, standardization=False, maxIter=60
    )
    model = learner.fit(hashing_tf.transform(train_df))
    return UrlModel(model.coefficients.toArray().tolist(), model.intercept)


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    model: UrlModel,
    threshold: float = BLOCK_THRESHOLD,
    rules_per_row: int = RULES_PER_ROW,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `score` for each row of `pages_df`.

    `rules_df` has `host`, `path` and `verdict` (allow or block). A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest matching rule applies, with
    block taking precedence on ties. If no rule matches, the page is blocked when the model's
    `score` is at least `threshold`.

    A null URL, or one without `://`, has an empty host and path and gets the model's prior. A rule
    with no host or verdict is ignored, and one with no path matches every path. URLs are not
    truncated, duplicate rows are preserved, extra columns are ignored, and either input may be
    empty. A host may have any number of rules; `rules_per_row` does not affect the result.
    """
    prefix = coalesce("path", lit(""))
    domain = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    name = concat(domain, prefix)
    rule = make_struct(
        length=F.length(name), verdict=col("verdict"), name=name, prefix=prefix
    )
    rules_df = rules_df.where(
        col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    rules_df = rules_df.select(domain.alias("domain"), rule.alias("rule"))
    skewed_domains_df = materialize_table(
        rules_df.groupBy("domain").count().where(col("count") > rules_per_row)
    )

    host, path = parse_host_and_path(col("url"))
    null_rule = lit(None).cast(rules_df.schema["rule"].dataType)
    df = pages_df.select(
        "page_id", host.alias("host"), path.alias("path"), null_rule.alias("best")
    )
    df = _match_rules_by_host(
        df,
        lookup_join(
            rules_df, skewed_domains_df, "domain", "left_anti", spread_by="rule"
        ),
    )
    if not skewed_domains_df.isEmpty():
        df = _match_rules_by_path(
            df,
            lookup_join(
                rules_df, skewed_domains_df, "domain", "left_semi", spread_by="rule"
            ),
        )

    model_verdict = when(col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return df.withColumn("score", model.probability(col("host"), col("path"))).select(
        "page_id",
        "host",
        "path",
        col("best.name").alias("rule"),
        coalesce("best.verdict", model_verdict).alias("verdict"),
        "score",
    )


def _host_suffixes(domains_df: DataFrame) -> list[Column]:
    """Return one suffix of the page's host per distinct label count among the rule domains."""
    label_counts = domains_df.select(size(split("domain", r"\."))).distinct().collect()
    return [substring_index("host", ".", -num_labels) for (num_labels,) in label_counts]


def _update_best_rule(df: DataFrame, rule: Column | str) -> DataFrame:
    return df.select("page_id", "host", "path", greatest("best", rule).alias("best"))


def _match_rules_by_host(pages_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Update each page's `best` rule by checking all rules for its host and parent domains."""
    domains_df = materialize_table(
        rules_df.groupBy("domain").agg(collect_set("rule").alias("rules"))
    )
    best_match = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["prefix"]))
    )
    for domain in _host_suffixes(domains_df):
        joined_df = lookup_join(
            pages_df.withColumn("domain", domain),
            domains_df,
            "domain",
            spread_by="page_id",
        )
        pages_df = _update_best_rule(joined_df, best_match)
    return pages_df


def _match_rules_by_path(pages_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Update each page's `best` rule by joining on its path truncated to each rule prefix length."""

    def build_join_key(host: str, path: Column | str) -> Column:
        return concat_ws("?", host, path)

    prefix_lengths = collect_set(F.length("rule.prefix")).alias("lengths")
    domains_df = materialize_table(rules_df.groupBy("domain").agg(prefix_lengths))
    rules_by_prefix = rules_df.groupBy(
        build_join_key("domain", "rule.prefix").alias("start")
    )
    rules_by_prefix = materialize_table(
        rules_by_prefix.agg(F.max("rule").alias("rule"))
    )

    pages_df = pages_df.withColumn("address", build_join_key("host", "path"))
    candidates_df = pages_df.select(
        "address", "path", explode(array(*_host_suffixes(domains_df))).alias("domain")
    )
    candidates_df = materialize_table(
        lookup_join(
            candidates_df, domains_df, "domain", "inner", spread_by="address"
        ).distinct()
    )
    prefix_keys = transform(
        "lengths", lambda length: build_join_key("domain", left("path", length))
    )
    prefixes_df = candidates_df.select(
        "address", explode(array_distinct(prefix_keys)).alias("start")
    )
    matches_df = lookup_join(
        prefixes_df, rules_by_prefix, "start", "inner", spread_by="address"
    )
    matches_df = materialize_table(
        matches_df.groupBy("address").agg(F.max("rule").alias("rule"))
    )
    return _update_best_rule(
        lookup_join(pages_df, matches_df, "address", spread_by="page_id"), "rule"
    )


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash the overlapping character n-grams of host and path, in separate namespaces."""

    def hash_component(namespace: str, value: Column, length: int) -> Column:
        ngrams = regexp_extract_all(value, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(ngrams, lambda ngram: xxhash64(lit(namespace), ngram))

    components = {"host": concat(lit("."), host, lit(".")), "path": lower(path)}
    return concat(
        *(
            hash_component(*component, length)
            for component in components.items()
            for length in NGRAM_LENGTHS
        )
    )
