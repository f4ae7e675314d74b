import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgersift.llm.boosting import BoostingParams, fit_trees
from ledgersift.llm.jobs import URL_RULES
from ledgersift.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_by_terms,
    extract_lexical_features,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, random_word
from tests.support import to_records

# All URLs in this file are synthetic test data.
URL_PARSE_CASES = [
    ("http://a.com/x", "a.com", "/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    (
        "HTTPS://Blog.EXAMPLE.com/en/Page?x=1#y",
        "blog.example.com",
        "/en/Page",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/1",
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://net/es/#a?b", "net", "/es/", "net/es/", "block"),
    ("http://a.net/FR/", "a.net", "/FR/", None, "allow"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    ("x://É.org?to=http://b.com/", "É.org", "", None, "allow"),
    ("://a\n.net/fr/b\nc", "a\n.net", "/fr/b\nc", "net/fr/", "block"),
    (
        "http://a.net/fr/" + "x" * 100_000,
        "a.net",
        "/fr/" + "x" * 100_000,
        "net/fr/",
        "block",
    ),
    *((url, "", "", None, "allow") for url in (None, None, "", "a.com/en/")),
]


def random_labelled_url(rng):
    """Return a random URL, a noisy label (flipped with probability 1/30) and the true label.

    A URL is bad if it has digits in its host and at least three query parameters, or if its host suffix is ``corp``.
    """
    has_digits = rng.random() < 0.5
    n_parameters = rng.randint(0, 5)
    suffix = rng.choice(["test", "home", "corp", "mail"])
    host = f"{random_word(rng)}{rng.randint(100, 999) if has_digits else ''}.{suffix}"
    url = f"http://{host}/{random_word(rng)}?" + "&".join(
        f"{random_word(rng)}=a" for _ in range(n_parameters)
    )
    is_bad = (has_digits and n_parameters >= 3) or suffix == "corp"
    return url, is_bad != (rng.random() < 1 / 30), is_bad


def test_parses_host_and_path_and_applies_rules(spark):
    untrained_model = fit_url_model(
        spark.createDataFrame([("http://a.org", None)], "url string, blocked boolean")
    )
    pages_df = spark.createDataFrame(
        [(case[0], 1, 2) for case in URL_PARSE_CASES],
        "url string, host int, entropy int",
    )
    results = to_records(classify_urls(pages_df, untrained_model, URL_RULES))
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in results
    ] == URL_PARSE_CASES
    assert {(row["entropy"], row["block_probability"]) for row in results} == {(2, 0.5)}


def test_lexical_features_and_weak_labels(spark):
    url = "http://free-bets7.a.org/x/%20y/1.HTML?a=1&b=😀#c&d"
    pages_df = spark.createDataFrame(
        [(url,), ("http://alphabets.org/casino",), (None,)], "url string"
    )
    actual, _, null_url_row = to_records(extract_lexical_features(pages_df))
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    expected = {
        "url_length": len(url),
        "host_depth": 3,
        "path_depth": 3,
        "host_hyphens": 1,
        "n_parameters": 2,
    }
    expected |= {
        "digit_ratio": 5 / len(url),
        "entropy": entropy,
        "host_suffix": "org",
        "path_suffix": "html",
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert null_url_row["entropy"] == null_url_row["digit_ratio"] == 0
    assert [row["blocked"] for row in to_records(label_by_terms(pages_df))] == [
        True,
        False,
        False,
    ]


def test_trees_learn_interaction_and_suffix_and_score_without_python_udfs(spark):
    rng = random.Random(0)
    schema = "url string, blocked boolean, is_bad boolean"
    train_df, test_df = (
        spark.createDataFrame([random_labelled_url(rng) for _ in range(2000)], schema)
        for _ in range(2)
    )
    model = fit_url_model(train_df, sample_rows=1500, boosting=BoostingParams(trees=4))
    classified_df = classify_urls(test_df, model)
    assert (
        sum(
            (row["verdict"] == "block") == row["is_bad"]
            for row in to_records(classified_df)
        )
        >= 0.98 * 2000
    )
    assert len(model.trees.trees) == 4
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    untrained_model = fit_url_model(
        spark.createDataFrame([], "url string, blocked boolean")
    )
    rules = [
        Rule(BLOCK, "org", "/ab"),
        Rule(ALLOW, "a.org", "/"),
        Rule(ALLOW, "b.org", "/"),
        Rule(BLOCK, "b.org", "/"),
    ]
    pages_df = spark.createDataFrame(
        [("http://a.org/ab",), ("http://b.org/",)], "url string"
    )
    extra_columns = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    results = to_records(
        classify_urls(pages_df.selectExpr("*", *extra_columns), untrained_model, rules)
    )
    assert [(row["rule"], row["verdict"]) for row in results] == [
        ("a.org/", ALLOW),
        ("b.org/", BLOCK),
    ]
    assert all(
        (row[name] == name) == (name != "host")
        for row in results
        for name in CONFLICTING_COLUMNS
    )


def test_boosting_matches_exhaustive_split_search(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (500, 3))
    labels = rng.random(500) < (features[:, 0] * features[:, 1] + features[:, 2]) / 32

    def compute_tree_update(mask, gradient, hessian, depth):
        if depth == 0:
            return mask * -0.5 * gradient[mask].sum() / (hessian[mask].sum() + 1)
        splits = (
            (mask & (column <= threshold), mask & (column > threshold))
            for column in features.T
            for threshold in range(5)
        )
        best_split = max(
            splits,
            key=lambda split: sum(
                gradient[child].sum() ** 2 / (hessian[child].sum() + 1)
                for child in split
            ),
        )
        return sum(
            compute_tree_update(child, gradient, hessian, depth - 1)
            for child in best_split
        )

    log_odds = np.full(500, math.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    for _ in range(2):
        probs = 1 / (1 + np.exp(-log_odds))
        log_odds += compute_tree_update(
            np.ones(500, bool), probs - labels, probs * (1 - probs), 2
        )
    df = spark.createDataFrame(
        np.column_stack([features, labels]).tolist(), "a int, b int, c int, y int"
    )
    model = fit_trees(
        df, ["a", "b", "c"], "y = 1", BoostingParams(trees=2, depth=2, min_gain=0)
    )
    results = df.selectExpr(model.probability_sql()).collect()
    assert [row[0] for row in results] == pytest.approx(1 / (1 + np.exp(-log_odds)))
