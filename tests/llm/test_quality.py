import random
from collections import Counter
from itertools import pairwise

import pytest

from ledgersift.llm.quality import fit_beta_prior, apply_quality_rules, add_text_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    random_prose,
)
from tests.support import to_records


def measured_by_hand(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                pos + n
                for pos, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        ),
        "n_echo_words": sum(word == next_word for word, next_word in pairwise(words)),
    }


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    tokens, weights = ["a ", "A ", "#<😀 ", "\n", "\r\n", "\u00a0"], [30, 6, 1, 4, 1, 1]
    texts = [
        "".join(rng.choices(tokens, weights, k=rng.randrange(70))) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{random_prose(1, 8000)} {random_prose(1, 3)}",
        "x " * 50_000,
    ]
    metrics_df = add_text_metrics(
        make_documents(spark, list(enumerate(texts))).selectExpr(
            "*", "'old' AS n_words"
        )
    )
    results = to_records(metrics_df)
    for row, expected in zip(results, map(measured_by_hand, texts), strict=True):
        assert {name: row[name] for name in expected} == expected
    assert_extra_columns_preserved(results)
    assert "Python" not in metrics_df._jdf.queryExecution().executedPlan().toString()


def test_host_is_blocked_only_with_sufficient_evidence(strained):
    host_counts = {
        "farm": (80, 100),
        "unlucky": (2, 3),
        None: (9, 10),
        **{f"fine{n}": (n % 6, 30) for n in range(30)},
    }
    rows = [
        (None, "short" if n < n_failures else random_prose(n, 5), "aa", host)
        for host, (n_failures, n_docs) in host_counts.items()
        for n in range(n_docs)
    ]
    results = to_records(
        apply_quality_rules(add_text_metrics(make_documents(strained, rows)))
    )
    assert len(results) == len(rows) and {
        row["source"] for row in results if row["host_blocked"]
    } == {"farm"}
    assert all(
        row["kept"] == (row["text"] != "short" and row["source"] != "farm")
        for row in results
    )
    rates = {row["source"]: row["host_failure_rate"] for row in results}
    assert (
        rates[None] is None
        and 0 < rates["fine0"] < rates["unlucky"] < 0.5 < rates["farm"] < 0.8
    )
    assert_extra_columns_preserved(results)


def test_failed_rules_reports_only_the_violated_rule(spark):
    # Synthetic low-quality texts.
    text = random_prose(0, 6)
    cases = {
        "symbols": text.replace(" ", " | "),
        "capitals": text.upper(),
        "repetitive": f"{text} {text}",
        "duplicate_lines": text + "\nmenu" * 5,
        "stutter": " ".join(word for word in text.split() for _ in range(3)),
        "word_length": text.replace(" ", "abcdefghij "),
    }
    docs_df = make_documents(
        spark, [(1, bad_text, name, "web") for name, bad_text in cases.items()]
    )
    results = to_records(apply_quality_rules(add_text_metrics(docs_df)))
    assert {row["lang"]: row["failed_rules"] for row in results} == {
        name: [name] for name in cases
    }


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 80) for _ in range(5000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    assert fit_beta_prior(
        spark.createDataFrame(hosts, "n int, failures int")
    ) == pytest.approx((0.2, 10), rel=0.1)
