import random
import re
import string
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledgersift.llm.additive_model import (
    L2_PENALTY,
    BoostingParams,
    fit_additive_model,
    fit_interaction_tree,
    fit_main_effect_tree,
)
from ledgersift.llm.quality_classifier import (
    FEATURES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    random_prose,
)
from tests.support import index_by, to_records

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_features(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    byte_counts = {
        "capitals": len(re.findall(b"[A-Z]", data)),
        "non_ascii": sum(byte > 127 for byte in data),
    }
    word_counts = {
        "word_length": sum(map(len, words)),
        "short_words": sum(len(word) <= 3 for word in words),
        "distinct_words": len(set(words)),
        "commonest_word": max(Counter(words).values(), default=0),
        "echo_words": sum(a == b for a, b in zip(words, words[1:])),
        "repeated_trigrams": len(trigrams) - len(set(trigrams)),
    }
    return {
        "n_words": len(words),
        "duplicate_lines": (len(lines) - len(set(lines))) / max(len(lines), 1),
        **{name: count / max(len(data), 1) for name, count in byte_counts.items()},
        **{name: count / max(len(words), 1) for name, count in word_counts.items()},
    }


def find_best_partition(partitions, gradient, hessian):
    """Return the gain and per-cell values of the best partition. Each partition maps cells to leaf indices."""

    def compute_leaf_values(leaf_ids):
        sums = (
            np.bincount(leaf_ids.ravel(), weights.ravel())
            for weights in (gradient, hessian)
        )
        return (next(sums) / (next(sums) + L2_PENALTY))[leaf_ids]

    best = max(
        map(compute_leaf_values, partitions),
        key=lambda values: (values * gradient).sum(),
    )
    return (best * gradient).sum(), best


def test_features_match_reference_implementation():
    texts = [
        *EDGE_CASE_TEXTS,
        "a a",
        "a b a b a b",
        "b a b\n\nb a b\nX",
        string.printable,
        random_prose(1, 300),
    ]
    for text, row in zip(texts, extract_text_features(pa.array(texts))):
        actual, expected = dict(zip(FEATURES, row)), reference_features(text)
        assert {name: actual[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(5))
def test_trees_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    gradient = rng.normal(size=(6, 6))
    hessian = rng.random((6, 6))
    splits = range(1, 6)
    stumps = [(np.arange(6) >= split).astype(int) for split in splits]
    assert fit_main_effect_tree(gradient[0], hessian[0], 1) == pytest.approx(
        find_best_partition(stumps, gradient[0], hessian[0])[1]
    )
    row, column = np.indices((6, 6))
    trees = [
        np.where(row < split, column >= a, 2 + (column >= b))
        for split, a, b in product(splits, repeat=3)
    ]
    gain, values = find_best_partition(
        trees + [tree.T for tree in trees], gradient, hessian
    )
    assert fit_interaction_tree(gradient, hessian) == (
        pytest.approx(gain),
        pytest.approx(values),
    )


def test_interaction_requires_pairwise_terms_and_fit_is_order_independent(spark):
    features = np.random.default_rng(0).normal(size=(6_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)) | (features[:, 0] > 1.5)
    train_df = spark.createDataFrame(
        pa.table({"features": list(features), "label": labels * 1.0})[:4_000]
    )
    pairwise_model, main_effects_model = (
        fit_additive_model(train_df, BoostingParams(pairs=pairs, bags=2))
        for pairs in (1, 0)
    )

    def held_out_accuracy(model):
        return np.mean(
            (model.contributions(features).sum(axis=0) > 0)[4_000:] == labels[4_000:]
        )

    assert (
        held_out_accuracy(pairwise_model) > 0.95
        and held_out_accuracy(main_effects_model) < 0.6
    )
    assert [term for term in pairwise_model.tables if len(term) == 2] == [(1, 3)]
    reordered_model = fit_additive_model(
        train_df.repartition(5), BoostingParams(pairs=1, bags=2)
    )
    assert (
        reordered_model.contributions(features)
        == pairwise_model.contributions(features)
    ).all()


def test_classifier_detects_low_quality_text_and_scores_edge_cases(spark):
    rng = random.Random(0)
    # Generate synthetic low-quality examples by corrupting the text.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: text[:40] * 9,
    ]
    is_good = {n: n % 4 > 0 for n in range(600)}
    texts = {
        n: (str if is_good[n] else rng.choice(corruptions))(
            random_prose(n, rng.randint(3, 30))
        )
        for n in is_good
    }
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, random_prose(1, 20_000)], 1_000),
        (None, texts[1]),
    ]
    docs_df = make_documents(
        spark, [*texts.items(), *edge_cases, *[(1, texts[1])] * 300]
    ).selectExpr("*", "7 AS score", "1 AS label")
    labels = [
        *((n, int(is_good[n])) for n in range(400)),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (9_999, 0),
    ]
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), sample_rows=300
    )
    scored = to_records(score_quality(docs_df, model))
    scored_by_id = {row["doc_id"]: row for row in scored}
    assert len(scored) == docs_df.count() and all(
        0 <= row["score"] <= 1 for row in scored
    )
    assert (
        np.mean([scored_by_id[n]["predicted"] == is_good[n] for n in range(400, 600)])
        >= 0.98
    )
    assert scored_by_id[1_000]["score"] == scored_by_id[1_001]["score"]
    assert len({row["score"] for row in scored if row["text"] == texts[1]}) == 1
    assert all((row["main_flaw"] is None) == row["predicted"] for row in scored)
    assert_extra_columns_preserved(scored)


@pytest.mark.parametrize(
    ("labels", "side"), [([], 0), ([(1, 1), (2, 1)], 1), ([(1, 0)], -1)]
)
def test_handles_empty_or_single_class_labels(spark, labels, side):
    docs_df = make_documents(spark, [(1, "a b"), (2, None), (3, random_prose(0, 3))])
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert {
        np.sign(row["score"] - 0.5)
        for row in index_by("doc_id", score_quality(docs_df, model)).values()
    } == {side}
    assert score_quality(docs_df.limit(0), model).collect() == []
