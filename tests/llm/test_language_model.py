import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgersift.llm.backoff_automaton import BackoffAutomaton, TokenStream
from ledgersift.llm.language_model import score_texts
from ledgersift.llm.shared_counts import GlobalCounts, plan_hops
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, split_words
from tests.support import assert_same_rows, index_by

BOUNDARY_TOKEN = " "


def reference_scores(rows, order, smoothing):
    """Compute the expected interpolated n-gram scores. ``rows`` are (doc_id, text, is_training) tuples."""
    ngram_counts = Counter()
    history_counts = Counter()

    def get_ngrams(text):
        tokens = (BOUNDARY_TOKEN, *split_words(text), BOUNDARY_TOKEN)
        return [tokens[max(i - order + 1, 0) : i + 1] for i in range(1, len(tokens))]

    for _, text, is_training in rows:
        suffixes = (
            [ngram[start:] for ngram in get_ngrams(text) for start in range(len(ngram))]
            if is_training
            else []
        )
        ngram_counts.update(suffixes)
        history_counts.update(ngram[:-1] for ngram in suffixes)
    total_tokens = history_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram, n_left_out=0):
        count = ngram_counts[ngram] - n_left_out
        history_count = history_counts[ngram[:-1]] - n_left_out
        if len(ngram) == 1:
            return (count + 1) / (history_count + vocab_size + 1)
        backoff_mass = smoothing * (1 + history_count) ** 0.75
        return (count + backoff_mass * probability(ngram[1:], n_left_out)) / (
            history_count + backoff_mass
        )

    return [
        {
            "doc_id": doc_id,
            "is_training": is_training,
            "n_tokens": len(get_ngrams(text)),
            "n_known": sum(ngram_counts[ngram[-1:]] > 0 for ngram in get_ngrams(text)),
            "train_tokens": total_tokens,
            "base_score": sum(
                math.log10(probability(ngram[-1:])) for ngram in get_ngrams(text)
            ),
            "score": sum(math.log10(probability(ngram)) for ngram in get_ngrams(text)),
            "leave_one_out_score": sum(
                math.log10(probability(ngram, is_training))
                for ngram in get_ngrams(text)
            ),
        }
        for doc_id, text, is_training in rows
    ]


def random_text(rng, n_words):
    return " ".join(
        rng.choice(["a", "B", "b", "c", "</s>", f"rare{rng.randrange(300)}"])
        for _ in range(n_words)
    )


@pytest.mark.parametrize(
    ("order", "sizing"),
    [(1, {}), (3, {}), (4, {"block_bytes": 800, "bits_per_hop": 1})],
    ids=["1", "3", "4-relayed"],
)
def test_automaton_scores_match_interpolation_formula(spark, order, sizing):
    rng = random.Random(order)
    texts = [
        *(random_text(rng, rng.randrange(60)) for _ in range(80)),
        random_text(rng, 5000),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [*enumerate(texts), (None, "a b c"), (1, texts[1])]
    actual = score_texts(
        make_documents(spark, rows), "doc_id % 3 > 0", order, smoothing=2, **sizing
    )
    assert_same_rows(
        actual,
        reference_scores(
            [(doc_id, text, bool(doc_id and doc_id % 3)) for doc_id, text in rows],
            order,
            2,
        ),
    )


def test_leave_one_out_scores_training_texts_like_held_out_and_duplicates_higher(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(400)}" for _ in range(80)) for _ in range(200)]
    scores_by_id = index_by(
        "doc_id",
        score_texts(
            make_documents(spark, list(enumerate([*texts, *texts[-20:]]))),
            "doc_id >= 50",
        ),
    )
    held_out, unique, duplicated = np.split(
        np.array(
            [scores_by_id[doc_id]["leave_one_out_score"] for doc_id in range(220)]
        ),
        [50, 180],
    )
    assert unique.mean() == pytest.approx(held_out.mean(), rel=0.01)
    assert (
        min(scores_by_id[doc_id]["score"] for doc_id in range(50, 180)) > held_out.max()
    )
    assert duplicated.min() > max(unique.max(), held_out.max())


def test_all_tokens_are_unknown_without_training_rows(spark):
    actual = score_texts(make_documents(spark, [(1, "a b")]), "false")
    assert_same_rows(actual, reference_scores([(1, "a b", False)], 3, 1))


def test_ngrams_with_colliding_hash_prefixes_are_counted_separately(spark):
    texts = [f"x w{n}" for n in range(300_000)]
    stream = TokenStream(pa.array(texts), np.ones(len(texts), bool), order=2)
    text_by_token = dict(zip(stream.tokens[2::3].tolist(), texts))
    bigrams = stream.levels[1]
    x_bigram_indices = np.flatnonzero(bigrams.history == stream.tokens[1])
    hash_xors = (
        bigrams.hashes[x_bigram_indices[1:]] ^ bigrams.hashes[x_bigram_indices[:-1]]
    )
    assert hash_xors.min() < 1 << 32
    seen, unseen = (
        text_by_token[token]
        for token in bigrams.token[x_bigram_indices[hash_xors.argmin() :][:2]]
    )
    actual = score_texts(
        make_documents(spark, [(1, seen), (2, unseen)]),
        "doc_id = 1",
        order=2,
        smoothing=2,
    )
    assert_same_rows(
        actual, reference_scores([(1, seen, True), (2, unseen, False)], 2, 2)
    )


def test_text_larger_than_a_block_is_fully_scored_without_shuffling_text(spark):
    text = random_text(random.Random(5), 60_000)
    actual = score_texts(
        make_documents(spark, [(1, text), (2, "a b")]), smoothing=2, block_bytes=10_000
    )
    assert (
        actual._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    )
    assert_same_rows(
        actual, reference_scores([(1, text, True), (2, "a b", True)], 3, 2)
    )


def test_probabilities_sum_to_one_in_every_state():
    rng = random.Random(0)
    stream = TokenStream(
        pa.array([random_text(rng, 40), random_text(rng, 9), "", "unseen"]),
        np.arange(4) < 3,
        order=3,
    )
    level_counts = [level.training_counts for level in stream.levels]
    automaton = BackoffAutomaton(
        stream,
        [
            GlobalCounts(counts, counts.sum(), np.count_nonzero(counts))
            for counts in level_counts
        ],
        smoothing=1.5,
    )
    tokens = np.arange(automaton.n_tokens)
    for state in np.unique(automaton.target).tolist():
        assert (
            10 ** automaton.step(np.full(len(tokens), state), tokens)[1]
        ).sum() == pytest.approx(1)


def test_fan_out_per_hop_is_at_most_4096():
    assert [plan_hops(n_blocks) for n_blocks in (0, 1, 128, 8192, 20_000_000)] == [
        [1],
        [1],
        [6],
        [12],
        [12, 12],
    ]
