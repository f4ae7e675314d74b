import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgersift.llm import jaccard_join
from ledgersift.llm.divide_skip import InvertedLists, merge_skip
from ledgersift.llm.jaccard_join import SimilarityParams, similarity_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    random_word,
    split_words,
)
from tests.support import STRESS_CONF, assert_same_rows, spark_conf


def brute_force_components(rows, similarity):
    def get_shingles(text):
        words, width = split_words(text), similarity.words
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        } - {()}

    shingle_sets = [get_shingles(text) for _, text in rows]
    degrees = Counter()
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(
        [
            i
            for i, (doc_id, _) in enumerate(rows)
            if shingle_sets[i] and doc_id is not None
        ],
        2,
    ):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update([a, b])
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min(rows[j][0] for j in component),
            "n_links": degrees[i],
        }
        for i, ((doc_id, _), shingles, component) in enumerate(
            zip(rows, shingle_sets, components)
        )
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [
            random_word(rng)
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_corpus():
    """Build a large cluster near the threshold, small clusters, a chain, pairs exactly at the threshold and edge cases."""
    rng = random.Random(2)
    chain_words = [f"w{n}" for n in range(400)]
    footer = random_prose(99, 8)
    texts = [
        apply_random_edits(rng, random_prose(0, 14), rng.randint(0, 4))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng, random_prose(seed, seed), rng.randint(0, 3))
        for seed in range(1, 30)
        for _ in range(3)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("xxxyyy", (102, 92, 91, 104, 84, 83))
    ]
    texts += [
        f"{random_prose(seed, 1 + seed % 4)} {footer}" for seed in range(100, 130)
    ]
    texts += [
        random_prose(7, 4000),
        apply_random_edits(rng, random_prose(7, 4000), 50),
        "ONE",
        "a b",
        "A\tB",
        "é b",
        "É b",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (900, random_prose(0, 14)),
        (900, random_prose(0, 14)),
        (900, random_prose(20, 20)),
        (None, random_prose(0, 14)),
    ]


@given(st.lists(st.sets(st.integers(0, 30)), max_size=12), st.integers(1, 8))
def test_merge_skip_matches_counter(sets, threshold):
    counts = Counter(item for items in sets for item in items)
    actual = list(merge_skip([sorted(items) for items in sets], threshold))
    assert actual == sorted((item, n) for item, n in counts.items() if n >= threshold)


@pytest.mark.parametrize("size", [2, 20, 90])
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(size):
    rng = np.random.default_rng(size)
    membership = rng.random((size, 120)) < rng.random(120)
    inverted_lists = InvertedLists([np.flatnonzero(row) for row in membership])
    overlaps = membership.astype(int) @ membership.T
    assert (inverted_lists.n_common > 0) == (size == 90)
    for query in range(size):
        min_overlaps = overlaps[query] + rng.integers(-2, 3, size)
        eligible = np.arange(size) != query
        expected = np.flatnonzero(eligible & (overlaps[query] >= min_overlaps))
        assert (
            inverted_lists.reaching(query, min_overlaps, eligible).tolist()
            == expected.tolist()
        )


@pytest.mark.parametrize(
    ("similarity", "slice_nodes", "settings"),
    [(SimilarityParams(3, 90), 1000, {}), (SimilarityParams(), 25, STRESS_CONF)],
)
def test_similarity_join_matches_brute_force(spark, similarity, slice_nodes, settings):
    rows = make_edge_case_corpus()
    with spark_conf(spark, settings):
        actual = similarity_join(make_documents(spark, rows), similarity, slice_nodes)
    assert_same_rows(actual, brute_force_components(rows, similarity))


def test_pages_sharing_only_a_template_are_not_candidate_pairs(spark, monkeypatch):
    template = " ".join(f"t{n}" for n in range(300))
    original_search_tiles = jaccard_join._search_tiles
    tile_row_counts = []

    def search_tiles_spy(texts, members, similarity):
        tile_row_counts.append(
            members.selectExpr("inline(blocks)").selectExpr("sum(meets)").first()[0]
        )
        return original_search_tiles(texts, members, similarity)

    monkeypatch.setattr(jaccard_join, "_search_tiles", search_tiles_spy)
    unique_word_counts = [0, 5, 15, 16, 17, 18, *[28] * 150, *[34] * 150]
    rows = [
        (page, template + "".join(f" p{page}w{n}" for n in range(n_unique)))
        for page, n_unique in enumerate(unique_word_counts)
    ]
    actual = similarity_join(
        make_documents(spark, rows), SimilarityParams(3, 90), slice_nodes=10
    )
    assert_same_rows(actual, brute_force_components(rows, SimilarityParams(3, 90)))
    assert tile_row_counts[0] < 2 * len(rows)
