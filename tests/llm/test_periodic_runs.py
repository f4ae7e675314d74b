import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm.periodic_runs import RunRule, find_runs, find_symbol_runs
from ledgersift.llm.suffix_index import NO_POSITION, SuffixArray, WaveletTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    random_prose,
)
from tests.support import index_by, to_records


def brute_force_runs(words, rule=RunRule()):
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // rule.min_periods + 1):
        edges = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        for start, length in zip(
            edges[::2].tolist(), (edges[1::2] - edges[::2] + period).tolist()
        ):
            if length >= max(rule.min_words, rule.min_periods * period):
                period_by_span.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def remove_repeated_words(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def assert_all_runs_found(symbols, rule):
    actual = list(
        zip(
            *(
                field.tolist()
                for field in find_symbol_runs(np.array(symbols, np.int64), rule)
            )
        )
    )
    assert actual == brute_force_runs(symbols, rule)


def random_nested_repeats(rng, depth):
    """Generate randomly truncated nested repeats, so blocks are periodic and occur in long arithmetic progressions."""
    if depth == 0:
        return [rng.randrange(3) for _ in range(rng.randint(1, 2))]
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in random_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 15)[rng.randrange(len(unit)) :][
        : rng.randint(1, 14 if len(unit) < 5 else 5) * len(unit) + 1
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=2, max_size=60), st.data())
def test_suffix_order_successors_and_common_extensions_match_brute_force(symbols, data):
    index = SuffixArray(np.array(symbols))
    position_strategy = st.integers(0, len(symbols))
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )
    (low, high), bound = sorted(
        data.draw(st.sets(position_strategy, min_size=2, max_size=2))
    ), data.draw(position_strategy)
    successors = WaveletTree(index.order).successor(*np.array([[low], [high], [bound]]))
    assert successors[0] == min(
        (pos for pos in index.order[low:high] if pos >= bound), default=NO_POSITION
    )
    prefix_length = max(
        n
        for n in range(len(symbols) - high + 1)
        if symbols[low : low + n] == symbols[high : high + n]
    )
    suffix_length = max(
        n for n in range(low + 1) if symbols[low - n : low] == symbols[high - n : high]
    )
    positions = np.array([[low], [high]])
    assert (index.agree_from(*positions)[0], index.agree_before(*positions)[0]) == (
        prefix_length,
        suffix_length,
    )


@pytest.mark.parametrize(
    "rule", [RunRule(), RunRule(1, 3)], ids=["four periods", "three periods"]
)
def test_finds_all_runs_in_nested_repeats_and_short_binary_sequences(rule):
    rng = random.Random(rule.min_periods)
    for _ in range(400):
        assert_all_runs_found(
            [symbol for _ in range(3) for symbol in random_nested_repeats(rng, 3)], rule
        )
    texts = enumerate(product(range(2), repeat=9))
    assert_all_runs_found(
        [2 * text_id + bit for text_id, bits in texts for bit in bits], rule
    )


def test_finds_runs_regardless_of_block_alignment():
    for n_zeros, shift, prefix_length in product(
        (9, 14, 30), range(0, 30, 3), range(1, 17, 3)
    ):
        repeats = ([0] * n_zeros + [1]) * 7
        assert_all_runs_found(
            [
                *range(2, 2 + prefix_length),
                *repeats[shift : shift + 3 * (n_zeros + 1)],
                99,
            ],
            RunRule(1, 3),
        )


def test_rejects_min_periods_below_three():
    with pytest.raises(ValueError, match="three periods"):
        RunRule(min_periods=2)


def test_each_document_is_searched_in_full_and_independently(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "go go go",
        "go go go",
        "Go go go go go go",
        "é x " * 6,
        f"{random_prose(1, 130)} " * 4 + "end",
    ]
    texts += [
        "".join(f"w{s}{rng.choice(' \t\n')}" for s in random_nested_repeats(rng, 3))
        for _ in range(60)
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (9, texts[9])]
    results = to_records(
        find_runs(make_documents(spark, rows).selectExpr("*", "1 AS Runs"))
    )
    assert len(results) == len(rows) and "Runs" not in results[0]
    assert_extra_columns_preserved(results)
    for row in results:
        words = re.findall(r"\S+", row["text"] or "", re.ASCII)
        runs = brute_force_runs(words)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert re.findall(
            r"\S+", row["collapsed"] or "", re.ASCII
        ) == remove_repeated_words(words, runs)
        assert row["n_dropped_words"] == len(words) - len(
            remove_repeated_words(words, runs)
        )
        assert runs or row["collapsed"] == row["text"]
    assert max(run["period"] for row in results for run in row["runs"]) > 1_000


def test_collapsing_preserves_whitespace_in_short_and_long_texts(spark):
    rows = [
        (1, " Head\n\nbuy now\tbuy now buy  now buy now\n\nTail \n"),
        (2, "a b c " * 200_000 + " " * 500_000),
    ]
    results = index_by("doc_id", find_runs(make_documents(spark, rows)).drop("text"))
    assert results[1]["collapsed"] == " Head\n\nbuy now\n\nTail \n"
    assert results[2]["runs"] == [{"start": 0, "length": 600_000, "period": 3}]
    assert results[2]["collapsed"] == "a b c " + " " * 500_000


def test_empty_input_returns_no_rows(spark):
    assert (
        find_runs(make_documents(spark, [])).select("runs", "collapsed").collect() == []
    )
