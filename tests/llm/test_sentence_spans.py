import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from ledgersift.llm.sentence_spans import (
    SpanRule,
    remove_repeated_spans,
    find_sentence_boundaries,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    random_prose,
    random_word,
)
from tests.support import index_by, to_records


def brute_force_sentence_dedup(texts, rule):
    """Deduplicate by checking every span of consecutive sentences in each text, in order."""
    seen, deduplicated = set(), []
    for sentences in texts:
        removed = set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            span = tuple(sentences[start:end])
            n_words = len(" ".join(span).split())
            if n_words >= rule.long_words or (
                len(span) >= rule.sentences and n_words >= rule.min_words
            ):
                removed.update(range(start, end) if span in seen else ())
                seen.add(span)
        deduplicated.append(
            [sentence for n, sentence in enumerate(sentences) if n not in removed]
        )
    return deduplicated


def test_finds_sentence_boundaries():
    text = ' Pi is 3.14. "Really?!" Yes\n\nA list\n句子。Next'
    sentences = ["Pi is 3.14. ", '"Really?!" ', "Yes\n\n", "A list\n", "句子。", "Next"]
    assert [
        text[start:end] for start, end in pairwise(find_sentence_boundaries(text))
    ] == sentences


def test_span_deduplication_matches_brute_force(spark):
    rng, rule = random.Random(5), SpanRule()
    sentence_pool = [
        " ".join([f"w{size}"] * size) + "." for size in (1, 2, 3, 5, 6, 8, 12, 17, 31)
    ]
    texts = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(60)]
    rows = [(n, " ".join(sentences)) for n, sentences in enumerate(texts)]
    rng.shuffle(rows)
    results = index_by(
        "doc_id", remove_repeated_spans(make_documents(spark, rows), rule)
    )
    for n, expected in enumerate(brute_force_sentence_dedup(texts, rule)):
        assert results[n]["text"] == " ".join(expected)
        assert results[n]["n_removed_sentences"] == len(texts[n]) - len(expected)
        assert results[n]["n_removed_chars"] == len(" ".join(texts[n])) - len(
            results[n]["text"]
        )


def test_handles_repeated_passages_duplicate_rows_and_edge_cases(spark):
    passage = random_prose(0, 6)
    long_text = random_prose(1, 20_000)
    cases = [
        (1, f"Start. {passage} End.", f"Start. {passage} End."),
        (1, f"Start. {passage} End.", f"Start. {passage} End."),
        (2, f"Own é. {passage.replace(' ', '  ')}\nNew line.", "Own é.\nNew line."),
        (2, "Another text under the same id.", "Another text under the same id."),
        (3, passage, ""),
        (3, passage, ""),
        (None, f"{passage} No id.", "No id."),
        (4, f"{long_text} {passage}", long_text),
        *((n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2, 10)),
    ]
    docs_df = make_documents(spark, [case[:2] for case in cases]).selectExpr(
        "*", "text AS before"
    )
    results = to_records(remove_repeated_spans(docs_df))
    assert sorted(
        ((row["doc_id"], row["before"], row["text"]) for row in results), key=repr
    ) == sorted(cases, key=repr)
    assert_extra_columns_preserved(results)
    assert [row["removed_spans"] for row in results if row["doc_id"] is None] == [
        [{"start": 0, "end": len(passage) + 1}]
    ]


def find_duplicate_ngram_positions(texts, size):
    """Return, for each text, the word positions of every previously seen n-gram of ``size`` words."""
    seen, positions = set(), []
    for words in map(str.split, texts):
        positions.append([])
        for start in range(len(words) - size + 1):
            if (ngram := tuple(words[start : start + size])) in seen:
                positions[-1].append(set(range(start, start + size)))
            seen.add(ngram)
    return positions


@pytest.mark.parametrize("partitions", [1, 7])
def test_removes_only_duplicate_passages_within_sentences(spark, partitions):
    rng = random.Random(3)

    def random_phrase(size):
        return " ".join(random_word(rng) for _ in range(size))

    passage_pool = [
        *map(random_phrase, (29, 49, 50, 51, 80, 200)),
        f"{random_phrase(24)}. {random_phrase(6)}. {random_phrase(24)}",
        "la " * 70 + "la",
    ]
    texts = [
        "".join(
            f"{random_phrase(rng.randint(1, 40))} {passage} "
            for passage in rng.choices(passage_pool, k=n % 4)
        )
        + random_phrase(3)
        for n in range(60)
    ]
    docs_df = make_documents(spark, list(enumerate(texts))).repartition(partitions)
    results = index_by("doc_id", remove_repeated_spans(docs_df))
    passages = find_duplicate_ngram_positions(texts, 50)
    windows = find_duplicate_ngram_positions(texts, 30)
    assert sum(map(bool, passages)) > 30
    for n, text in enumerate(texts):
        removed_spans = [
            range(span["start"], span["end"]) for span in results[n]["removed_spans"]
        ]
        words = list(re.finditer(r"\S+", text))
        removed_positions = {
            pos
            for pos, match in enumerate(words)
            if any(match.start() in span for span in removed_spans)
        }
        assert results[n]["text"] == " ".join(
            match[0] for pos, match in enumerate(words) if pos not in removed_positions
        )
        assert all(len(passage & removed_positions) >= 30 for passage in passages[n])
        assert removed_positions <= set().union(*windows[n])
        assert results[n]["n_window_chars"] == results[n]["n_removed_chars"]
    assert (
        remove_repeated_spans(docs_df, SpanRule(passage_words=None))
        .where("n_removed_chars > 0")
        .isEmpty()
    )


def test_removes_duplicate_passage_with_different_line_wrapping(spark):
    passage = random_prose(7, 30)
    rows = [
        (1, passage),
        (2, textwrap.fill(passage, 40)),
        (None, textwrap.fill(passage, 55)),
    ]
    results = index_by("doc_id", remove_repeated_spans(make_documents(spark, rows)))
    assert results[1]["text"] == passage
    assert (
        len(results[2]["text"].split()) <= 40
        and len(results[None]["text"].split()) <= 40
    )


def test_preserves_sentences_adjacent_to_removed_span(spark):
    head = random_prose(1, 1)
    passage = random_prose(2, 12)
    tail = random_prose(3, 1).rstrip(".")
    rows = [(n, f"Own{n} {head} {passage} {tail} own{n}.") for n in (1, 2)]
    second_doc = index_by("doc_id", remove_repeated_spans(make_documents(spark, rows)))[
        2
    ]
    assert (second_doc["text"], second_doc["n_window_chars"]) == (
        f"Own2 {head} {tail} own2.",
        0,
    )
