from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import jobs
from ledgersift.llm.merge_dropout import (
    ABSORBED,
    ID_BITS,
    Encoder,
    decode,
    encode,
    load_piece_model,
)
from ledgersift.llm.words import extend
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    random_prose,
)
from tests.support import to_records

PATH = jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
MODEL = load_piece_model(PATH)
REFERENCE_PROCESSOR = sentencepiece.SentencePieceProcessor(model_file=str(PATH))
PLAIN = Encoder(MODEL, 0)
DROPPING = Encoder(MODEL, 0.3)


def encode_pieces(encoder, texts, keys=None):
    return encoder(pa.array(texts, pa.string()), pa.array(keys or range(len(texts))))[
        0
    ].to_pylist()


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("the a\n=", max_size=200), min_size=1, max_size=4))
def test_matches_sentencepiece_without_dropout_and_round_trips_with_dropout(texts):
    sanitised_texts = [text.replace("▁", "_") for text in texts]
    assert encode_pieces(PLAIN, sanitised_texts) == REFERENCE_PROCESSOR.encode(
        sanitised_texts
    )
    assert [
        REFERENCE_PROCESSOR.decode(ids) if ids else ""
        for ids in encode_pieces(DROPPING, texts)
    ] == texts


def test_long_runs_match_sentencepiece():
    texts = ["a" * 999, " " * 300, "thereon" * 50, "x" + "=" * 64, "ab" * 32]
    assert encode_pieces(PLAIN, texts) == REFERENCE_PROCESSOR.encode(texts)


def test_vectorised_and_heap_merges_drop_the_same_candidates():
    rng = np.random.default_rng(0)
    runs = DROPPING.character_ids[rng.choice([ord(c) for c in " theain"], (300, 20))]
    keys = rng.integers(0, 2**64, 300, np.uint64)
    padded_runs = np.hstack([runs, np.full((300, 1), MODEL.unknown_id, np.int32)])
    DROPPING.merge_together(padded_runs, keys)
    assert padded_runs[:, :-1].tolist() == [
        DROPPING.merge_alone(run.tolist(), int(key)) for run, key in zip(runs, keys)
    ]


def test_dropout_matches_brute_force_merge():
    def brute_force_merge(text, key):
        boundaries = list(range(len(text) + 1))
        while True:
            spans = zip(boundaries, boundaries[1:], boundaries[2:])
            merges = (
                (middle, MODEL.piece_ids.get(text[start:end]))
                for start, middle, end in spans
            )
            candidates = [
                (-MODEL.scores[piece], middle)
                for middle, piece in merges
                if piece and extend(key, middle << ID_BITS | piece) > 0.3 * 2**64
            ]
            if not candidates:
                return [
                    MODEL.piece_ids[text[start:end]]
                    for start, end in pairwise(boundaries)
                ]
            boundaries.remove(min(candidates)[1])

    for key in range(200):
        text = random_prose(key, 1)
        actual = DROPPING.merge_alone(
            [MODEL.piece_ids[character] for character in text], key
        )
        assert [piece for piece in actual if piece != ABSORBED] == brute_force_merge(
            text, key
        )


def test_merges_are_dropped_at_the_configured_rate():
    unmerged = [len(ids) == 2 for ids in encode_pieces(DROPPING, ["a"] * 4000)]
    assert np.mean(unmerged) == pytest.approx(0.3, abs=0.03)
    assert len(encode_pieces(Encoder(MODEL, 1), ["the cat"])[0]) == len(" the cat")


def test_segmentation_is_deterministic_per_id_and_seed_and_round_trips(spark):
    text = random_prose(1, 20)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, random_prose(2, 15_000)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = make_documents(spark, rows)
    round_tripped = to_records(
        decode(encode(docs.selectExpr("*", "0 AS PIECE_IDS"), MODEL), MODEL)
    )
    assert [row["decoded"] for row in round_tripped] == [text for _, text in rows]
    assert_extra_columns_preserved(round_tripped)
    piece_ids = [row["piece_ids"] for row in round_tripped]
    assert piece_ids[0] == piece_ids[1] != piece_ids[2] and piece_ids[5:7] == [None, []]
    reordered = to_records(encode(make_documents(spark, rows[::-1]), MODEL))
    assert [row["piece_ids"] for row in reordered] == piece_ids[::-1]
    assert (
        to_records(encode(docs.limit(1), MODEL, seed=1))[0]["piece_ids"] != piece_ids[0]
    )


def test_decode_handles_control_tokens_invalid_ids_and_incomplete_utf8(spark):
    rows = [
        ([1, MODEL.piece_ids[" a"], 2],),
        ([None, -5, 10**6],),
        ([int(MODEL.byte_ids[0xC3])],),
    ]
    decoded = decode(spark.createDataFrame(rows, "piece_ids array<int>"), MODEL)
    assert [row["decoded"] for row in to_records(decoded)] == [
        "a",
        "⁇  ⁇  ⁇ ",
        "\ufffd",
    ]
