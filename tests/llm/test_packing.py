from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgersift.llm import jobs
from ledgersift.llm.packing import (
    PackingPattern,
    TextEncoder,
    assemble_sequences,
    tokenise_and_chunk,
    pack_sequences,
    plan_patterns,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_prose
from tests.support import index_by, to_records

PATH = jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER)
TOKENIZER = Tokenizer.from_file(str(PATH))
ENCODER = TextEncoder(PATH.read_text(encoding="utf-8"))


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None)
@given(st.text() | st.text("aΣ's \n\u0301\u00a0\x1c\x011."))
def test_per_word_encoding_matches_full_text_encoding(text):
    assert ENCODER.by_word
    assert (
        unpack_token_ids(ENCODER(pa.array([text]))[0])
        == TOKENIZER.encode(text, add_special_tokens=False).ids
    )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    encoder = TextEncoder(
        jobs.resolve_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    assert (
        encoder.tokenizer.decode(unpack_token_ids(encoder(pa.array(["a  b\n"]))[0]))
        == "a  b\n"
    )


def test_shortest_pack_is_filled_first():
    expected = [
        PackingPattern(9, (7, 2), 1),
        PackingPattern(9, (6, 3), 3),
        PackingPattern(7, (7,), 1),
    ]
    assert plan_patterns({7: 2, 6: 3, 3: 3, 2: 1}, 10) == expected
    assert plan_patterns({3: 10**12}, 10) == [
        PackingPattern(9, (3, 3, 3), 10**12 // 3),
        PackingPattern(3, (3,), 1),
    ]


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 15)))
def test_histogram_packing_matches_sequential_packing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        packs = sorted(
            [packs[0] + length, *packs[1:]]
            if packs and packs[0] + length <= 20
            else [length, *packs]
        )
    patterns = plan_patterns(histogram, 20)
    assert (
        sorted(pattern.filled for pattern in patterns for _ in range(pattern.packs))
        == packs
    )
    assert (
        Counter(
            length for pattern in patterns for length in pattern.lengths * pattern.packs
        )
        == histogram
    )


def test_assembled_sequences_contain_each_token_exactly_once(strained):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_prose(n, n % 9) for n in range(60)),
                random_prose(0, 500),
                *[random_prose(1, 1)] * 90,
            ]
        )
    )
    rows += [(None, "no id"), (500, "twice"), (500, "twice")]
    chunks_df = tokenise_and_chunk(
        make_documents(strained, rows), PATH, end_id=1, capacity=128
    )
    packed_df = pack_sequences(
        chunks_df.selectExpr("*", "'own' AS _slice", "'replaced' AS offset"),
        capacity=128,
    )
    chunks = to_records(packed_df)
    sequences = index_by(
        "sequence_id", assemble_sequences(packed_df, capacity=128, pad_id=7)
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 128])
            for start in range(0, len(ids), 128)
        )
    actual = Counter()
    for chunk in chunks:
        ids = unpack_token_ids(sequences[chunk["sequence_id"]]["ids"])[
            chunk["offset"] :
        ][: chunk["length"]]
        actual[chunk["doc_id"], chunk["start"], chunk["doc_tokens"], *ids] += 1
    assert actual == expected and {chunk["_slice"] for chunk in chunks} == {"own"}
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        unpack_token_ids(row["ids"])[row["n_tokens"] :] == [7] * (128 - row["n_tokens"])
        for row in sequences.values()
    )
    assert sum(chunk["length"] for chunk in chunks) >= 0.97 * 128 * len(sequences)


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_sequences(
            spark.createDataFrame([(1, 0, 9)], "doc_id int, start int, length int"),
            capacity=8,
        )
