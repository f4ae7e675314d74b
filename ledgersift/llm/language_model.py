"""Score texts with an n-gram language model trained on the same corpus.

The model retains every training n-gram, so it grows with the corpus and stays distributed. Texts are stored in
blocks of bounded size. Each block emits its local n-gram counts for aggregation, receives the global counts, and
builds only the states and arcs reachable from its own texts. Blocks are bucketed, so only the counts are
shuffled, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, named
from ledgersift.llm import shared_counts
from ledgersift.llm.backoff_automaton import BackoffAutomaton, TokenStream
from ledgersift.llm.rows import VALID_TEXT, iter_chunk_slices
from ledgersift.sources.bucketed import BucketSpec, store_bucketed
from ledgersift.sources.scratch import PLAIN_ENCODING_OPTIONS, create_scratch_folder

SCORE_SCHEMA = (
    "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, leave_one_out_score double"
)
BLOCK_BYTES = 8 << 20


def score_texts(
    docs: DataFrame,
    is_training: str = "true",
    order: int = 3,
    smoothing: float = 20.0,
    block_bytes: int = BLOCK_BYTES,
    bits_per_hop: int = shared_counts.MAX_BITS_PER_HOP,
) -> DataFrame:
    """Train on the rows matching the SQL predicate ``is_training``, then score all rows.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Returns
    ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the log10
    probability of the text under an add-one unigram model (``base_score``) and the n-gram model (``score``).

    ``score`` is biased upwards for training rows because the model has seen them. ``leave_one_out_score`` excludes
    each token's own occurrence, making training and held-out rows comparable; for held-out rows it equals ``score``.
    Use it for filtering. A very high value indicates that the text's content is duplicated in the corpus.

    A null or empty text contains only the end-of-text token. Duplicate rows and rows with a null ID are included.
    Rows with a null predicate are excluded from training. With no training rows, all scores are 0. Empty input
    produces empty output. Texts are never truncated, and n-grams are identified by their 64-bit hashes.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive")

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _encode_block(batch[row_slice])
                for row_slice in iter_chunk_slices(batch["text"], block_bytes)
            )

    input_df = docs.select(
        *named(
            doc_id="BIGINT(doc_id)",
            is_training=f"({is_training}) IS TRUE",
            text=VALID_TEXT,
        )
    )
    encoded_df = derive(
        input_df.mapInArrow(encode_blocks, "rows binary"),
        holder="monotonically_increasing_id()",
    )
    spark = docs.sparkSession
    blocks_df = store_bucketed(
        encoded_df,
        create_scratch_folder(spark, "texts"),
        BucketSpec.like_shuffle(spark, ["holder"]),
        **PLAIN_ENCODING_OPTIONS,
    )
    hops = shared_counts.plan_hops(blocks_df.count(), bits_per_hop)

    def build_count_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in zip(batch["holder"].to_pylist(), batch["rows"]):
                for n, level in enumerate(_decode_block(block, order)[1].levels):
                    requests = shared_counts.partition_count_requests(
                        block_id, n, level.hashes, level.training_counts, hops[0]
                    )
                    yield from requests.to_batches()

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        texts, stream = _decode_block(block["rows"][0], order)
        levels = responses["part"].to_numpy() >> hops[0]
        global_counts = [
            shared_counts.merge_responses(responses.filter(levels == n))
            for n in range(order)
        ]
        leave_one_out_scores = stream.per_text(
            BackoffAutomaton(
                stream, _leave_one_out_counts(global_counts), smoothing
            ).traverse(stream.tokens)
        )
        automaton = BackoffAutomaton(stream, global_counts, smoothing)
        scores = stream.per_text(automaton.traverse(stream.tokens))
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "is_training": texts["is_training"],
                "n_tokens": stream.sizes,
                "n_known": stream.per_text(
                    np.sign(global_counts[0].counts)[stream.tokens]
                ),
                "train_tokens": np.full(texts.num_rows, global_counts[0].total),
                "base_score": stream.per_text(automaton.unigram_weight[stream.tokens]),
                "score": scores,
                "leave_one_out_score": np.where(
                    texts["is_training"].to_numpy(zero_copy_only=False),
                    leave_one_out_scores,
                    scores,
                ),
            }
        )

    responses_df = shared_counts.resolve_count_requests(
        blocks_df.mapInArrow(build_count_requests, shared_counts.REQUEST_SCHEMA), hops
    )
    return (
        blocks_df.groupBy("holder")
        .cogroup(responses_df.groupBy("holder"))
        .applyInArrow(score_block, SCORE_SCHEMA)
    )


def _leave_one_out_counts(
    global_counts: list[shared_counts.GlobalCounts],
) -> list[shared_counts.GlobalCounts]:
    """Decrement the counts to exclude a training token's own occurrence, leaving the vocabulary unchanged."""
    return [
        level._replace(
            counts=np.maximum(level.counts - 1, 0), total=max(level.total - 1, 0)
        )
        for level in global_counts
    ]


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialise a record batch into a single compressed binary value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink,
        batch.schema,
        options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3)),
    ) as writer:
        writer.write_batch(batch)
    return pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _decode_block(
    block: pa.BinaryScalar, order: int
) -> tuple[pa.RecordBatch, TokenStream]:
    batch = pa.ipc.open_stream(block.as_buffer()).read_next_batch()
    return batch, TokenStream(
        batch["text"], batch["is_training"].to_numpy(zero_copy_only=False), order
    )
