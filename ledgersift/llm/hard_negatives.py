"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Every anchor is scored against every row, shard by shard. The scored pairs are encoded as composite keys of anchor,
descending score and id, so one shuffle both groups and sorts them (a secondary sort). An iterator then scans each
anchor's ranking: a positive opens a score window, and subsequent negatives fill it. Only a few rows are buffered,
never an anchor's full ranking.

Pairs are pruned before the shuffle. The first pass finds the positives; in the second, each shard emits only its
local top-k negatives per window, which together must contain the global top-k. The result is exact.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, double, named
from ledgersift.llm.shards import MAX_COMPONENTS, cogroup_by_shard
from ledgersift.operators.arrow import single
from ledgersift.session import parallelism
from ledgersift.sources.scratch import materialise_with_cleanup, materialise

TRIPLET_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
SCORES_PER_BATCH = 1 << 18
PAIRS_PER_PARTITION = 1_000_000

_PAIR_SCHEMA = "anchor bigint, score bigint, vec_id bigint"
_INT64_MIN = -(1 << 63)
# Unsigned and big-endian, so that bytewise key order matches the numeric order of the three fields.
_KEY_FORMAT = ">QQQ"


@dataclass(frozen=True)
class MiningParams:
    """For each of an anchor's top ``positives``, select the top ``negatives`` within ``percent`` to 100% of its score.

    Each component ``x`` is quantised to ``floor(scale * x)``, so scores are integers and reproducible across machines.
    """

    positives: int = 5
    negatives: int = 5
    percent: int = 80
    scale: float = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1 or not 0 <= self.percent <= 100:
            raise ValueError(
                "positives and negatives must be at least 1, and percent must lie in [0, 100]"
            )

    def lowest_score[T: (int, np.ndarray)](self, positive_score: T) -> T:
        hundreds, remainder = divmod(positive_score, 100)
        return hundreds * self.percent - -remainder * self.percent // 100


class Pair(NamedTuple):
    anchor: int
    score: int
    vec_id: int
    is_positive: bool

    def packed(self) -> tuple[bytes, bool]:
        return (
            struct.pack(
                _KEY_FORMAT,
                self.anchor - _INT64_MIN,
                ~self.score - _INT64_MIN,
                self.vec_id - _INT64_MIN,
            ),
            self.is_positive,
        )

    @classmethod
    def unpacked(cls, key: bytes, is_positive: bool) -> Pair:
        anchor, inverted_score, vec_id = struct.unpack(_KEY_FORMAT, key)
        return cls(
            anchor + _INT64_MIN,
            ~(inverted_score + _INT64_MIN),
            vec_id + _INT64_MIN,
            is_positive,
        )


@dataclass
class _Window:
    positive: Pair
    lowest_score: int
    taken: int = 0


def mine_negatives(
    rows: DataFrame,
    is_anchor: str = "true",
    mining: MiningParams = MiningParams(),
    shard_rows: int | None = None,
) -> DataFrame:
    """Return triplets (``TRIPLET_SCHEMA``) for the rows that match the SQL predicate ``is_anchor``.

    The input needs ``vec_id``, ``embedding`` and ``label`` columns. Rows are ranked by descending inner product with
    the anchor, with ties broken by smallest id. Positives are other rows with the anchor's label. Window bounds are
    inclusive; the window for a score below 0 is empty.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated
    by id, keeping the smallest by label and vector. Shorter vectors are zero-padded. Empty input returns no rows.
    Raises ``ValueError`` if vector norms are large enough that a score could overflow 63 bits.
    """
    spark = rows.sparkSession

    def compute() -> DataFrame:
        vectors_df = materialise(
            _quantise_embeddings(rows, is_anchor, mining.scale), "vectors"
        )
        squared_norm = "aggregate(vector, 0D, (total, x) -> total + x * x)"
        stat_exprs = (
            "count(*)",
            "count_if(is_anchor)",
            "max(size(vector))",
            f"max({squared_norm})",
        )
        n_rows, n_anchors, width, max_score = (
            stat or 0 for stat in vectors_df.selectExpr(*stat_exprs).first()
        )
        if max_score >= 2.0**62:
            raise ValueError(
                f"scores of up to {max_score:.3g} are too large; lower the scale"
            )
        rows_per_shard = (
            shard_rows
            or min(MAX_COMPONENTS // max(width, 1), n_rows // parallelism(spark)) + 1
        )
        n_shards = n_rows // rows_per_shard + 1
        sharded_df = derive(vectors_df, shard=f"pmod(xxhash64(vec_id), {n_shards})")
        # Doubles multiply much faster than integers, and are exact as long as every sum fits in 53 bits.
        build_shard = partial(
            _Shard,
            mining=mining,
            width=width,
            dtype=np.float64 if max_score < 2.0**52 else np.int64,
        )

        def search_shards(anchors_df: DataFrame, search_fn: Callable) -> DataFrame:
            queries_df = derive(
                anchors_df, shard=f"explode(sequence(0L, {n_shards - 1}L))"
            )
            return cogroup_by_shard(
                sharded_df,
                queries_df,
                n_shards,
                lambda table: partial(search_fn, build_shard(table)),
                _PAIR_SCHEMA,
            )

        anchors_df = vectors_df.where("is_anchor")
        rank_expr = (
            "row_number() OVER (PARTITION BY anchor ORDER BY score DESC, vec_id)"
        )
        ranked_df = derive(search_shards(anchors_df, _Shard.positives), place=rank_expr)
        positives_df = materialise(
            ranked_df.where(f"place <= {mining.positives}").drop("place"), "positives"
        )
        windows_df = positives_df.groupBy(*named(vec_id="anchor")).agg(
            *named(ceilings="collect_set(score)")
        )
        negatives_df = search_shards(
            anchors_df.join(windows_df, "vec_id"), _Shard.negatives
        )

        pairs_df = derive(positives_df, is_positive="true").union(
            derive(negatives_df, is_positive="false")
        )
        max_pairs = n_anchors * n_shards * mining.positives * mining.negatives
        sorted_rdd = pairs_df.rdd.map(
            lambda row: Pair(*row).packed()
        ).repartitionAndSortWithinPartitions(
            max(parallelism(spark), max_pairs // PAIRS_PER_PARTITION), _anchor_hash
        )
        return spark.createDataFrame(
            sorted_rdd.mapPartitions(partial(fill_windows, mining=mining)),
            TRIPLET_SCHEMA,
        )

    return materialise_with_cleanup(spark, "hard-negatives", compute)


def fill_windows(
    keyed: Iterable[tuple[bytes, bool]], mining: MiningParams
) -> Iterator[tuple[int, ...]]:
    """Yield triplets from a sorted stream of packed pairs in a single pass."""
    pairs = (Pair.unpacked(*entry) for entry in keyed)
    for anchor, ranking in groupby(pairs, key=lambda pair: pair.anchor):
        windows: list[_Window] = []
        for score, tied_pairs in groupby(ranking, key=lambda pair: pair.score):
            # A negative may sort before a tied positive, so buffer the top negatives until all tied pairs are read.
            buffered_negatives = []
            for pair in tied_pairs:
                if pair.is_positive and len(windows) < mining.positives:
                    windows.append(_Window(pair, mining.lowest_score(score)))
                elif (
                    not pair.is_positive and len(buffered_negatives) < mining.negatives
                ):
                    buffered_negatives.append(pair.vec_id)
            for window in (
                window for window in windows if score >= window.lowest_score
            ):
                for negative_id in buffered_negatives[
                    : mining.negatives - window.taken
                ]:
                    window.taken += 1
                    yield anchor, window.positive.vec_id, window.taken, negative_id, window.positive.score, score


def _anchor_hash(key: bytes) -> int:
    return zlib.crc32(key[:8])


def _quantise_embeddings(rows: DataFrame, is_anchor: str, scale: float) -> DataFrame:
    """Return one quantised vector per id. Components remain doubles so that flooring cannot overflow."""
    columns = named(
        vec_id="BIGINT(vec_id)",
        label="STRING(label)",
        vector="CAST(embedding AS ARRAY<DOUBLE>)",
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < DOUBLE('Infinity'))"
    valid_df = (
        rows.select(*columns, *named(is_anchor=f"({is_anchor}) IS TRUE"))
        .dropna()
        .where(is_finite)
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        *named(first="min(struct(label, vector))", is_anchor="any(is_anchor)")
    )
    scaled_expr = f"transform(first.vector, x -> x * {double(scale)})"
    quantised_expr = f"transform({scaled_expr}, x -> rint(x) - INT(rint(x) > x))"
    return deduplicated_df.select(
        "vec_id", "is_anchor", "first.label", *named(vector=quantised_expr)
    )


def _pad_lists(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type, filler: int = 0
) -> np.ndarray:
    lists = single(lists)
    matrix = np.full((len(lists), width), filler, dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


class _Shard:
    """The vectors of one shard, sorted by id so that score ties resolve to the smallest id."""

    def __init__(self, rows: pa.Table, mining: MiningParams, width: int, dtype: type):
        rows = rows.sort_by("vec_id")
        self.mining = mining
        self.to_matrix = partial(_pad_lists, width=width, dtype=dtype)
        self.ids, self.vectors = rows["vec_id"].to_numpy(), self.to_matrix(
            rows["vector"]
        )
        self.labels = single(rows["label"]).dictionary_encode()

    def positives(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for anchors, scores, is_same_label in self._scored(queries):
            is_not_self = anchors["vec_id"].to_numpy()[:, None] != self.ids
            yield self._pairs(
                anchors,
                scores,
                _top_k_indices(
                    scores, is_same_label & is_not_self, self.mining.positives
                ),
            )

    def negatives(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for anchors, scores, is_same_label in self._scored(queries):
            top_indices = []
            for upper_bound in _pad_lists(
                anchors["ceilings"], self.mining.positives, np.int64, _INT64_MIN // 2
            ).T[:, :, None]:
                in_window = (scores <= upper_bound) & (
                    scores >= self.mining.lowest_score(upper_bound)
                )
                top_indices.append(
                    _top_k_indices(
                        scores, in_window & ~is_same_label, self.mining.negatives
                    )
                )
            yield self._pairs(anchors, scores, np.unique(np.concatenate(top_indices)))

    def _scored(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batches of anchors with their scores against every row in the shard and a same-label mask."""
        batch_size = SCORES_PER_BATCH // len(self.ids) + 1
        for anchors in (
            queries[start : start + batch_size]
            for start in range(0, queries.num_rows, batch_size)
        ):
            scores = (self.to_matrix(anchors["vector"]) @ self.vectors.T).astype(
                np.int64
            )
            label_codes = (
                pc.index_in(anchors["label"], self.labels.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            yield anchors, scores, label_codes[
                :, None
            ] == self.labels.indices.to_numpy()

    def _pairs(
        self, anchors: pa.RecordBatch, scores: np.ndarray, flat_indices: np.ndarray
    ) -> pa.RecordBatch:
        anchor_idx, row_idx = np.divmod(flat_indices, len(self.ids))
        columns = {
            "anchor": anchors["vec_id"].take(anchor_idx),
            "score": scores.ravel()[flat_indices],
            "vec_id": self.ids[row_idx],
        }
        return pa.record_batch(columns)


def _top_k_indices(scores: np.ndarray, is_eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the flat indices of each anchor's ``k`` highest eligible scores."""
    remaining = np.where(is_eligible, scores, _INT64_MIN)
    row_offsets = np.arange(len(scores)) * scores.shape[1]
    top_indices = []
    for _ in range(k):
        best_idx = row_offsets + remaining.argmax(axis=1)
        top_indices.append(best_idx[remaining.ravel()[best_idx] > _INT64_MIN])
        remaining.ravel()[best_idx] = _INT64_MIN
    return np.concatenate(top_indices)
