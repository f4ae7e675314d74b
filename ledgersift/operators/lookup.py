"""Joins against lookup tables of any size, with handling for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.config import Tuning
from ledgersift.functions.columns import derive, named
from ledgersift.operators.slices import SliceBoundaries
from ledgersift.session import estimated_bytes
from ledgersift.sources.scratch import materialise

SALT = "_salt"
BYTES_PER_KEY = 16
# Size of one Bloom filter word when stored as a row of a broadcast table.
BYTES_PER_WORD = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit. Keys can compress well, so also count rows unless it is tiny."""
    size_bytes = estimated_bytes(df)
    max_bytes = Tuning.BROADCAST_BYTES.of(df.sparkSession)
    max_rows = max_bytes // BYTES_PER_KEY
    return size_bytes <= max_rows or (
        size_bytes <= max_bytes and df.count() <= max_rows
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id_cols: Sequence[str] = ("transaction_id",),
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to a materialised ``lookup_df`` that has one row per key.

    A small lookup table is broadcast. Otherwise a shuffle join is used, with hot keys salted by ranges of
    ``row_id_cols``. Skew is measured on ``like`` if given: a DataFrame with the same keys that is cheaper to scan.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    boundaries = SliceBoundaries.measure(
        df if like is None else like, join_keys, row_id_cols
    )
    return (
        boundaries.assign(df, name=SALT)
        .join(boundaries.to_every_slice(lookup_df, SALT), [SALT, *join_keys], "left")
        .drop(SALT)
    )


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Drop rows of a large ``df`` whose key is not in a small ``batch_df``, to reduce the shuffle in a later join.

    If the batch is too large to broadcast, filtering would save little, so ``df`` is returned unchanged.
    """
    keys_df = batch_df.select(*join_keys)
    return (
        df.join(F.broadcast(keys_df), list(join_keys), "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def semi_join(
    df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows of ``df`` whose key is in ``batch_df`` (of any size). Both should be materialised."""
    keys_df = batch_df.select(*join_keys)
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), list(join_keys), "left_semi").select(
            df.columns
        )
    flagged_keys_df = materialise(
        keys_df.distinct().selectExpr("*", "true AS _wanted"), "keys"
    )
    joined_df = lookup(
        df.selectExpr("*", "xxhash64(*) AS _row"), flagged_keys_df, join_keys, ["_row"]
    )
    return joined_df.where("_wanted").select(df.columns)


def anti_join(
    df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows of ``df`` whose key is not in ``batch_df``. Both should be materialised.

    If ``df`` is large, only rows that match a Bloom filter of the batch's keys are shuffled. The filter's size is
    bounded, so a very large batch only raises the false positive rate.
    """
    keys_df = batch_df.select(*join_keys)
    max_bytes = Tuning.BROADCAST_BYTES.of(df.sparkSession)
    if (
        estimated_bytes(df) <= max_bytes
        or keys_df.dtypes != df.select(*join_keys).dtypes
    ):
        return df.join(keys_df, list(join_keys), "left_anti")
    hash_sql = f"xxhash64({', '.join(join_keys)})"
    word_index_sql = f"pmod({hash_sql}, {max(max_bytes // BYTES_PER_WORD, 1)})"
    bitmask_sql = f"(shiftleft(1L, INT({hash_sql} >>> 58)) | shiftleft(1L, INT(({hash_sql} >>> 52) & 63)))"
    bloom_df = keys_df.groupBy(*named(_word=word_index_sql)).agg(
        *named(_bits=f"bit_or({bitmask_sql})")
    )
    probed_df = derive(df, _word=word_index_sql).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    might_contain_sql = f"_bits & {bitmask_sql} <=> {bitmask_sql}"
    false_positives_df = probed_df.where(might_contain_sql).join(
        keys_df, list(join_keys), "left_anti"
    )
    return false_positives_df.unionByName(
        probed_df.where(f"NOT ({might_contain_sql})")
    ).drop("_word", "_bits")
