"""Label encoding for the categorical columns used by the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, flag
from ledgersift.operators.lookup import lookup
from ledgersift.operators.slices import slice_by
from ledgersift.sources.scratch import materialise

CATEGORICAL_COLUMNS = ("merchant", "channel", "ip_country", "category")
ENCODED_COLUMNS = tuple(f"{column}_enc" for column in CATEGORICAL_COLUMNS)
DICTIONARY_SCHEMA = "dimension string, value string, code bigint"

NULL_PLACEHOLDER = "None"
UNSEEN_CODE = -1
UNSEEN_COUNT_SQL = " + ".join(
    flag(f"{column} = {UNSEEN_CODE}") for column in ENCODED_COLUMNS
)


def _fill_null_sql(column: str) -> str:
    return f"coalesce({column}, '{NULL_PLACEHOLDER}')"


def fit_dictionaries(transactions: DataFrame) -> DataFrame:
    """Index each column's distinct values from 0 in code-point order. Materialise the result before using it."""
    structs = ", ".join(
        f"struct('{column}' AS dimension, {_fill_null_sql(column)} AS value)"
        for column in CATEGORICAL_COLUMNS
    )
    distinct_values = materialise(
        transactions.selectExpr(f"inline(array({structs}))").distinct(), "values"
    )
    indexed = (
        slice_by(distinct_values, ["dimension"], ["value"])
        .with_running_sums(_n="1")
        .rows
    )
    return indexed.selectExpr("dimension", "value", "_n_before AS code")


def encode_categoricals(
    df: DataFrame,
    dictionaries: DataFrame,
    id_columns: Sequence[str] = ("transaction_id",),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the four encoded columns. Values missing from the dictionaries are encoded as -1."""
    like = df if like is None else like
    for column, encoded_column in zip(CATEGORICAL_COLUMNS, ENCODED_COLUMNS):
        dictionary = dictionaries.where(f"dimension = '{column}'").selectExpr(
            "value AS _text", f"code AS {encoded_column}"
        )
        keyed_df, keyed_like = (
            derive(frame, _text=_fill_null_sql(column)) for frame in (df, like)
        )
        df = lookup(keyed_df, dictionary, ["_text"], id_columns, keyed_like)
    return derive(
        df, **{name: f"coalesce({name}, {UNSEEN_CODE})" for name in ENCODED_COLUMNS}
    ).drop("_text")


def encode_categoricals_by_group(df: DataFrame, group_key: str) -> DataFrame:
    """Label-encode the categorical columns within each group. The caller must check group sizes first."""
    ranks = (
        f"dense_rank() OVER (PARTITION BY {group_key} ORDER BY {_fill_null_sql(name)}) - 1L"
        for name in CATEGORICAL_COLUMNS
    )
    return derive(df, **dict(zip(ENCODED_COLUMNS, ranks)))
