"""Readers for the input tables, each stored at ``<data_dir>/<name>.parquet`` (a file or a folder)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.sources.schemas import TABLE_SCHEMAS, to_ddl

LEDGER_TABLE = "bank_transactions"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw booked transactions, including duplicates."""
    return read_table(spark, data_dir, LEDGER_TABLE)


def deduplicate_transactions(transactions_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per transaction, with its ID and ``columns``.

    Rows with the same ID are exact duplicates, so a distinct over the selected columns is enough. Partial
    aggregation collapses them before the shuffle, however often a row is duplicated.
    """
    return transactions_df.select(
        *dict.fromkeys(["transaction_id", *columns])
    ).distinct()


def create_small_dataframe(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from a few rows of Python values, such as fitted parameters."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], schema=to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)
