"""Helpers for adding, aggregating and validating columns using named SQL expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Convert keyword arguments to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def flag(condition: str) -> str:
    """Convert a condition to 1 if true, or 0 if false or null."""
    return f"IF({condition}, 1, 0)"


def double(value: float | None) -> str:
    """Format a Python float as a SQL literal without losing precision."""
    return "DOUBLE(NULL)" if value is None else f"DOUBLE('{float(value)!r}')"


def existing_columns(rows: DataFrame, *names: str) -> list[str]:
    """Return the requested columns that exist in ``rows``, in the order given."""
    columns = set(rows.columns)
    return [name for name in names if name in columns]


def require_columns(rows: DataFrame, *names: str) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    missing = sorted(set(names) - set(rows.columns))
    if missing:
        raise ValueError(f"input lacks the required column(s): {', '.join(missing)}")


def require_non_null(rows: DataFrame, *names: str) -> DataFrame:
    """Add lazy checks that raise a descriptive error at execution time if any of the given columns is null."""
    return derive(
        rows,
        **{
            name: f"coalesce({name}, raise_error('a row has no {name}'))"
            for name in names
        },
    )
