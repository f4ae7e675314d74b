"""Test helpers for comparing results, querying DuckDB and collecting Spark metrics."""

import math
from collections import Counter
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb

from ledgersift.config import Tuning
from ledgersift.sources.schemas import TABLE_SCHEMAS

# Force tiny slices, regions and buckets, and disable broadcasting of stored tables.
STRESS_CONF = {
    Tuning.MAX_SLICE_ROWS.key: "24",
    Tuning.BROADCAST_BYTES.key: "0",
    Tuning.MAX_REGION_ROWS.key: "64",
    Tuning.BUCKET_BYTES.key: "8000",
}


@contextmanager
def spark_conf(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def query_duckdb(data_dir, query) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        cursor = connection.execute(query)
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def to_records(df) -> list[dict]:
    return df if isinstance(df, list) else df.toArrow().to_pylist()


def schema_ddl(df) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def index_by(key, df) -> dict:
    rows = to_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def is_close(actual, expected, tolerance) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that column names, column order and row values match, ignoring row order."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    approx_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float | list)
    }
    sort_cols = sorted(actual[0], key=lambda name: name in approx_cols)

    def sort_key(row):
        return [repr(row[name]) for name in sort_cols]

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            col: (row[col], expected_row[col])
            for col in row
            if not is_close(row[col], expected_row[col], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {row}"


def shuffle_row_counts(df) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle."""

    def iter_shuffle_counts(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_shuffle_counts(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


def measure_io(spark, action) -> Counter:
    """Run ``action`` and return its ``shuffled`` rows, ``shuffled_bytes``, and bytes ``read`` and ``written``."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = gateway.new_array(gateway.jvm.double, 0)
        any_status = gateway.jvm.java.util.ArrayList()
        newest_first = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, any_status)
            .iterator()
        )
        while newest_first.hasNext():
            yield newest_first.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    metrics = Counter()
    # Disable vectored I/O because Spark's input metrics exclude asynchronous Parquet reads.
    with spark_conf(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        action()
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages()
    ):
        metrics.update(read=stage.inputBytes(), shuffled=stage.shuffleWriteRecords())
        metrics.update(
            written=stage.outputBytes(), shuffled_bytes=stage.shuffleWriteBytes()
        )
    return metrics
