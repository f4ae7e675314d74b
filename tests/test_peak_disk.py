"""Tests that large job stages limit peak disk usage by not retaining all intermediate tables at once."""

import threading
import time
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from ledgersift.config import Tuning
from ledgersift.detectors.ensemble import detect
from ledgersift.detectors.registry import ModelRegistry
from ledgersift.functions.columns import derive
from ledgersift.operators import descent
from ledgersift.operators.graph_walk import LinkedIndex
from ledgersift.operators.neighbours import EXACT_RADIUS_FACTOR, NeighbourIndex
from ledgersift.sources import scratch
from tests import brute_force
from tests.made_up import make_dataframe, make_payment
from tests.support import assert_same_rows, index_by, spark_conf, measure_io
from tests.test_operators import assert_neighbours, vectors


@pytest.fixture
def in_waves(spark):
    with spark_conf(
        spark, {Tuning.WAVE_ROWS_PER_CORE.key: "1", Tuning.MAX_REGION_ROWS.key: "50"}
    ):
        yield


@pytest.fixture
def held(spark):
    """Return a function that lists the test's Parquet files currently in the application's scratch directory."""
    scratch_dir = Path(urlparse(scratch.get_application_folder(spark)).path)
    initial_files = set(scratch_dir.rglob("part-*.parquet"))
    return lambda: set(scratch_dir.rglob("part-*.parquet")) - initial_files


def test_final_message_files_are_deleted_incrementally_as_lists_are_written(
    spark, in_waves, held, monkeypatch
):
    index, assigned_df = NeighbourIndex.build(
        vectors(spark, np.random.default_rng(0).normal(size=(400, 2))), 3
    )
    message_bytes = []

    def record_message_bytes(df):
        message_bytes.append(
            sum(path.stat().st_size for path in held() if "/messages-" in str(path))
        )
        return df

    def store_waves_spy(waves, path, **options):
        return scratch.store_waves(map(record_message_bytes, waves), path, **options)

    monkeypatch.setattr(descent, "store_waves", store_waves_spy)
    assert (
        descent.build_neighbour_graph(index, assigned_df, 3)
        .lists.where("size(neighbours) = 3")
        .count()
        == 400
    )
    assert message_bytes[-1] < message_bytes[-index.waves] / 2


def test_neighbour_queries_shuffle_indexed_points_in_packed_batches(spark):
    points, queries = np.split(
        np.random.default_rng(1).integers(9, size=(6_010, 34)).astype(float), [6_000]
    )
    (index, _), results = NeighbourIndex.build(vectors(spark, points), 20), []
    metrics = measure_io(
        spark,
        lambda: results.append(
            index.neighbours_of(vectors(spark, queries, "q"), 20, EXACT_RADIUS_FACTOR)
        ),
    )
    assert_neighbours(
        index_by("id", results[0]), "q", brute_force.neighbours(points, 20, queries)
    )
    assert metrics["shuffled"] < len(points) / 10 and metrics[
        "shuffled_bytes"
    ] < 100 * len(points)


@pytest.fixture
def releases(monkeypatch):
    """Return a list that records calls to ``release_shuffles``, treating every write as long-running."""
    calls = []
    monkeypatch.setattr(scratch, "LONG_WRITE_SECONDS", 0)
    monkeypatch.setattr(scratch, "release_shuffles", calls.append)
    return calls


def test_model_points_are_saved_in_batches_of_regions(
    spark, fitted, in_waves, tmp_path
):
    index, assigned_df = NeighbourIndex.build(
        vectors(spark, np.random.default_rng(2).normal(size=(1_000, 34))), 20
    )
    linked_index = LinkedIndex.of(index, derive(assigned_df, links="X'01000000'"))
    registry = ModelRegistry(spark, str(tmp_path))
    model = replace(
        fitted.model, density=replace(fitted.model.density, index=linked_index)
    )
    fit_result = fitted._replace(
        model=model, results=scratch.materialise(fitted.results, "test")
    )
    assert (
        measure_io(spark, lambda: registry.save(fit_result))["shuffled"]
        < 2.1 * index.size
    )
    saved_df = registry.load().density.index.points
    assert_same_rows(saved_df, linked_index.points.select(saved_df.columns))
    writes_df = saved_df.selectExpr(
        "region", "regexp_extract(input_file_name(), 'part-[0-9]+-(.{36})') AS write"
    ).distinct()
    regions, write_ids = zip(*writes_df.collect())
    assert len(set(regions)) == len(regions) and len(set(write_ids)) == 4


def test_long_running_write_releases_shuffle_files_before_next_write(
    spark, monkeypatch
):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    monkeypatch.setattr(scratch, "LONG_WRITE_SECONDS", 0)
    initial_files = list_shuffle_files()
    scratch.materialise(spark.range(1_000).repartition(3), "test")
    deadline = time.monotonic() + 20
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not list_shuffle_files() - initial_files


@pytest.mark.parametrize("has_model", [False, True], ids=["fitting", "scoring"])
def test_detect_retains_no_features_and_one_copy_of_transactions(
    spark, fitted, held, has_model
):
    batch_df = make_dataframe(spark, [make_payment(n, n, 1.0 + n) for n in range(5)])
    assert detect(batch_df, fitted.model if has_model else None).count() == 5
    table_columns = {path.parent: pq.read_schema(path).names for path in held()}
    assert [
        sum(name in columns for columns in table_columns.values())
        for name in ("hour_sin", "merchant")
    ] == [0, 1]
