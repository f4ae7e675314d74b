"""Tests for which tables the ensemble-related jobs retain on disk and how they are compressed."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgersift.config import Settings
from ledgersift.detectors.lof import score_outliers
from ledgersift.plans import detectors, service
from ledgersift.sources.scratch import get_application_folder
from tests.made_up import make_item, make_payment, make_request, write_tables
from tests.test_operators import vectors


@pytest.fixture
def kept(spark):
    """Return a function that reads the columns and codecs of files the test has left in the scratch directory."""
    scratch_dir = Path(urlparse(get_application_folder(spark)).path)
    initial_files = set(scratch_dir.rglob("part-*.parquet"))

    def get_columns_and_codecs():
        files = [
            pq.ParquetFile(path)
            for path in set(scratch_dir.rglob("part-*.parquet")) - initial_files
        ]
        codecs = {
            file.metadata.row_group(0).column(0).compression
            for file in files
            if file.num_row_groups
        }
        return {name for file in files for name in file.schema_arrow.names}, codecs

    return get_columns_and_codecs


def test_score_outliers_retains_only_outlier_factors(spark, kept):
    assert (
        score_outliers(
            vectors(spark, np.arange(60.0).reshape(30, 2) ** 2), Settings()
        ).count()
        == 30
    )
    assert kept()[0] == {"id", "outlier_factor"}


def test_approx_nearest_neighbours_retains_no_features_or_points(spark, kept, tmp_path):
    data_dir = write_tables(
        tmp_path, bank_transactions=[make_payment(n, n, 1.0 + n) for n in range(5)]
    )
    assert detectors.approx_nearest_neighbours(spark, data_dir).count() == 5 * 4
    assert not kept()[0] & {"hour_sin", "point"}


def test_request_scoring_retains_only_responses(
    spark, registry, kept, tmp_path, monkeypatch
):
    monkeypatch.setattr(service, "ledger_registry", lambda *_: registry)
    assert (
        service.request_envelopes(
            spark,
            write_tables(tmp_path, score_requests=[make_request(1, [make_item()])]),
        ).count()
        == 1
    )
    columns, codecs = kept()
    assert not columns & {"items", "hour_sin"} and codecs == {"ZSTD"}
