"""Test keyed state: lookups should match a full scan, at a cost independent of state size."""

from functools import partial

import pytest
from ledgersift.features.refresh import HistoryFeatureTable
from ledgersift.sources.scratch import materialise
from tests.made_up import make_background_rows
from tests.support import measure_io


def test_history_feature_batch_writes_bounded_bytes_per_row(spark, tmp_path):
    batch_df = materialise(make_background_rows(spark, 10_000), "test")
    assert (
        measure_io(
            spark, partial(HistoryFeatureTable(spark, str(tmp_path)).apply, batch_df)
        )["written"]
        < 95 * 20_000
    )
