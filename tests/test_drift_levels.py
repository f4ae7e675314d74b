"""Test the rounding used to identify distinct values in the drift report."""

import numpy as np
import pyarrow as pa

from ledgersift.features.drift import DECIMALS, bround_sql


def test_fast_rounding_matches_bround_for_ties_and_extreme_values(spark):
    rng = np.random.default_rng(0)
    samples = rng.normal(size=50_000) * 10.0 ** rng.integers(-9, 12, size=50_000)
    ties = (np.rint(samples * 10**DECIMALS) + 0.5) / 10**DECIMALS
    values = [
        *samples,
        *ties,
        *np.nextafter(ties, 0),
        0.0,
        -0.0,
        1e308,
        np.inf,
        -np.inf,
        np.nan,
        None,
    ]
    df = spark.createDataFrame(pa.table({"value": values}))
    assert (
        df.where(
            f"NOT STRING({bround_sql('value')}) <=> STRING(bround(value, {DECIMALS}))"
        ).count()
        == 0
    )
