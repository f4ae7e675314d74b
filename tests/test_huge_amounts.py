"""Test a synthetic ledger with extreme amounts against reference SQL that uses 128-bit sums."""

import numpy as np
import pytest

from ledgersift.operators import voronoi
from ledgersift.operators.neighbours import EXACT_RADIUS_FACTOR, ROOT, nearest_regions
from ledgersift.plans import features, reports
from tests import brute_force
from tests.made_up import make_payment, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = [
        make_payment(n, 700 * n, 7.01 + n % 5, account_id=f"ACC{n % 3 % 2}")
        for n in range(120)
    ]
    rows += [
        make_payment(200, 20_990, 1e17, account_id="ACC0"),
        make_payment(201, 60_000, 3e12, account_id="ACC0"),
    ]
    rows += [
        make_payment(300 + n, n, 1e17, account_id="ALWAYS", category="Alone")
        for n in range(3)
    ]
    return write_tables(tmp_path_factory.mktemp("huge"), bank_transactions=rows)


@pytest.mark.filterwarnings("error::RuntimeWarning")
@pytest.mark.parametrize("size", [1e17, 1e30, 1e140])
def test_neighbour_search_stays_exact_with_extreme_outliers(size):
    points = np.random.default_rng(0).normal(size=(1_200, 6))
    points[::400, 0] = size, 3 * size, -size
    actual = voronoi.nearest(
        points, np.full(len(points), np.inf), points, 20, EXACT_RADIUS_FACTOR
    )
    assert np.bincount(actual.query).tolist() == [20] * len(points)
    assert np.sort(actual.distance.reshape(-1, 20)) == pytest.approx(
        brute_force.neighbours(points, 20, points)[1]
    )


@pytest.mark.parametrize("size", [1e17, 1e140])
def test_outlier_pivot_does_not_affect_region_routing(size):
    pivots, queries = np.split(np.random.default_rng(0).normal(size=(240, 6)), [40])
    with_outlier = np.vstack([pivots, np.full(6, size)])
    margin = np.full(len(queries), 0.3)
    expected, actual = (
        nearest_regions({ROOT: pivot_set}, queries, margin, 8)
        for pivot_set in (pivots, with_outlier)
    )
    assert np.array_equal(expected, actual)
