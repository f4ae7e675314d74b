"""Tests for running the ensemble on a stored ledger sorted by account."""

import json

import pytest

from ledgersift import cli
from ledgersift.detectors.ensemble import fit_ensemble
from ledgersift.features.stored_ledger import StoredLedger
from ledgersift.sources.tables import LEDGER_TABLE, read_ledger, table_path
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    """Return a ledger stored via the CLI, which reads only the transaction columns and so omits ``booked_at``."""
    ledger_dir = str(tmp_path_factory.mktemp("ledger"))
    cli.main(["store", table_path(small_dir, LEDGER_TABLE), ledger_dir])
    return StoredLedger(spark, ledger_dir)


def test_stored_ledger_returns_each_transaction_once_for_skewed_account(
    strained, awkward_dir, tmp_path
):
    ledger_df = read_ledger(strained, awkward_dir)
    stored_ledger = StoredLedger(strained, str(tmp_path))
    stored_ledger.write(ledger_df)
    assert_same_rows(stored_ledger.transactions(), ledger_df.distinct())


def test_fit_on_stored_ledger_matches_unsorted_ledger(stored, fitted):
    assert_same_rows(
        fit_ensemble(stored, fitted.model.settings).results,
        fitted.results.drop("booked_at"),
    )
