import os
from pathlib import Path

import pytest

from ledgersift.config import Settings
from ledgersift.detectors.ensemble import fit_ensemble
from ledgersift.detectors.registry import ModelRegistry
from ledgersift.session import build_session
from ledgersift.sources.scratch import CHECKPOINT_CONF_KEY
from ledgersift.sources.tables import read_ledger
from tests.made_up import write_edge_case_tables
from tests.support import STRESS_CONF, spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Fail on codegen compile errors instead of logging them and falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
        # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_CONF_KEY, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def strained(spark):
    """Configure Spark so that small tables exercise the large-table code paths."""
    with spark_conf(spark, STRESS_CONF):
        yield spark


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def fitted(spark, small_dir):
    return fit_ensemble(read_ledger(spark, small_dir), Settings(exact_neighbours=True))


@pytest.fixture(scope="session")
def registry(spark, fitted, tmp_path_factory):
    model_registry = ModelRegistry(spark, str(tmp_path_factory.mktemp("model")))
    model_registry.save(fitted)
    return model_registry
