"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from skytally.session import build_session
from skytally.sources.scratch import SHARED_FOLDER_SETTING
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "skytally tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset checks that no result depends on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_values = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample dataset: one year of a mid-sized airline's feeds."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return datasets.write_sources(
        tmp_path_factory.mktemp("messy"), datasets.messy_airline()
    )


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    return datasets.write_sources(
        tmp_path_factory.mktemp("tiny"), datasets.tiny_airline()
    )


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")
