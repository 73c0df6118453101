"""Shared fixtures: a local Spark session and synthetic grid datasets."""

import pytest

from gridomen.session import session_builder
from tests import grids


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone has a half-hour offset and DST, to expose time zone dependencies."""
    session = (
        session_builder("gridomen tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_grid(tmp_path_factory):
    return grids.write_dirty_grid(tmp_path_factory.mktemp("odd_grid"))


@pytest.fixture(scope="session")
def empty_grid(tmp_path_factory):
    return grids.write_tables(tmp_path_factory.mktemp("empty_grid"))


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
