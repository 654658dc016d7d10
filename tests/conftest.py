"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from catchment.session import get_local_session
from tests.datasets import make_edge_case_tables, write_dataset
from tests.support import CLUSTER_PLAN_CONF, configured


@pytest.fixture(scope="session")
def spark():
    session = get_local_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    """Return the path of an edge-case dataset with hot keys, nulls, duplicates, ties and extreme values."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture
def cluster_plans(spark):
    """Force small inputs to use the query plans intended for large data."""
    with configured(spark, CLUSTER_PLAN_CONF):
        yield
