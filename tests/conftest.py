"""Shared fixtures for the local Spark session and the sample data directories."""

import os

import pytest

from paysift.session import local_session
from paysift.sources.tables import BUNDLES
from tests import samples


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(sample_root):
    """Dataset of about 1,000 payments."""
    return f"{sample_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(sample_root):
    """Dataset of about 10,000 payments, with enough fraud cases to train a model."""
    return f"{sample_root}/sf0.01"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Dataset of a few hundred synthetic rows per table, including many edge cases."""
    return samples.write_folder(
        tmp_path_factory.mktemp("odd"), samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Dataset in which every table is empty except the model bundles."""
    rows_by_table = {table: [] for table in samples.edge_case_tables()} | {
        BUNDLES: samples.edge_case_bundles()
    }
    return samples.write_folder(tmp_path_factory.mktemp("empty"), rows_by_table)
