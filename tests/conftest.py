"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tallycart.session import build_session
from tests import shops
from tests.helpers import CLUSTER_PLAN_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_plans(spark):
    with session_settings(spark, CLUSTER_PLAN_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_dir():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("worked"), shops.worked_example())


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("awkward"), shops.edge_case_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return shops.write_shop(
        tmp_path_factory.mktemp("empty"), {"model_nodes": shops.random_model()}
    )


def _test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
