"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from tests import odd_data
from tripmart.session import build_session
from tripmart.sources.database import Database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Write a small dataset with nulls, duplicates and boundary values, and return its path."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_data.write_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Write a dataset of empty tables and return its path."""
    data_dir = tmp_path_factory.mktemp("empty")
    odd_data.write_dataset(data_dir, is_empty=True)
    return str(data_dir)


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "database"))
