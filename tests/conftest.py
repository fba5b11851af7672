import os
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from appvitals.session import build_local_session
from appvitals.sources.warehouse import Table, Warehouse
from tests.builders import DataFolder
from tests.odd_data import make_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def shuffle_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("shuffles")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shuffle_dir) -> Iterator[SparkSession]:
    session = build_local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.local.dir": str(shuffle_dir),
            # Fail any job whose plan contains an implicit Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return DataFolder(tmp_path_factory.mktemp("odd")).add(**make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def data(tmp_path) -> DataFolder:
    return DataFolder(tmp_path / "raw")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, target) -> Warehouse:
    return Warehouse(spark, target)


@pytest.fixture
def fail_write(monkeypatch):
    """Return a function that makes one write to a table fail after `skip` successful writes."""
    original_writer = Table._writer

    def inject_failure(table_name: str, skip: int = 0) -> None:
        call_counter = count()

        def failing_writer(table: Table, df):
            if table.spec.name == table_name and next(call_counter) == skip:
                raise OSError("the job was stopped")
            return original_writer(table, df)

        monkeypatch.setattr(Table, "_writer", failing_writer)

    return inject_failure


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
