"""Shared pytest fixtures for the SparkSession and test datasets."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.helpers import InputTables, limits, external_data_dir, write_tables
from tillmark.session import build_session
from tillmark.sources.workspace import TemporaryWorkspace

GENERATED_DATASET = "built"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        action="append",
        help=f"a folder below TEST_DATA_DIR to test the jobs on, or '{GENERATED_DATASET}' for the odd rows",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables", None) or [
            "sf0.001",
            GENERATED_DATASET,
        ]
        metafunc.parametrize("tables", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4, 2]",  # Four threads, and two attempts per task.
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> InputTables:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows.generate_all_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> InputTables:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables(request: pytest.FixtureRequest, odd_tables: InputTables) -> InputTables:
    return (
        odd_tables
        if request.param == GENERATED_DATASET
        else _load_external_tables(request.param)
    )


@pytest.fixture
def learnable_tables(request: pytest.FixtureRequest) -> InputTables:
    """Return tables with enough lines per merchant to measure model accuracy reliably."""
    datasets = [
        name
        for name in request.config.getoption("tables", None) or []
        if name != GENERATED_DATASET
    ]
    return _load_external_tables(datasets[0] if datasets else "sf0.01")


def _load_external_tables(name: str) -> InputTables:
    return InputTables(external_data_dir(name))


@pytest.fixture
def workspace(spark: SparkSession) -> TemporaryWorkspace:
    return TemporaryWorkspace(spark)


@pytest.fixture(params=["small", "large"])
def any_scale(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with default thresholds, then with low ones to force the large-data code paths."""
    if request.param == "small":
        yield
    else:
        with limits(spark, broadcast_bytes=0, slice_rows=20):
            yield
