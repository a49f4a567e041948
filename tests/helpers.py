"""Helpers to build test tables and check Spark results against SQL and statistical bounds."""

import io
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillmark.session import BROADCAST_BYTES_KEY, SLICE_ROWS_KEY
from tillmark.sources.schemas import TABLE_SCHEMAS
from tillmark.sources.tables import get_table_path


class InputTables:
    """A directory of input tables, each registered as a DuckDB view."""

    def __init__(self, folder: str, table_names: Iterable[str] = TABLE_SCHEMAS) -> None:
        self.folder = folder
        self._connection = duckdb.connect()
        for table_name in table_names:
            path = Path(get_table_path(folder, table_name))
            source = path / "*.parquet" if path.is_dir() else path
            self._connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{source}'"
            )

    def fetch(self, query: str) -> list[tuple]:
        return self._connection.execute(query).fetchall()

    def assert_states(self, query: str, df: DataFrame) -> None:
        """Assert that ``df`` has the query's column names, types and rows, ignoring row order."""
        actual = df.toArrow()
        expected = self._connection.sql(query).to_arrow_table()
        assert actual.column_names == expected.column_names
        assert list(map(_describe_field_type, actual.schema)) == list(
            map(_describe_field_type, expected.schema)
        )
        assert len(actual) == len(expected)
        for row, expected_row in zip(
            _to_sorted_rows(actual), _to_sorted_rows(expected)
        ):
            assert row == expected_row or list(row) == list(
                map(_to_approx, expected_row)
            )


def external_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_parquet_file(
    path: Path | str, table_name: str, rows: Iterable[tuple]
) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    records = [
        dict(zip(TABLE_SCHEMAS[table_name].names, row, strict=True)) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> InputTables:
    """Write all input tables. Tables missing from ``rows_by_table`` are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet_file(
            get_table_path(str(folder), table_name),
            table_name,
            rows_by_table.get(table_name, []),
        )
    return InputTables(str(folder))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in a deterministic order."""
    return _to_sorted_rows(df.toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the shuffle records and bytes written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    records_written = sum(stage.shuffleWriteRecords() for stage in stages)
    return records_written, sum(stage.shuffleWriteBytes() for stage in stages)


def to_local_path(path: str) -> Path:
    """Convert a path returned by the library to a local path, stripping any ``file:`` scheme."""
    return Path(path.removeprefix("file:"))


@contextmanager
def limits(
    spark: SparkSession, broadcast_bytes: int, slice_rows: int, batch_rows: int = 10_000
) -> Iterator[None]:
    """Temporarily lower the broadcast threshold, maximum rows per slice and Arrow batch size."""
    overrides = {
        BROADCAST_BYTES_KEY: broadcast_bytes,
        SLICE_ROWS_KEY: slice_rows,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def assert_count_within_tolerance(
    count: int, probabilities: list[float] | np.ndarray
) -> None:
    """Assert that ``count`` is within six sigma of the mean for independent Bernoulli trials."""
    probabilities = np.asarray(probabilities, float)
    stddev = np.sqrt(probabilities @ (1 - probabilities))
    assert abs(count - probabilities.sum()) <= 6 * stddev + (6 if stddev else 1e-6)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.7f}" for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _describe_field_type(field: pa.Field) -> str:
    return (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def _to_approx(value: object) -> object:
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
    return value
