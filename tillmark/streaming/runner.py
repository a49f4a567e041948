"""File stream sources and helpers for running streaming queries."""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillmark.sources import files
from tillmark.sources.arrivals import unseen_rows
from tillmark.sources.tables import load, get_table_path
from tillmark.sources.workspace import Workspace

# Late rows are never dropped, so state grows with the number of keys and must be stored on disk.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MIN_ROWS_PER_CORE = 25_000


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. It resumes from its checkpoint if it has one."""

    workspace: Workspace
    name: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    """Reads the output the query has written so far."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with an optional trigger, such as ``processingTime="1 minute"``.

        Uses the RocksDB state store unless the session configures another provider.
        """
        conf = self.workspace.spark.conf
        unset_keys = [
            key for key in _ROCKSDB_STATE_CONFIG if conf.get(key, None) is None
        ]
        writer = self.writer.option(
            "checkpointLocation", self.workspace.path("streams", self.name)
        )
        try:
            for key in unset_keys:
                conf.set(key, _ROCKSDB_STATE_CONFIG[key])
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder, regardless of file age."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(folder)


def replay_table(
    workspace: Workspace, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Read a stored input table as a stream, e.g. for a backfill. Later calls pick up new rows.

    A folder is read in place, regardless of its file count. Spark cannot stream a table stored as
    one plain file, so its rows are mirrored to the workspace and split into several batches. An
    existing mirror is always reused, because a checkpoint is tied to its source path.
    """
    spark = workspace.spark
    source_path = get_table_path(data_dir, table)
    mirror_path = workspace.path("arrivals", table)
    schema = load(spark, data_dir, table).schema
    if files.exists(spark, mirror_path) or not files.is_folder(spark, source_path):
        with unseen_rows(workspace, "arrivals", data_dir, table) as changes:
            if changes is not None:
                _append_to_mirror(
                    load(spark, data_dir, table), mirror_path, num_batches
                )
        source_path = f"{mirror_path}/copy-*"
    file_count = len(spark.read.schema(schema).parquet(source_path).inputFiles())
    return read_file_stream(
        spark, source_path, schema, max(math.ceil(file_count / num_batches), 1)
    )


def _append_to_mirror(source_df: DataFrame, mirror_path: str, num_batches: int) -> None:
    """Append rows missing from the mirror, with one file per batch and core for large inputs."""
    spark = source_df.sparkSession
    missing_df = source_df
    existing_copies = files.list_names(spark, mirror_path)
    if existing_copies:
        missing_df = source_df.exceptAll(
            spark.read.schema(source_df.schema).parquet(f"{mirror_path}/copy-*")
        )
    rows_per_batch = missing_df.count() / num_batches
    rows_per_core = max(
        rows_per_batch / spark.sparkContext.defaultParallelism, _MIN_ROWS_PER_CORE
    )
    staging_folder = files.ManagedFolder(
        spark, f"{mirror_path}/_drafts/{uuid.uuid4().hex}"
    )
    writer = missing_df.write.option(
        "maxRecordsPerFile", math.ceil(min(rows_per_batch, rows_per_core))
    )
    writer.parquet(staging_folder.path, mode="append")
    staging_folder.publish_as(f"{mirror_path}/copy-{len(existing_copies)}")


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream on an integer ID column, no matter how late a duplicate arrives.

    Streaming deduplication has no map-side partial aggregation, so duplicates within each Arrow
    batch are dropped before the shuffle. This prevents a heavily duplicated row from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )
