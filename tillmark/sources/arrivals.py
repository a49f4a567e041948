"""Detect an input table's unprocessed files using only file metadata."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillmark.operators.staging import pin
from tillmark.sources import files
from tillmark.sources.merging import MergingTable
from tillmark.sources.tables import load, get_table_path
from tillmark.sources.workspace import Workspace

_FILE_METADATA_SCHEMA = "path string, length bigint, modificationTime timestamp"


@contextmanager
def unseen_rows(
    workspace: Workspace, reader: str, data_dir: str, table: str
) -> Iterator[DataFrame | None]:
    """Yield rows from files added or modified since ``reader`` last finished, or ``None``.

    Files are marked as seen only when the ``with`` block succeeds. Rows are redelivered after an
    interrupted run or when a file is rewritten, so the block must be idempotent.
    """
    spark = workspace.spark
    source_path = get_table_path(data_dir, table)
    seen_files = MergingTable(
        spark, workspace.path("seen_files", reader, table), _FILE_METADATA_SCHEMA
    )
    all_files = (
        spark.read.format("binaryFile")
        .load(source_path)
        .select(*seen_files.schema.names)
    )
    unseen_files = pin(
        all_files.join(seen_files.read(), seen_files.schema.names, "left_anti")
    )
    # Load after listing the files, so that no file is marked as seen without being read.
    source_df = load(spark, data_dir, table)
    if seen_files.version() < 0:
        yield source_df
    # Collecting the paths is acceptable: Spark already holds every input file path on the driver.
    elif paths := unseen_files.select("path").toArrow()["path"].to_pylist():
        base_path = source_path if files.is_folder(spark, source_path) else data_dir
        yield spark.read.schema(source_df.schema).option("basePath", base_path).parquet(
            *paths
        )
    else:
        yield None
        return
    seen_files.apply(unseen_files)
