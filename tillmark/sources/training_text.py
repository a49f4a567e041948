"""Read and write training sets as plain UTF-8 text with one example per line."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.labels import to_single_line
from tillmark.operators.staging import stage
from tillmark.sources import files

SINGLE_FILE_BYTES = 1 << 30


def publish_text(
    rows: DataFrame, text_col: str, output: str, suffix: str, single_file: bool = False
) -> str:
    """Write a column as text lines to ``output/final/<uuid><suffix>`` and return that path.

    The text is written to a staging folder and renamed on completion, so ``final`` never contains
    a partial export and earlier exports are untouched. By default the output is a folder of part
    files written in parallel. ``single_file`` produces one plain file for tools that require it.
    A single task has to write that file, so data larger than ``SINGLE_FILE_BYTES`` is rejected.
    """
    spark = rows.sparkSession
    lines_df = rows.select(to_single_line(F.col(text_col)).alias("value"))
    if single_file:
        staged = stage(lines_df)
        if staged.size > SINGLE_FILE_BYTES:
            raise ValueError(
                f"about {staged.size} bytes of text are too many for a single file"
            )
        lines_df = staged.frame.coalesce(1)

    export_id = uuid.uuid4().hex
    staging_folder = files.ManagedFolder(spark, f"{output}/drafts/{export_id}")
    staging_path = f"{staging_folder.path}/text"
    lines_df.write.text(staging_path, compression="none")
    if single_file:
        staging_path = f"{staging_path}/{files.list_names(spark, staging_path)[0]}"
    target_path = f"{output}/final/{export_id}{suffix}"
    files.publish(spark, staging_path, target_path)
    staging_folder.remove()
    return target_path


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read published training text into a ``line_text`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")
