"""Read and overwrite file-based tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.operators.staging import pin
from tillmark.sources.schemas import validate_schema, get_table_schema

ROW_KEY = "row_key"


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    keyed: bool = False,
) -> DataFrame:
    """Read a table in a self-describing format, validated against and projected to ``schema``.

    ``keyed`` adds ``row_key``, a surrogate key that distinguishes exact duplicates and is stable
    across task retries. Samplers use it so that duplicate rows are sampled independently. For
    Parquet it is a hash of the file path and row index, which needs no shuffle. Other formats
    don't expose a row index, so their rows are assigned IDs once and checkpointed.
    """
    df = spark.read.format(fmt).load(path)
    if schema is not None:
        validate_schema(df.schema, schema, path)
    columns = schema.names if schema is not None else ["*"]
    if not keyed or ROW_KEY in (schema or df.schema).names:
        return df.select(*columns)
    if fmt == "parquet":
        position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        return df.select(*columns, position_hash.alias(ROW_KEY))
    return pin(df.select(*columns, F.monotonically_increasing_id().alias(ROW_KEY)))


def load(
    spark: SparkSession, data_dir: str, table: str, *columns: str, keyed: bool = False
) -> DataFrame:
    """Load the given columns (all by default) of an input table from ``data_dir``."""
    return read_table(
        spark,
        get_table_path(data_dir, table),
        get_table_schema(table, columns),
        keyed=keyed,
    )


def drop_null_merchants(df: DataFrame) -> DataFrame:
    """Drop rows with a null merchant. Empty and whitespace-only names are kept."""
    return df.where(F.col("tr_merchant").isNotNull())


def load_payments(
    spark: SparkSession, data_dir: str, *columns: str, keyed: bool = False
) -> DataFrame:
    """Load transactions with a non-null merchant. Any ``columns`` must include ``tr_merchant``."""
    return drop_null_merchants(
        load(spark, data_dir, "card_transactions", *columns, keyed=keyed)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a report, that can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mostly_text: bool = False,
) -> DataFrame:
    """Overwrite the entire table at ``path`` and read it back.

    For Parquet, ``mostly_text`` selects Zstandard, which compresses text better.
    """
    writer = (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    if mostly_text and fmt == "parquet":
        writer = writer.option("compression", "zstd")
    writer.partitionBy(*partition_by).save(path)
    return (
        df.sparkSession.read.format(fmt)
        .schema(df.schema)
        .load(path)
        .select(*df.columns)
    )
