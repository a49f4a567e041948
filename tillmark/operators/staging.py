"""Materialize DataFrames as reliable checkpoints that survive executor loss, and collect metrics."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tillmark.session import broadcast_bytes, get_shared_folder, get_shuffle_partitions

_SLOT_BYTES = 8
_ROW_BYTES = 32


@dataclass(frozen=True)
class StagedDataFrame:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    size: int
    """Estimated in-memory size in bytes."""
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.size <= broadcast_bytes(self.frame.sparkSession)


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, /, **metrics: Column) -> StagedDataFrame:
    """Checkpoint a DataFrame, collecting its row count, estimated size and ``metrics`` in one pass."""
    row_bytes = sum(
        (
            _estimate_value_bytes(rows[field.name], field.dataType)
            for field in rows.schema
        ),
        F.lit(_ROW_BYTES),
    )
    metric_exprs = {"_rows": F.count("*"), "_size": F.sum(row_bytes), **metrics}
    observation = Observation()
    checkpointed = pin(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    observed = dict(observation.get)
    return StagedDataFrame(
        checkpointed, observed.pop("_rows"), observed.pop("_size") or 0, observed
    )


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint to one partition per core if it has fewer.

    Useful before expensive per-row work. Large inputs pass through without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def partition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a fan-out step such as an explode.

    A later aggregation on the same keys then needs no shuffle. The partition count is explicit
    because Spark would base it on the small size before the fan-out. Input that was just grouped by
    the same keys must be checkpointed with ``pin`` first, or Spark optimizes the repartition away.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value) * _SLOT_BYTES
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    else:
        return F.lit(_SLOT_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + 2 * _SLOT_BYTES
