"""Merge-on-read Parquet tables whose update cost scales with the change, not the table size.

Each change is written to its own delta folder and committed atomically by a rename. Readers merge
the deltas. When too many accumulate, the newest are compacted into one folder named after the
version range it covers, which supersedes the folders within that range.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.operators.ranking import top_n_per_group
from tillmark.sources import files
from tillmark.sources.tables import create_small_dataframe

MergeFunction = Callable[[DataFrame], DataFrame]

MAX_FOLDERS = 8


def merge_by_sum(*keys: str) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sums)

    return merge


def merge_by_max(*keys: str, order: tuple[str, ...]) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``order`` values per key."""
    return lambda df: top_n_per_group(df, keys, list(map(F.desc, order)), 1)


class MergingTable:
    """A single-writer, merge-on-read table. ``merge`` must be associative and commutative."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: MergeFunction | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge or (lambda df: df)
        self._written: dict[str, files.ManagedFolder] = {}

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((end for _, end in self._ranges()), default=-1)

    def read(self) -> DataFrame:
        """Return the current merged snapshot."""
        return self._merged(self._current())

    def changes(self) -> DataFrame:
        """Return the stored rows unmerged, which avoids a shuffle."""
        return self._stored(self._current())

    def apply(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Merge rows into the table, skipping replays of already committed versions.

        Replayed rows are still evaluated, because a stateful stream only commits its state then.
        """
        start = self.version() + 1
        end = start if version is None else version
        if end < start:
            updates_df.write.format("noop").mode("append").save()
            return
        self._publish(updates_df, start, end)
        if len(active_ranges := self._current()) > MAX_FOLDERS:
            self._compact(active_ranges)

    def superseded(self) -> list[str]:
        """List folders replaced by compaction. Those from earlier processes are not cleaned up."""
        active_ranges = self._current()
        return [
            self._folder(*bounds)
            for bounds in self._ranges()
            if bounds not in active_ranges
        ]

    def _compact(self, active_ranges: list[tuple[int, int]]) -> None:
        """Compact folders, starting at the oldest that is no larger than all newer ones combined.

        Rows are only rewritten into a folder about twice as large, limiting write amplification.
        Folders superseded by the previous compaction are retained until now for in-flight readers.
        """
        sizes = [
            files.get_total_bytes(self.spark, self._folder(*bounds))
            for bounds in active_ranges
        ]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        to_compact = active_ranges[next(start_indices, len(active_ranges)) :]
        if len(to_compact) > 1:
            for path in self._written.keys() & self.superseded():
                self._written.pop(path).remove()
            self._publish(self._merged(to_compact), to_compact[0][0], to_compact[-1][1])

    def _publish(self, df: DataFrame, start: int, end: int) -> None:
        folder = files.ManagedFolder(
            self.spark, f"{self.path}/_drafts/{uuid.uuid4().hex}"
        )
        df.select(*self.schema.names).write.parquet(folder.path, mode="append")
        folder.publish_as(self._folder(start, end))
        self._written[folder.path] = folder

    def _folder(self, start: int, end: int) -> str:
        return f"{self.path}/{start}-{end}"

    def _ranges(self) -> list[tuple[int, int]]:
        names = files.list_names(self.spark, self.path)
        return [
            (int(start), int(end)) for start, end in (name.split("-") for name in names)
        ]

    def _current(self) -> list[tuple[int, int]]:
        """Return the version ranges not contained in any other range, oldest first."""
        active_ranges: list[tuple[int, int]] = []
        for start, end in sorted(
            self._ranges(), key=lambda bounds: (bounds[0], -bounds[1])
        ):
            if not active_ranges or start > active_ranges[-1][1]:
                active_ranges.append((start, end))
        return active_ranges

    def _stored(self, ranges: list[tuple[int, int]]) -> DataFrame:
        if not ranges:
            return create_small_dataframe(self.spark, [], self.schema)
        folders = (self._folder(*bounds) for bounds in ranges)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _merged(self, ranges: list[tuple[int, int]]) -> DataFrame:
        return self._merge(self._stored(ranges)).select(*self.schema.names)
