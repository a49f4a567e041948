"""Prevent name collisions between input columns and an operator's internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AliasedTable:
    """A DataFrame wrapper that aliases input columns by position to avoid name collisions.

    ``rows`` holds the aliased columns plus the internal columns passed as keyword arguments. Only
    the names change, so Spark can still prune unused columns.
    """

    def __init__(self, df: DataFrame, **internal_cols: Column | str) -> None:
        self._names = {
            f"_carried_{index}": name for index, name in enumerate(df.columns)
        }
        self.rows = df.select("*", *internal_cols.values()).toDF(
            *self._names, *internal_cols
        )

    def restore(self, rows: DataFrame, /, *kept: str, **computed: Column) -> DataFrame:
        """Restore the input column names and add the outputs, replacing same-named inputs."""
        exprs = {name: F.col(name) for name in kept} | computed
        outputs = {name.lower(): expr.alias(name) for name, expr in exprs.items()}
        restored_cols = [
            outputs.pop(name.lower(), F.col(alias).alias(name))
            for alias, name in self._names.items()
        ]
        return rows.select(*restored_cols, *outputs.values())


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )
