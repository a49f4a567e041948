"""Workspaces, which pair a catalog namespace with a home folder for its table data."""

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.session import get_shared_folder
from tillmark.sources import files
from tillmark.sources.tables import write_table


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableConflictError(ValueError):
    """Raised when a catalog table exists with the same name but a different definition."""


class Workspace:
    """Storage for job outputs. The namespace and folders are created lazily."""

    def __init__(
        self, spark: SparkSession, namespace: str, home: str, fmt: str = "parquet"
    ) -> None:
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"a namespace takes letters, digits and underscores: {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self.home = files.qualify_path(spark, home)
        self.fmt = fmt

    def path(self, *parts: str) -> str:
        """Return a path under the home folder."""
        return "/".join((self.home, *parts))

    def activate(self) -> None:
        """Create the namespace if it does not exist and set it as the current database."""
        location = _quote_sql_string(self.path("catalog"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION {location}"
        )
        self.spark.catalog.setCurrentDatabase(f"`{self.namespace}`")

    def store(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a workspace folder with ``df`` and read it back."""
        return write_table(df, self.path(folder), self.fmt, partition_by)

    def register(
        self,
        name: str,
        schema: StructType,
        path: str | None = None,
        fmt: str | None = None,
    ) -> DataFrame:
        """Register and return an external table over ``path`` or the workspace folder ``name``."""
        self.check_table(name, schema, path, fmt)
        self.activate()
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        location = _quote_sql_string(
            files.qualify_path(self.spark, path or self.path(name))
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(name)} ({columns_ddl}) "
            f"USING {fmt or self.fmt} LOCATION {location}"
        )
        self.spark.catalog.refreshTable(self.table_name(name))
        return self.table(name)

    def check_table(
        self,
        name: str,
        schema: StructType,
        path: str | None = None,
        fmt: str | None = None,
    ) -> None:
        """Raise ``TableConflictError`` if an existing table's location, format or schema differs.

        Such a table would belong to another workspace sharing this namespace and return its data.
        """
        if not self.table_exists(name):
            return
        table = self.table_name(name)
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )
        locations = (metadata.get("location", "/"), path or self.path(name))
        checks = {
            "location": [
                files.qualify_path(self.spark, location) for location in locations
            ],
            "format": [metadata.get("provider", "").lower(), (fmt or self.fmt).lower()],
            "columns": [self.table(name).schema.simpleString(), schema.simpleString()],
        }
        errors = [
            f"{key} {actual}, not {expected}"
            for key, (actual, expected) in checks.items()
            if actual != expected
        ]
        if errors:
            raise TableConflictError(
                f"{table} has {'; '.join(errors)}. Use another namespace."
            )

    def save_table(
        self, df: DataFrame, name: str, mostly_text: bool = False
    ) -> DataFrame:
        """Write ``df``, register it as a table and read it back from the catalog."""
        self.check_table(name, df.schema)
        write_table(df, self.path(name), self.fmt, mostly_text=mostly_text)
        return self.register(name, df.schema)

    def table_name(self, name: str) -> str:
        """Return the quoted, qualified table name for use in SQL."""
        return f"`{self.namespace}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        """Return a registered table as a DataFrame."""
        return self.spark.table(self.table_name(name))

    def namespace_exists(self) -> bool:
        """Return whether the namespace exists in the catalog."""
        return self.spark.catalog.databaseExists(f"`{self.namespace}`")

    def table_exists(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.namespace_exists() and self.spark.catalog.tableExists(
            self.table_name(name)
        )

    def files_exist(self) -> bool:
        """Return whether the home folder contains any data."""
        return files.get_total_bytes(self.spark, self.home) > 0


class TemporaryWorkspace(Workspace):
    """A uniquely named workspace under the cluster's shared folder.

    Only temporary workspaces support teardown, because a caller-supplied namespace or home folder
    may contain data that this run does not own.
    """

    def __init__(self, spark: SparkSession, fmt: str = "parquet") -> None:
        name = f"tillmark_{uuid.uuid4().hex}"
        self._folder = files.ManagedFolder(spark, f"{get_shared_folder(spark)}/{name}")
        super().__init__(spark, name, self._folder.path, fmt)

    def tear_down(self) -> None:
        """Drop the namespace and its tables, and delete the home folder.

        Staging files and state are deleted too. Teardown is idempotent, and the workspace can be
        reused afterwards.
        """
        if self.spark.catalog.currentDatabase() == self.namespace:
            self.spark.catalog.setCurrentDatabase("default")
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.namespace}` CASCADE")
        self._folder.remove()
