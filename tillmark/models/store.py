"""Model persistence: one directory per run id, with the model's tables and a JSON manifest."""

import json
import logging
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.session import run_concurrently
from tillmark.sources import files
from tillmark.sources.tables import write_table

log = logging.getLogger(__name__)


def generate_run_id() -> str:
    """Generate a unique run id."""
    return uuid.uuid4().hex


class ModelRun:
    """A single run's directory under a model location. Other runs are never modified."""

    def __init__(self, spark: SparkSession, location: str, run_id: str) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", run_id):
            raise ValueError(f"a run id has to be a plain name: {run_id!r}")
        self.spark = spark
        self.run_id = run_id
        self.path = f"{location}/{run_id}"

    def record(self, name: str, values: dict[str, Any]) -> None:
        """Write values, such as settings or metrics, to ``<name>.json``."""
        files.write_note(
            self.spark, f"{self.path}/{name}.json", json.dumps(values, indent=2)
        )

    def recorded(self, name: str) -> dict[str, Any]:
        """Read ``<name>.json``, or return an empty dict if it does not exist."""
        path = f"{self.path}/{name}.json"
        if not files.exists(self.spark, path):
            return {}
        return json.loads(files.read_note(self.spark, path))

    def save_model(
        self, family: str, metadata: dict[str, Any], **tables: DataFrame
    ) -> None:
        """Save a model's tables and metadata.

        The manifest is cleared first and written last, so a partially saved model cannot be loaded.
        """
        self.record("model", {})
        run_concurrently(
            self.spark,
            lambda name: write_table(tables[name], f"{self.path}/{name}"),
            tables,
        )
        schemas = {name: table.schema.jsonValue() for name, table in tables.items()}
        self.record("model", {"family": family, "facts": metadata, "tables": schemas})
        log.info("%s model saved in %s", family, self.path)

    def family(self) -> str:
        """Return the family of the saved model."""
        manifest = self.recorded("model")
        if not manifest:
            raise FileNotFoundError(f"no finished model in {self.path}")
        return manifest["family"]

    def load_model(self, family: str) -> tuple[dict[str, Any], dict[str, DataFrame]]:
        """Load the metadata and tables written by ``save_model``."""
        if self.family() != family:
            raise ValueError(f"{self.path} holds a {self.family()} model, not {family}")
        manifest = self.recorded("model")
        return manifest["facts"], {
            name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{self.path}/{name}"
            )
            for name, schema in manifest["tables"].items()
        }
