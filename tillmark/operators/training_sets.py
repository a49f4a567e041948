"""Sample a training set from stored labelled rows and publish it as text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.labels import to_single_line
from tillmark.operators.sampling import sample_fixed, sample_with_floor
from tillmark.operators.staging import pin
from tillmark.sources.training_text import publish_text


@dataclass(frozen=True)
class TrainingSet:
    """A published training set."""

    path: str
    rows: DataFrame
    """The sampled rows, with the exported text in ``written_line``."""


@dataclass(frozen=True)
class TrainingSetExporter:
    """Publishes samples of ``rows`` under ``output/final``, each with a unique name."""

    rows: DataFrame
    output: str
    class_col: str
    text_col: str
    key: str
    seed: int = 0
    single_file: bool = False

    def fixed(self, sample_size: int) -> TrainingSet:
        """Export ``sample_size`` lines per class, or all lines of a smaller class."""
        sampled = sample_fixed(
            self.rows, self.class_col, self.key, sample_size, self.seed
        )
        return self._publish(sampled.drop("draw_rank"), f"-n-{sample_size}.txt")

    def by_rate(self, rate: float, min_count: int) -> TrainingSet:
        """Export lines sampled at ``rate``, raised for classes that would fall below ``min_count``."""
        sampled = sample_with_floor(
            self.rows, self.class_col, self.key, rate, min_count, self.seed
        )
        return self._publish(sampled, f"-{int(100 * rate)}.txt")

    def _publish(self, sampled: DataFrame, suffix: str) -> TrainingSet:
        sampled = pin(sampled)
        path = publish_text(
            sampled, self.text_col, self.output, suffix, self.single_file
        )
        exported = sampled.withColumn(
            "written_line", to_single_line(F.col(self.text_col))
        )
        return TrainingSet(path, exported)
