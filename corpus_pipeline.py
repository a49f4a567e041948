"""From raw documents to sharded training data: filter, deduplicate, decontaminate, mix and shard.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages
process full texts, pass extra columns through, and return an empty DataFrame for empty input.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillmark.llm.decontamination import drop_contaminated
from tillmark.llm.jobs import SHARDS, SOURCE_WEIGHTS, load
from tillmark.llm.mixing import mix_sources
from tillmark.llm.quality import drop_low_quality, fit_quality_model
from tillmark.llm.sharding import assign_shards, write_shards
from tillmark.llm.simhash import SimHashSettings, drop_near_duplicates
from tillmark.operators.staging import ensure_min_partitions
from tillmark.session import build_session, get_shared_folder
from tillmark.sources.files import ManagedFolder


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the documents and drop low-quality, null and blank texts."""
    docs = ensure_min_partitions(docs)
    return drop_low_quality(docs, fit_quality_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per cluster (smallest id, nulls last)."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=3))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts never match.

    The whole document is dropped because the text around a test question often contains its answer.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its weighted share of all words."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``size``, ``shard`` and ``slot`` on every row, including duplicates."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_prose),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under the shared folder, so losing an executor
    only recomputes part of one stage. A checkpoint is deleted once the next one is complete.
    """
    staging_dir = f"{get_shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = load(spark, sf_dir, "documents")
    previous_checkpoint = None
    for stage_name, transform in STAGES:
        stage_df = transform(spark, docs, sf_dir)
        checkpoint = ManagedFolder(spark, f"{staging_dir}/{stage_name}")
        stage_df.write.parquet(checkpoint.path, mode="append")
        if previous_checkpoint:
            previous_checkpoint.remove()
        docs = spark.read.schema(stage_df.schema).parquet(checkpoint.path)
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
