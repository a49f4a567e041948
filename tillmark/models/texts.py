"""Deduplicate texts so that each distinct word sequence is scored once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.tokens import words_digest
from tillmark.operators.joins import lookup_join
from tillmark.operators.staging import partition_for_fan_out

TEXT_KEY = "_text"


def score_distinct_texts(
    df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    partition_by_key: bool = True,
) -> DataFrame:
    """Score the distinct ``words`` in ``df`` and join the resulting columns back.

    ``score_fn`` receives the distinct ``words`` with the join key ``TEXT_KEY`` and returns at most
    one row per key. Identical texts therefore get identical results, and a very frequent text costs
    no more to score than any other. ``df`` is read twice. Texts are partitioned by key; a scorer
    that repartitions them itself can disable ``partition_by_key`` to avoid that shuffle.
    """
    key = words_digest(F.col("words"))
    texts = df.select("words").distinct().withColumn(TEXT_KEY, key)
    if partition_by_key:
        texts = partition_for_fan_out(texts, TEXT_KEY)
    return lookup_join(
        df.withColumn(TEXT_KEY, key), score_fn(texts), TEXT_KEY, "left"
    ).drop(TEXT_KEY)
