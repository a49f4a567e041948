"""Small synthetic corpora and reference implementations shared across tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.sources.tables import create_small_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34",
    "🛒 ÀÉ é\x00",
    "a\x0bB\x0cc\x1cd",
    "x",
]

# Column names that operators use internally, plus names that need escaping.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "key",
        "group",
        "node",
        "found",
        "tokens",
        "counted",
        "text_hash",
        "weight",
        "copy",
    ),
    *(
        "vector",
        "space",
        "rows",
        "count",
        "_carried_0",
        "_salt",
        "_lookup_id",
        "a.b",
        "`q`",
    ),
)


def generate_prose(
    seed: int, num_words: int, syllables: str = "ta ne ro mi lu sen dar ko vi pel"
) -> str:
    """Generate sentences of random pseudo-words from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = []
    for i in range(num_words):
        word = "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        ends_sentence = i % 9 == 8 or i == num_words - 1
        words.append((word.capitalize() if i % 9 == 0 else word) + "." * ends_sentence)
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), DOCS_SCHEMA)


def by_id(df: DataFrame) -> list:
    """Collect rows sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add the conflicting columns and ``extra_names``, each with its own name as its value."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names))
    )


def reference_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [int(find_root(node)) for node in range(num_nodes)]
