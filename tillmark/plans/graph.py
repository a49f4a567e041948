"""Jobs on the merchant graph, where edges connect merchants paid with the same card."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.models.profiles import (
    build_card_profiles,
    find_similar_merchants,
    with_segments,
)
from tillmark.models.word_vectors import WordVectors
from tillmark.operators.covisits import build_graph_edges, build_graph_nodes
from tillmark.operators.joins import lookup_join
from tillmark.operators.sampling import find_frequent_classes
from tillmark.operators.walks import generate_random_walks
from tillmark.plans import sql
from tillmark.settings import TrainerSettings, RandomWalkSettings
from tillmark.sources.tables import load_payments, read_table
from tillmark.sources.workspace import TemporaryWorkspace, Workspace

CARD_VISITS_SQL = f"""
SELECT DISTINCT * FROM {sql.PAYMENTS} WHERE card_id IS NOT NULL AND tr_date IS NOT NULL
"""


def _load_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_payments(spark, data_dir, "tr_id", "tr_merchant", "card_id", "tr_date")


def merchant_nodes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Assign consecutive ids to merchants and store them as graph nodes."""
    workspace = workspace or TemporaryWorkspace(spark)
    return workspace.store(
        build_graph_nodes(_load_card_payments(spark, data_dir)), "merchant_nodes"
    )


MERCHANT_NODES_SQL = f"""
SELECT tr_merchant, row_number() OVER (ORDER BY tr_merchant) - 1 AS node_id, count(*) AS row_count,
       count(DISTINCT card_id) AS cards
FROM ({CARD_VISITS_SQL}) GROUP BY tr_merchant
"""


def merchant_edges(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    settings: RandomWalkSettings = RandomWalkSettings(),
) -> DataFrame:
    """Store an edge for each merchant pair paid with the same card within ``settings.days``."""
    workspace = workspace or TemporaryWorkspace(spark)
    edges = build_graph_edges(_load_card_payments(spark, data_dir), settings.days)
    return workspace.store(edges, "merchant_edges")


MERCHANT_EDGES_SQL = f"""
WITH visits AS ({CARD_VISITS_SQL})
SELECT a.tr_merchant AS merchant_a, b.tr_merchant AS merchant_b, count(*) AS weight,
       count(DISTINCT a.card_id) AS cards
FROM visits a JOIN visits b ON a.card_id = b.card_id AND a.tr_merchant < b.tr_merchant
    AND b.tr_date BETWEEN a.tr_date - INTERVAL 48 HOUR AND a.tr_date + INTERVAL 48 HOUR
GROUP BY 1, 2
"""


def shopping_trips(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    settings: RandomWalkSettings = RandomWalkSettings(),
    threshold: int = 100,
) -> DataFrame:
    """Generate and store random walks over merchants with at least ``threshold`` rows."""
    workspace = workspace or TemporaryWorkspace(spark)
    payments = _load_card_payments(spark, data_dir)
    frequent_merchants = find_frequent_classes(payments, "tr_merchant", threshold)
    edges = build_graph_edges(
        lookup_join(payments, frequent_merchants, "tr_merchant", "left_semi"),
        settings.days,
    )
    return workspace.store(generate_random_walks(edges, settings), "shopping_trips")


def merchant_vectors(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    trips: RandomWalkSettings = RandomWalkSettings(),
    settings: TrainerSettings = TrainerSettings(),
) -> DataFrame:
    """Train and store a unit-length embedding (``vector``) for each merchant.

    Random walks are treated as sentences with merchants as tokens, so merchants with similar
    customers get similar embeddings.
    """
    workspace = workspace or TemporaryWorkspace(spark)
    walks = shopping_trips(spark, data_dir, workspace, trips)
    model = WordVectors.fit(walks.select(F.col("stops").alias("words")), settings)
    vectors = model.vectors.withColumnRenamed("word", "tr_merchant")
    return workspace.store(vectors, "merchant_vectors")


def _load_or_train_vectors(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None,
    relearn: bool,
    settings: TrainerSettings,
) -> DataFrame:
    workspace = workspace or TemporaryWorkspace(spark)
    if relearn:
        return merchant_vectors(spark, data_dir, workspace, settings=settings)
    return read_table(spark, workspace.path("merchant_vectors"), fmt=workspace.fmt)


def similar_merchants(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    count: int = 5,
    relearn: bool = True,
    settings: TrainerSettings = TrainerSettings(),
) -> DataFrame:
    """Find each merchant's nearest neighbours by vector similarity, for customer recommendations.

    If ``relearn`` is false, the vectors already stored in the workspace are reused.
    """
    vectors = _load_or_train_vectors(spark, data_dir, workspace, relearn, settings)
    similar = find_similar_merchants(vectors, settings.dim, count).join(
        vectors, "tr_merchant"
    )
    return similar.select(
        "tr_merchant", "place", "similar_merchant", "similarity", "vector"
    )


def segment_cards(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    segments: int = 8,
    relearn: bool = True,
    settings: TrainerSettings = TrainerSettings(),
) -> DataFrame:
    """Cluster cards by the mean vector of the merchants they transact with.

    If ``relearn`` is false, the vectors already stored in the workspace are reused.
    """
    vectors = _load_or_train_vectors(spark, data_dir, workspace, relearn, settings)
    profiles = build_card_profiles(
        _load_card_payments(spark, data_dir), vectors, settings.dim
    )
    return with_segments(profiles, segments, settings.seed)
