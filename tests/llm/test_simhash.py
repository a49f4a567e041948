"""SimHash fingerprints match a reference, and ring filtering matches an all-pairs search."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.helpers import limits, external_data_dir, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    generate_prose,
    reference_component_ids,
)
from tillmark.llm import jobs
from tillmark.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tillmark.sources.tables import create_small_dataframe


def _reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def _reference_components(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return reference_component_ids(len(fingerprints), np.argwhere(adjacency))


def test_clusters_match_all_pairs_on_external_and_edge_case_texts(spark, tmp_path):
    external_df = jobs.load(spark, external_data_dir("sf0.001"), "documents", "text")
    texts = [*EDGE_CASE_TEXTS, "a b c a b", "A  b\nC d", generate_prose(0, 70_000)]
    texts += [f"{generate_prose(1, 400)} {n}" for n in range(20)] + [
        row.text for row in external_df.collect()
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(_reference_fingerprint, texts))
    expected = zip(
        (f"{value:016x}" for value in fingerprints),
        _reference_components(fingerprints, 3),
    )
    assert [
        row[1:] for row in by_id(jobs.group_similar_texts(spark, str(tmp_path)))
    ] == [*expected]


@pytest.mark.parametrize(
    "distance, bucket_rows", [(0, 8), (3, 10_000), (3, 8), (6, 40)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, bucket_rows
):
    rng, fingerprints = random.Random(distance), set()
    for centre, count in [(0, 150), (2**64 - 1, 150), (rng.getrandbits(64), 10)]:
        for _ in range(count):
            neighbour = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + 2)
            )
            flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
            fingerprints |= {
                neighbour,
                neighbour ^ sum(1 << bit for bit in flipped_bits),
            }
    nodes = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    settings = SimHashSettings(max_distance=distance, bucket_rows=bucket_rows)
    with limits(spark, broadcast_bytes=1 << 20, slice_rows=10_000, batch_rows=100):
        edges = collect_sorted_rows(
            find_near_duplicate_edges(
                create_small_dataframe(spark, zip(nodes), "node bigint"), settings
            )
        )
    index_pairs = [tuple(map(nodes.index, edge)) for edge in edges]
    assert reference_component_ids(len(nodes), index_pairs) == _reference_components(
        sorted(fingerprints), distance
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(spark, any_scale):
    long_text = generate_prose(1, 3000)
    duplicate_text = generate_prose(2, 20)
    rows = [(n, duplicate_text) for n in range(100, 200)] + [
        (100, duplicate_text),
        (None, duplicate_text),
    ]
    rows += [
        (7, long_text),
        (5, f"{long_text} more"),
        (5, "same id, other text"),
        (8, None),
        (9, ""),
    ]
    rows += [(None, "no id at all")] * 2
    docs = create_small_dataframe(spark, rows, DOCS_SCHEMA)
    expected = [
        (100, duplicate_text),
        (5, f"{long_text} more"),
        rows[-5],
        (8, None),
        (None, "no id at all"),
    ]
    assert sorted(collect_sorted_rows(drop_near_duplicates(docs)), key=repr) == sorted(
        expected, key=repr
    )


def test_cluster_id_is_the_smallest_non_null_id(spark):
    docs = create_small_dataframe(
        spark, [(None, "a"), (4, "A"), (4, "A"), (None, "b")], DOCS_SCHEMA
    )
    actual = collect_sorted_rows(cluster_by_simhash(docs).drop("fingerprint"))
    assert actual == [(4, 4), (4, 4), (None, 4), (None, None)]
