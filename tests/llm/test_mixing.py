"""Test that mixing targets match iterative redistribution and sampled sizes approximate them."""

import math
import random
import re
from collections import Counter

import pytest

from tests.helpers import get_physical_plan, external_data_dir, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id
from tillmark.llm import jobs
from tillmark.llm.mixing import mix_sources, plan_mix
from tillmark.sources.tables import create_small_dataframe

DOCS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def _reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def _assert_mix_matches_plan(docs, plan_rows):
    sizes = Counter()
    sampled_sizes = Counter()
    variances = Counter()
    for doc, row in zip(docs, plan_rows, strict=True):
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", doc.text or ""))
        sizes[doc.source] += row.size
        sampled_sizes[doc.source] += row.size * row.copies
        variances[doc.source] += row.size**2 / 4
    targets = _reference_targets(sizes)
    for doc, row in zip(docs, plan_rows):
        assert row.source_size == sizes[doc.source]
        assert row.target == pytest.approx(targets[doc.source])
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.copies <= 3
        )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 5 * math.sqrt(variances[source])
        for source in sizes
    )


def test_handles_capped_empty_skewed_and_null_sources(spark, any_scale):
    rng = random.Random(0)
    doc_counts = {"hot": 1500, "B": 300, "a": 60, "": 2, "￿": 150, "🛒": 400, None: 90}
    rows = [
        ("w " * rng.randrange(20), source)
        for source in doc_counts
        for _ in range(doc_counts[source])
    ]
    rows += [(text, "a") for text in EDGE_CASE_TEXTS] + [(None, "wordless")]
    docs = create_small_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], DOCS_WITH_SOURCE_SCHEMA
    )
    _assert_mix_matches_plan(by_id(docs), by_id(plan_mix(docs, [1, 2, 3])))


def test_mix_matches_plan_after_repartition_and_uses_no_python_udfs(spark):
    docs = create_small_dataframe(
        spark,
        [(n, "a b", "xyz"[n % 3]) for n in range(300)] * 2,
        DOCS_WITH_SOURCE_SCHEMA,
    )
    weights_df = create_small_dataframe(
        spark, zip("xyw", [0.75, 0.25, 9.0]), "source string, weight double"
    )
    plan_df = plan_mix(docs, weights_df)
    assert collect_sorted_rows(plan_df.select("source", "rate").distinct()) == [
        ("x", 2.25),
        ("y", 0.75),
        ("z", 0),
    ]
    mixed_df = mix_sources(docs.repartition(5), weights_df)
    assert Counter(collect_sorted_rows(mixed_df)) == Counter(
        r[:3] for r in plan_df.collect() for _ in range(r.copies)
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixed_df))


def test_plan_matches_reference_on_external_dataset(spark):
    data_dir = external_data_dir("sf0.01")
    plan_rows = by_id(jobs.plan_source_mix(spark, data_dir))
    _assert_mix_matches_plan(by_id(jobs.load(spark, data_dir, "documents")), plan_rows)
    assert all(row.taken == row.size * row.copies for row in plan_rows)
