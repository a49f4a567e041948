"""Test candidate-based matching against brute-force results. Generated texts are synthetic."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import limits, collect_sorted_rows, write_tables
from tillmark.operators.neighbours import find_candidate_pairs, find_nearest_lines
from tillmark.plans import matching, sql
from tillmark.sources.tables import create_small_dataframe

NOW = datetime(2024, 1, 1)


def _assert_approximates_brute_force(spark, tables):
    """Assert exact similarities, no missed short pairs, and at least 97% near-optimal matches."""
    requests = tables.fetch(
        f"SELECT request_id, {sql.tokens('input_text')} FROM narrative_requests"
    )
    requests = {key: set(words) for key, words in requests}
    lines = tables.fetch(f"SELECT line_id, label, words FROM {sql.EXAMPLES}")
    lines = {(key, label): set(words) for key, label, words in lines}
    actual = sorted(
        collect_sorted_rows(matching.nearest_labeled_line(spark, tables.folder))
    )
    assert [row[0] for row in actual] == sorted(requests)
    within_tolerance = []
    for row, expected in zip(
        actual, sorted(tables.fetch(matching.ALL_PAIRS_NEAREST_LINE_SQL))
    ):
        words = requests[row[0]]
        if row[1] is not None:
            assert (
                row[3]
                == len(words & lines[row[1:3]]) / len(words | lines[row[1:3]])
                >= 0.5
            )
        if expected[1] is not None:
            assert row == expected or max(len(words), len(lines[expected[1:3]])) > 8
            within_tolerance.append((row[3] or 0) >= expected[3] - 0.1)
    assert sum(within_tolerance) >= 0.97 * len(within_tolerance) > 0


def test_nearest_lines_approximate_brute_force(spark, tables):
    _assert_approximates_brute_force(spark, tables)


def test_nearest_lines_with_large_table_plan(spark, odd_tables):
    with limits(spark, broadcast_bytes=0, slice_rows=20):
        _assert_approximates_brute_force(spark, odd_tables)


def test_long_texts_of_common_words_yield_few_candidate_pairs(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(200)]
    for size in (1000, 4000):
        query_df, reference_df = (
            create_small_dataframe(
                spark,
                [(n, rng.sample(words, 12), 12) for n in range(size)],
                "key int, words array<string>, size int",
            )
            for _ in range(2)
        )
        assert (
            find_candidate_pairs(query_df.drop("size"), reference_df).count()
            < 0.003 * size * size
        )


def test_splitting_oversized_buckets_preserves_matches(spark, tmp_path):
    rng = random.Random(6)
    template = " ".join(f"t{n}" for n in range(6))

    def generate_text():
        return f"{template} {' '.join(map(str, rng.sample(range(60), 6)))}"

    rows = {
        "training_lines": [
            (n, None, f"__label__a {generate_text()}") for n in range(2000)
        ],
        "narrative_requests": [(n, NOW, generate_text()) for n in range(200)],
    }
    _assert_approximates_brute_force(spark, write_tables(tmp_path, rows))


def test_nearest_lines_with_varying_text_lengths(spark, tmp_path):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(40)]
    weights = [1 / (n + 1) for n in range(40)]

    def generate_text():
        return " ".join(rng.choices(words, weights, k=rng.randrange(30)))

    rows = {
        "training_lines": [
            (n, None, f"__label__{n % 9} {generate_text()}") for n in range(400)
        ],
        "narrative_requests": [
            (n, NOW, f"{generate_text()} {'new' * (n % 2)}") for n in range(300)
        ],
    }
    _assert_approximates_brute_force(spark, write_tables(tmp_path, rows))


def test_long_near_duplicates_avoid_all_pairs_comparison(spark):
    def fill_template(first, second):
        template = F.lit([f"word{n}" for n in range(14)])
        fields = F.array(first.cast("string"), F.concat(F.lit("#"), second))
        return F.concat(template, fields).alias("words")

    id_col, df = F.col("id"), spark.range(20_000)
    lines_df = df.select(id_col, F.lit("a"), fill_template(id_col, id_col))
    lines_df = lines_df.toDF("line_id", "label", "words")
    matches_df = find_nearest_lines(
        df.select(id_col, fill_template(id_col, id_col + 1)), lines_df
    )
    counts_df = matches_df.groupBy(F.col("line_id") == id_col, "similarity").count()
    assert collect_sorted_rows(counts_df) == [(True, 15 / 17, 20_000)]


@pytest.mark.parametrize("least", [0.3, 0.5, 1.0])
def test_fuzzy_matching_of_similar_brands_equals_brute_force(spark, tmp_path, least):
    rng = random.Random(4)

    def generate_text(length_limit):
        return "".join(rng.choices("abcdE -", k=rng.randrange(length_limit)))

    rows = {
        "merchants": [(n, generate_text(18), None) for n in range(80)],
        "narrative_requests": [(n, NOW, generate_text(30)) for n in range(300)],
    }
    tables = write_tables(tmp_path, rows)
    reference_sql = matching.MATCH_LISTED_MERCHANTS_SQL.replace(">= 0.5", f">= {least}")
    tables.assert_states(
        reference_sql, matching.match_listed_merchants(spark, tables.folder, least)
    )
