"""Test that random samples, splits and exports are exact where guaranteed, otherwise unbiased."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import (
    assert_count_within_tolerance,
    to_local_path,
    collect_sorted_rows,
)
from tillmark.functions.draws import uniform
from tillmark.operators.sampling import sample_capped, sample_fixed
from tillmark.plans import sampling
from tillmark.settings import SamplingSettings
from tillmark.sources import training_text
from tillmark.sources.tables import create_small_dataframe

# Low enough that both the cap and the threshold take effect on small tables.
SETTINGS = SamplingSettings(sample_size=120, count_threshold=100)

PAYMENTS_SQL = (
    "SELECT tr_id, tr_merchant FROM card_transactions WHERE tr_merchant IS NOT NULL"
)


def _count_by_merchant(rows):
    return Counter(merchant for _, merchant in rows)


def _assert_sampled_at_rates(rates, sampled, source):
    """Assert that ``(id, class)`` rows were sampled at their class's rate, without bias by id."""
    assert not Counter(sampled) - Counter(source)
    sample_counts = _count_by_merchant(sampled)
    for merchant, size in _count_by_merchant(source).items():
        assert_count_within_tolerance(
            sample_counts[merchant], [rates.get(merchant, 0)] * size
        )
    median_id = sorted(key for key, _ in source)[len(source) // 2]
    lower_half_rates = [
        rates.get(merchant, 0) for key, merchant in source if key < median_id
    ]
    assert_count_within_tolerance(
        sum(key < median_id for key, _ in sampled), lower_half_rates
    )


def _capped_rates(source):
    return {
        merchant: min(1, SETTINGS.sample_size / size)
        for merchant, size in _count_by_merchant(source).items()
        if size >= SETTINGS.count_threshold
    }


def _assert_split_evenly(split_df):
    percentiles_by_merchant = defaultdict(list)
    for row in split_df.collect():
        percentiles_by_merchant[row.tr_merchant].append(row.class_percentile)
        assert row.split == ("train" if row.class_percentile < 0.9 else "valid")
    for percentiles in percentiles_by_merchant.values():
        max_rank = max(len(percentiles) - 1, 1)
        expected = [
            float(round(Fraction(rank, max_rank), 4))
            for rank in range(len(percentiles))
        ]
        assert sorted(percentiles) == expected


def _create_classes_df(spark, sizes):
    """Create a DataFrame with one class of each size, using the size as the class label."""
    rows = enumerate(size for size in sizes for _ in range(size))
    return create_small_dataframe(spark, rows, "id bigint, size int")


def _read_published_lines(path):
    files = (
        sorted(to_local_path(path).glob("part-*"))
        if to_local_path(path).is_dir()
        else [to_local_path(path)]
    )
    return sorted(
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    )


def test_balanced_sample(spark, tables):
    source = tables.fetch(PAYMENTS_SQL)
    sample_df = sampling.balanced_sample(spark, tables.folder, SETTINGS)
    sampled = collect_sorted_rows(sample_df.select("tr_id", "tr_merchant"))
    _assert_sampled_at_rates(_capped_rates(source), sampled, source)

    by_size = sorted(
        (count, merchant) for merchant, count in _count_by_merchant(sampled).items()
    )
    assert set(
        collect_sorted_rows(
            sampling.sample_class_distribution(spark, tables.folder, SETTINGS)
        )
    ) == {
        (merchant, _count_by_merchant(source)[merchant], count, rank)
        for rank, (count, merchant) in enumerate(by_size, start=1)
    }


def test_sample_by_given_rates(spark, tables, workspace):
    entries = tables.fetch(
        "SELECT tr_merchant, sample_rate FROM merchant_rates ORDER BY entry_id"
    )
    valid_entries = [
        entry for entry in entries if None not in entry and 0 <= entry[1] <= 1
    ]
    rates = dict(valid_entries)
    sampled = collect_sorted_rows(
        sampling.sample_by_given_rates(spark, tables.folder, workspace)
    )
    assert all(rate == rates[merchant] for _, merchant, rate in sampled)
    _assert_sampled_at_rates(
        rates, [row[:2] for row in sampled], tables.fetch(PAYMENTS_SQL)
    )
    quarantined_df = spark.read.parquet(workspace.path("quarantine/merchant_rates"))
    assert quarantined_df.count() == len(entries) - len(valid_entries)


def test_fixed_sample(spark, tables):
    source = tables.fetch("SELECT tr_id, tr_merchant FROM card_transactions")
    sampled = collect_sorted_rows(
        sampling.sample_fixed_per_merchant(spark, tables.folder, count=30)
    )
    assert Counter(row[:2] for row in sampled) == Counter(
        (merchant, rank + 1)
        for merchant, size in _count_by_merchant(source).items()
        for rank in range(min(size, 30))
    )
    rates = {
        merchant: min(1, 30 / size)
        for merchant, size in _count_by_merchant(source).items()
    }
    _assert_sampled_at_rates(
        rates, [(key, merchant) for merchant, _, key in sampled], source
    )


def test_fixed_sample_selects_lowest_random_values_per_class(spark, any_scale):
    df = _create_classes_df(spark, [1, 9, 10, 11, 700])
    ranked_by_class = defaultdict(list)
    for _, key, size in sorted(df.select(uniform("fixed", 0, "id"), "*").collect()):
        ranked_by_class[size].append((key, size, len(ranked_by_class[size]) + 1))
    expected = [row for ranked in ranked_by_class.values() for row in ranked[:10]]
    assert sorted(collect_sorted_rows(sample_fixed(df, "size", "id", 10))) == sorted(
        expected
    )


def test_shuffle_uses_each_position_once(spark, tables):
    shuffled_df = sampling.shuffle_within_merchants(spark, tables.folder)
    assert Counter(collect_sorted_rows(shuffled_df.drop("tr_id"))) == Counter(
        (merchant, position + 1, size)
        for merchant, size in _count_by_merchant(tables.fetch(PAYMENTS_SQL)).items()
        for position in range(size)
    )


def test_splits_share_one_sample_and_overwrite_previous_output(
    spark, tables, workspace
):
    source = tables.fetch(PAYMENTS_SQL)
    sampling.prepare_train_validation(
        spark, tables.folder, workspace, SamplingSettings(seed=1)
    )
    split_df = sampling.prepare_train_validation(
        spark, tables.folder, workspace, SETTINGS
    )
    _assert_split_evenly(split_df)
    _assert_sampled_at_rates(
        _capped_rates(source),
        collect_sorted_rows(split_df.select("tr_id", "tr_merchant")),
        source,
    )
    for split_name in ("train", "valid"):
        stored_df = spark.read.parquet(workspace.path("splits", f"split={split_name}"))
        assert (
            stored_df.count()
            == split_df.filter(F.col("split") == split_name).count()
            > 0
        )


def test_split_is_deterministic_across_task_retries(spark, odd_tables, workspace):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is lost")

    split_df = sampling.split_train_validation(spark, odd_tables.folder)
    retried_df = workspace.store(
        split_df.mapInArrow(fail_once, split_df.schema), "retried"
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(split_df)


@pytest.mark.parametrize("kind", ["fixed", "rate"])
def test_export_publishes_exactly_the_sampled_lines(spark, tables, workspace, kind):
    lines = tables.fetch(
        "SELECT line_id, tr_merchant, coalesce(line_text, '') FROM training_lines"
    )
    source = [line[:2] for line in lines]
    if kind == "fixed":
        exported_df = sampling.export_fixed_training_file(
            spark, tables.folder, workspace
        )
        suffix = "-n-50.txt"
        rates = {
            merchant: min(1, 50 / size)
            for merchant, size in _count_by_merchant(source).items()
        }
        assert exported_df.count() == sum(
            min(size, 50) for size in _count_by_merchant(source).values()
        )
    else:
        exported_df = sampling.export_rate_training_file(
            spark, tables.folder, workspace
        )
        suffix = "-25.txt"
        rates = {
            merchant: min(1, 20 / size + 0.05) if size < 80 else 0.25
            for merchant, size in _count_by_merchant(source).items()
            if merchant is not None
        }
    sampled = collect_sorted_rows(exported_df)
    _assert_sampled_at_rates(rates, [row[:2] for row in sampled], source)
    normalized_lines = {
        (*line[:2], line[2].replace("\r", " ").replace("\n", " ")) for line in lines
    }
    assert set(sampled) <= normalized_lines

    path = exported_df.schema["written_line"].metadata["path"]
    assert path.startswith(workspace.path("training_text", "final")) and path.endswith(
        suffix
    )
    assert _read_published_lines(path) == sorted(row[2] for row in sampled)


def test_export_preserves_previous_exports_and_cleans_up_drafts(spark, tmp_path):
    first_df = create_small_dataframe(spark, [("één\r\ntwee",), (None,)], "text string")
    second_df = create_small_dataframe(
        spark, [("a",), ("b",)], "text string"
    ).repartition(2)
    folder = training_text.publish_text(first_df, "text", str(tmp_path), ".txt")
    file = training_text.publish_text(
        second_df, "text", str(tmp_path), ".txt", single_file=True
    )
    assert _read_published_lines(folder) == ["", "één  twee"]
    assert to_local_path(file).is_file() and _read_published_lines(file) == ["a", "b"]
    assert not list((tmp_path / "drafts").iterdir())


def test_single_file_export_rejects_oversized_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training_text, "SINGLE_FILE_BYTES", 100)
    df = create_small_dataframe(spark, [("x" * 200,)], "text string")
    with pytest.raises(ValueError, match="single file"):
        training_text.publish_text(df, "text", str(tmp_path), ".txt", single_file=True)
    assert not (tmp_path / "final").exists()
