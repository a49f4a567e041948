"""End-to-end tests from raw transactions to model evaluation, plus the CLI."""

import json
import statistics
from collections import Counter

import pytest

from tests.helpers import to_local_path
from tillmark import cli, workflow
from tillmark.jobs import JOBS
from tillmark.plans import classification, end_to_end, labels, sampling, sql
from tillmark.settings import LabeledFolder, SamplingSettings, TrainerSettings
from tillmark.sources.tables import get_table_path
from tillmark.sources.training_text import read_text
from tillmark.sources.workspace import TemporaryWorkspace


def test_every_frequent_merchant_is_scored(spark, learnable_tables):
    frequent_merchants = learnable_tables.fetch(
        f"SELECT * FROM {sql.MERCHANT_ROW_COUNTS} WHERE row_count >= 100"
    )
    scores = end_to_end.classify_end_to_end(spark, learnable_tables.folder).collect()
    assert sorted(score[:2] for score in scores) == sorted(frequent_merchants)
    for score in scores:
        sample_size = score.train_rows + score.valid_rows
        assert sample_size == score.source_rows or (
            score.source_rows > 5000 and 4500 < sample_size < 5500
        )
        assert score.valid_rows == sum(
            round(n / (sample_size - 1), 4) >= 0.9 for n in range(sample_size)
        )
        assert score.accuracy == score.correct_rows / score.valid_rows
        assert score.correct_rows == 0 or "-" not in score.tr_merchant
    assert statistics.median(score.accuracy for score in scores) >= 0.8


def test_exports_trains_and_evaluates_from_a_saved_split(spark, tables, monkeypatch):
    workspace = TemporaryWorkspace(spark, "orc")
    scores = end_to_end.classify_end_to_end(spark, tables.folder, workspace).collect()
    train_path, valid_path = (
        workspace.path("splits", f"split={split}") for split in ("train", "valid")
    )
    source = LabeledFolder(train_path, folder_fmt="orc")
    exported_df = sampling.export_fixed_training_file(
        spark, "unused", workspace, 80, source=source
    )
    export_path = exported_df.schema["written_line"].metadata["path"]
    lines_df = classification.train_from_published_text(
        spark, "unused", workspace, "text", export_path
    )
    assert sum(row.line_count for row in lines_df.collect()) == 80 * len(scores)

    monkeypatch.setattr("tillmark.plans.inputs.fit_classifier", None)
    source = LabeledFolder(valid_path, text_col="tr_description", folder_fmt="orc")
    metrics_df = classification.evaluate_saved_model(
        spark, "unused", workspace, "text", source
    )
    overall_metrics, known_metrics = sorted(metrics_df.collect())
    assert overall_metrics[1:3] == (
        len(scores),
        sum(score.valid_rows for score in scores),
    )
    assert known_metrics.merchants == sum(
        "-" not in score.tr_merchant for score in scores
    )
    assert (
        overall_metrics.correct_rows
        == known_metrics.correct_rows
        >= 0.7 * known_metrics.row_count
    )


def test_classifier_fits_published_training_text(spark, tables):
    lines = tables.fetch(labels.EXPORT_LABELED_TEXT_SQL)
    line_counts = Counter(tuple(line.split(" ", 1)) for (line,) in lines)
    predictions = classification.train_from_published_text(
        spark, tables.folder
    ).collect()
    assert sorted((row[:2], row.line_count) for row in predictions) == sorted(
        line_counts.items()
    )
    num_correct = sum(
        row.line_count for row in predictions if row.predicted_label == row.label
    )
    assert num_correct >= 0.75 * line_counts.total()


@pytest.mark.parametrize("family", ["ngram_votes", "naive_bayes"])
def test_saved_model_preserves_label_prefix(
    spark, odd_tables, workspace, tmp_path, family
):
    (tmp_path / "made_up.txt").write_text("@@Quill-Books QUILL __label__word\n")
    settings = TrainerSettings(family, label_prefix="@@")
    lines_df = classification.train_from_published_text(
        spark, "unused", workspace, "marked", str(tmp_path), settings=settings
    )
    assert lines_df.collect() == [
        ("@@Quill-Books", "QUILL __label__word", 1, "@@Quill-Books")
    ]
    predictions_df = classification.predict_merchants(
        spark, odd_tables.folder, workspace, "marked"
    )
    assert {row.predicted_merchant for row in predictions_df.collect()} == {
        "Quill Books"
    }


def test_rerun_discards_sample_from_failed_run(
    spark, odd_tables, tmp_path, monkeypatch
):
    run_args = (
        get_table_path(odd_tables.folder, "card_transactions"),
        "rerun",
        str(tmp_path),
        "first",
    )
    marker_path = tmp_path / workflow.FINISHED_RUN
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(workflow, "fit_classifier", lambda *_: 1 / 0)
        workflow.run_all(spark, *run_args)
    assert json.loads(marker_path.read_text()) == {}

    result = workflow.run_all(
        spark, *run_args, SamplingSettings(sample_size=50, seed=1)
    )
    scores = result.per_merchant.collect()
    train_rows = sum(score.train_rows for score in scores)
    assert (
        spark.read.parquet(f"{tmp_path}/splits/split=train").count() == train_rows < 300
    )
    assert read_text(spark, result.training_text).count() == train_rows
    assert json.loads(marker_path.read_text())["training_text"] == result.training_text
    assert spark.catalog.tableExists("rerun.transactions")

    saved_metrics = json.loads(
        to_local_path(f"{result.run.path}/metrics.json").read_text()
    )
    accuracies = [score.accuracy for score in scores]
    assert saved_metrics["avg__acc"] == pytest.approx(statistics.mean(accuracies))
    assert saved_metrics["q_50_acc"] == pytest.approx(statistics.median(accuracies))


def test_cli_runs_job_with_settings(spark, odd_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        ["export_fixed_training_file", "--data", odd_tables.folder, "--set", "count=1"]
        + ["--home", f"{tmp_path}/home", "--output", f"{tmp_path}/result"]
    )
    classes = odd_tables.fetch("SELECT DISTINCT tr_merchant FROM training_lines")
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(classes)
    assert list(tmp_path.glob("home/training_text/final/*-n-1.txt"))


def test_settings_bind_to_job_parameters_and_config_fields():
    assert cli.bind_settings(
        JOBS["learning_curve"], {"sizes": [5], "cut": 0.5, "seed": 3}
    ) == {
        "sizes": [5],
        "sampling": SamplingSettings(cut=0.5, seed=3),
        "trainer": TrainerSettings(seed=3),
    }


@pytest.mark.parametrize(
    "wrong", ["--set=size=1", "--set=cut=2", "--set=cut", "--run-id=a"]
)
def test_cli_rejects_invalid_job_arguments(wrong, capsys):
    with pytest.raises(SystemExit):
        cli.main(["balanced_sample", "--data", "unused", wrong])
    assert "error" in capsys.readouterr().err
