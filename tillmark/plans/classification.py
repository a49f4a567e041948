"""Jobs that train, save, apply and compare merchant classifiers.

Models are saved under ``models`` in the workspace, using the given run id or a generated one.
Prediction jobs load the model for the given run id, or train one first if no run id is given.
"""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.cleaning import clean_narrative
from tillmark.functions.labels import decode_label
from tillmark.functions.tokens import tokenize
from tillmark.models.experiments import (
    accuracy_by_family,
    accuracy_by_training_size,
    tune,
)
from tillmark.models.naive_bayes import NaiveBayes
from tillmark.models.serving import (
    evaluate,
    fit_classifier,
    load_classifier,
    name_merchants,
)
from tillmark.models.softmax import SoftmaxClassifier
from tillmark.models.store import ModelRun
from tillmark.models.word_vectors import WordVectors
from tillmark.operators.corpus import deduplicate_examples, parse_usable_examples
from tillmark.operators.evaluation import PERCENTS, class_accuracy, summarize_accuracy
from tillmark.operators.joins import lookup_join
from tillmark.operators.sampling import find_frequent_classes
from tillmark.operators.splitting import split_by_class, train_part, valid_part
from tillmark.operators.staging import pin, ensure_min_partitions
from tillmark.plans import sql
from tillmark.plans.inputs import (
    resolve_model_run,
    publish_labeled_lines,
    get_or_train_run,
    load_training_examples,
)
from tillmark.settings import LabeledFolder, SamplingSettings, TrainerSettings
from tillmark.sources.tables import (
    ROW_KEY,
    load,
    load_payments,
    read_table,
    create_small_dataframe,
    get_table_path,
)
from tillmark.sources.training_text import read_text
from tillmark.sources.workspace import TemporaryWorkspace, Workspace


def _predict_request_merchants(
    spark: SparkSession, data_dir: str, run: ModelRun, clean: bool
) -> DataFrame:
    requests = load(spark, data_dir, "narrative_requests", "request_id", "input_text")
    if clean:
        requests = pin(
            requests.withColumn("input_text", clean_narrative(F.col("input_text")))
        )
    return name_merchants(load_classifier(run), requests, "input_text")


def _with_clean_words(payments: DataFrame) -> DataFrame:
    words = tokenize(clean_narrative(F.col("tr_description")))
    return payments.withColumn("words", words).drop("tr_description")


def _load_labeled_narratives(
    spark: SparkSession, data_dir: str, threshold: int
) -> DataFrame:
    """Load the narratives of frequent merchants, using the exact merchant name as the label."""
    payments = load_payments(
        spark, data_dir, "tr_merchant", "tr_description", keyed=True
    )
    classes = find_frequent_classes(payments, "tr_merchant", threshold)
    filtered = lookup_join(
        ensure_min_partitions(payments), classes, "tr_merchant", "left_semi"
    )
    return filtered.withColumnRenamed("tr_merchant", "label")


def train_merchant_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
    settings: TrainerSettings = TrainerSettings(),
) -> DataFrame:
    """Train and save a classifier; return the reloaded model's prediction for each line."""
    run = resolve_model_run(spark, workspace, run_id)
    examples = load_training_examples(spark, data_dir, settings)
    fit_classifier(examples, settings).save(run)
    return (
        load_classifier(run)
        .predict(examples)
        .select("line_id", "label", "predicted_label")
    )


def train_from_published_text(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
    path: str | None = None,
    source: LabeledFolder = LabeledFolder(),
    settings: TrainerSettings = TrainerSettings(),
) -> DataFrame:
    """Train and save a classifier from published text; return a prediction per distinct line.

    ``path`` is an export job's output path, and ``settings.label_prefix`` marks its labels. If no
    path is given, all lines of ``source`` (by default, the labelled feed) are published first.
    """
    workspace = workspace or TemporaryWorkspace(spark)
    run = resolve_model_run(spark, workspace, run_id)
    path = path or publish_labeled_lines(spark, data_dir, workspace, source)
    examples = parse_usable_examples(read_text(spark, path), settings.label_prefix)
    fit_classifier(examples, settings).save(run)
    narrative = F.array_join("words", " ").alias("narrative")
    lines = examples.groupBy("label", narrative).agg(F.count("*").alias("line_count"))
    lines = pin(lines.sortWithinPartitions("narrative"))
    predictions = load_classifier(run).predict(
        lines.withColumn("words", tokenize(F.col("narrative")))
    )
    return predictions.select("label", "narrative", "line_count", "predicted_label")


def predict_merchants(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
    clean: bool = False,
) -> DataFrame:
    """Predict the merchant for each request using a saved classifier of any family.

    Requests are not cleaned by default. Set ``clean`` if they are raw and the model was trained on
    cleaned text.
    """
    run = get_or_train_run(spark, data_dir, workspace, run_id, TrainerSettings.family)
    return _predict_request_merchants(spark, data_dir, run, clean).select(
        "request_id", "predicted_merchant"
    )


def evaluate_classifier(
    spark: SparkSession, data_dir: str, settings: TrainerSettings = TrainerSettings()
) -> DataFrame:
    """Train on 90% of each merchant's lines and summarise per-merchant accuracy on the rest.

    A prediction is correct if its decoded label equals the merchant, so hyphenated names score 0.
    """
    examples = load_training_examples(spark, data_dir, settings).dropna(
        subset="tr_merchant"
    )
    split = pin(split_by_class(examples, "tr_merchant", "line_id"))
    model = fit_classifier(train_part(split), settings)
    summary = evaluate(model, valid_part(split), "tr_merchant")
    return summary.withColumnRenamed("row_count", "valid_rows")


def compare_classifiers(
    spark: SparkSession, data_dir: str, settings: TrainerSettings = TrainerSettings()
) -> DataFrame:
    """Compare validation accuracy across classifier families on one split, for model selection."""
    split = pin(
        split_by_class(
            load_training_examples(spark, data_dir, settings), "label", "line_id"
        )
    )
    return accuracy_by_family(split, settings).withColumnRenamed(
        "row_count", "valid_rows"
    )


def fill_missing_merchants(
    spark: SparkSession,
    data_dir: str,
    threshold: int = 100,
    settings: TrainerSettings = TrainerSettings(),
) -> DataFrame:
    """Predict missing transaction merchants from among those with at least ``threshold`` rows."""
    examples = _with_clean_words(_load_labeled_narratives(spark, data_dir, threshold))
    model = fit_classifier(examples, settings)
    transactions = load(
        spark, data_dir, "card_transactions", "tr_id", "tr_merchant", "tr_description"
    )
    unlabeled = pin(
        _with_clean_words(transactions.filter(F.col("tr_merchant").isNull()))
    )
    predictions = model.predict(unlabeled)
    return predictions.select(
        "tr_id", F.col("predicted_label").alias("predicted_merchant")
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (10, 100, 1000, 5000),
    sampling: SamplingSettings = SamplingSettings(),
    trainer: TrainerSettings = TrainerSettings(),
) -> DataFrame:
    """Compute validation accuracy by training rows per merchant, to help choose a sample size."""
    narratives = _load_labeled_narratives(spark, data_dir, sampling.count_threshold)
    # Clean last so that only the sampled and validation rows are processed.
    split = _with_clean_words(
        pin(split_by_class(narratives, "label", ROW_KEY, sampling))
    )
    return accuracy_by_training_size(split, ROW_KEY, sizes, trainer).select(
        F.col("size").alias("rows_per_merchant"),
        "merchants",
        "train_rows",
        F.col("row_count").alias("valid_rows"),
        "avg__acc",
        "q_05_acc",
    )


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
    word_ngrams: Sequence[int] = (1, 2, 5),
    min_counts: Sequence[int] = (1, 5),
    family: str = TrainerSettings.family,
) -> DataFrame:
    """Run a hyperparameter grid search on one split and save the best model under ``run_id``.

    Each trial is recorded under its own run id. Ties are broken in favour of smaller values.
    """
    if family == NaiveBayes.FAMILY and set(word_ngrams) != {1}:
        raise ValueError(
            "naive Bayes counts single words; tune it with word_ngrams=[1]"
        )
    workspace = workspace or TemporaryWorkspace(spark)
    models_path = workspace.path("models")
    split = pin(
        split_by_class(load_training_examples(spark, data_dir), "label", "line_id")
    )
    grid = product(sorted(word_ngrams), sorted(min_counts))
    candidates = [
        TrainerSettings(family, word_ngrams=n, min_count=min_count)
        for n, min_count in grid
    ]
    best_trial, trials = tune(split, candidates, models_path)

    run = resolve_model_run(spark, workspace, run_id)
    load_classifier(ModelRun(spark, models_path, best_trial.run_id)).save(run)
    run.record("trial", asdict(best_trial))
    return create_small_dataframe(
        spark,
        [
            (
                trial.settings.word_ngrams,
                trial.settings.min_count,
                trial.valid_rows,
                trial.correct_rows,
                trial.mean_accuracy,
                trial is best_trial,
            )
            for trial in trials
        ],
        "word_ngrams int, min_count int, valid_rows bigint, correct_rows bigint, "
        "avg__acc double, is_best boolean",
    )


def train_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Fit and save multinomial naive Bayes; return the saved parameters per label and word."""
    run = resolve_model_run(spark, workspace, run_id)
    NaiveBayes.fit(load_training_examples(spark, data_dir)).save(run)
    return NaiveBayes.load(run).words


NAIVE_BAYES_LABELS_SQL = f"""
SELECT label, ln(count(*) / sum(count(*)) OVER ()) AS log_prior,
       sum(len(words)) + (SELECT count(DISTINCT word) FROM {sql.WORD_OCCURRENCES}) AS smoothed
FROM {sql.EXAMPLES} GROUP BY label
"""

TRAIN_NAIVE_BAYES_SQL = f"""
SELECT label, word, word_count, log_prior, ln((word_count + 1) / smoothed) AS log_likelihood,
       ln(1 / smoothed) AS log_unseen
FROM (SELECT label, word, count(*) AS word_count FROM {sql.WORD_OCCURRENCES} GROUP BY ALL)
JOIN ({NAIVE_BAYES_LABELS_SQL}) USING (label)
"""


def predict_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
    clean: bool = False,
) -> DataFrame:
    """Return each request's predicted label and log score from a saved naive Bayes model."""
    run = get_or_train_run(spark, data_dir, workspace, run_id, NaiveBayes.FAMILY)
    predictions = _predict_request_merchants(spark, data_dir, run, clean)
    return predictions.select(
        "request_id", "predicted_label", "predicted_merchant", "score"
    )


def _naive_bayes_predictions_sql(requests_table: str) -> str:
    return f"""
WITH model AS ({TRAIN_NAIVE_BAYES_SQL}),
known AS (
    SELECT *
    FROM (SELECT request_id, unnest({sql.tokens("input_text")}) AS word FROM {requests_table})
    WHERE word IN (SELECT word FROM model)),
scores AS (
    SELECT request_id, label, any_value(labels.log_prior) + coalesce(
               sum(ln((coalesce(word_count, 0) + 1) / smoothed)) FILTER (word IS NOT NULL), 0
           ) AS score
    FROM {requests_table} LEFT JOIN known USING (request_id)
    LEFT JOIN ({NAIVE_BAYES_LABELS_SQL}) AS labels ON true
    LEFT JOIN model USING (label, word)
    GROUP BY request_id, label
    QUALIFY score IS NULL OR score >= max(score) OVER (PARTITION BY request_id) - 1e-9)
SELECT request_id, min(label) AS predicted_label, {sql.decoded("min(label)")} AS predicted_merchant,
       arg_min(score, label) AS score
FROM scores GROUP BY request_id
"""


PREDICT_NAIVE_BAYES_SQL = _naive_bayes_predictions_sql("narrative_requests")


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
    source: LabeledFolder = LabeledFolder(text_col="tr_description"),
    clean: bool = True,
) -> DataFrame:
    """Evaluate a saved classifier of any family on labelled rows (by default, from the feed).

    Returns the mean and quantiles of per-merchant accuracy for two scopes: ``all`` merchants in
    the data, and those ``known`` to the model. Disable ``clean`` if the text is already cleaned.
    The saved model is not retrained. If no run id is given, a naive Bayes model is first fitted
    on the training lines.
    """
    model = load_classifier(
        get_or_train_run(spark, data_dir, workspace, run_id, NaiveBayes.FAMILY)
    )
    source_path = source.folder or get_table_path(data_dir, "card_transactions")
    source_df = read_table(spark, source_path, fmt=source.folder_fmt)
    labeled = source_df.select(source.class_col, source.text_col).toDF("target", "text")
    words = tokenize(clean_narrative(F.col("text")) if clean else F.col("text"))
    examples = ensure_min_partitions(
        labeled.filter(F.col("target").isNotNull())
    ).select("target", words)
    deduplicated = deduplicate_examples(examples.toDF("label", "words"))
    eval_df = ensure_min_partitions(
        pin(deduplicated.withColumnRenamed("label", "target"))
    )
    prefix = model.settings.label_prefix
    prediction = decode_label(F.col("predicted_label"), prefix)
    scores = pin(
        class_accuracy(
            model.predict(eval_df), "target", prediction, copies_col="copies"
        )
    )
    known_merchants = model.labels.select(
        decode_label(F.col("label"), prefix).alias("target")
    )
    all_summary, known_summary = (
        summarize_accuracy(per_merchant, "target").select(
            F.lit(scope).alias("scope"), "*"
        )
        for scope, per_merchant in (
            ("all", scores),
            ("known", scores.join(known_merchants, "target", "semi")),
        )
    )
    return all_summary.union(known_summary)


EVALUATE_SAVED_MODEL_SQL = f"""
WITH payments AS (SELECT tr_merchant, tr_description_clean AS request_id FROM {sql.CLEAN_PAYMENTS}),
texts AS (SELECT DISTINCT request_id, request_id AS input_text FROM payments),
merchant_scores AS (
    SELECT tr_merchant, count(*) AS n, count(*) FILTER (predicted_merchant = tr_merchant) AS hits,
           tr_merchant IN (SELECT {sql.decoded("label")} FROM {sql.EXAMPLES}) AS is_known
    FROM payments JOIN ({_naive_bayes_predictions_sql("texts")}) USING (request_id) GROUP BY 1)
SELECT scope, count(n) AS merchants, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(hits), 0)::BIGINT AS correct_rows, avg(hits / n) AS avg__acc,
       {", ".join(f"quantile_cont(hits / n, {p / 100}) AS q_{p:02}_acc" for p in PERCENTS)}
FROM (VALUES ('all'), ('known')) AS scopes(scope)
LEFT JOIN merchant_scores ON scope = 'all' OR is_known GROUP BY scope
"""


def embed_narratives(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
    settings: TrainerSettings = TrainerSettings(),
) -> DataFrame:
    """Train and save unsupervised word vectors, then embed each line as its mean word vector."""
    run = resolve_model_run(spark, workspace, run_id)
    lines = pin(
        load_training_examples(spark, data_dir, settings).select("line_id", "words")
    )
    WordVectors.fit(lines, settings).save(run)
    embeddings = WordVectors.load(run).embed(lines)
    return embeddings.select(
        "line_id", F.size("words").alias("word_count"), "embedding"
    )


def train_embedding_softmax(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
    settings: TrainerSettings = TrainerSettings(),
) -> DataFrame:
    """Train word vectors, then a softmax on the mean embeddings, using 90% of each label's lines.

    Saves the model and returns its predictions for both training and validation lines.
    """
    run = resolve_model_run(spark, workspace, run_id)
    split = pin(
        split_by_class(
            load_training_examples(spark, data_dir, settings), "label", "line_id"
        )
    )
    vectors = WordVectors.fit(train_part(split), settings)
    SoftmaxClassifier.fit_on_vectors(train_part(split), vectors, settings).save(run)
    predictions = load_classifier(run).predict(split)
    return predictions.select(
        "line_id", "label", "split", "predicted_label", "probability"
    )


def train_ngram_softmax(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
    settings: TrainerSettings = TrainerSettings(),
) -> DataFrame:
    """Jointly train n-gram vectors and a softmax, save them, and return the loss per epoch."""
    model = SoftmaxClassifier.fit(
        load_training_examples(spark, data_dir, settings), settings
    )
    model.save(resolve_model_run(spark, workspace, run_id))
    counts = model.line_count, model.label_count
    return create_small_dataframe(
        spark,
        [(epoch, *counts, loss) for epoch, loss in enumerate(model.losses)],
        "epoch int, line_count bigint, label_count bigint, mean_loss double",
    )


def train_negative_sampling(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
    settings: TrainerSettings = TrainerSettings(loss="negative_sampling"),
) -> DataFrame:
    """Train n-gram vectors with negative sampling on 90% of each label's lines.

    Training cost does not grow with the number of labels. Saves the model and returns the top
    prediction across all labels, with its ``score``, for both training and validation lines.
    """
    run = resolve_model_run(spark, workspace, run_id)
    examples = load_training_examples(spark, data_dir, settings).drop("tr_merchant")
    split = pin(split_by_class(examples, "label", "line_id"))
    SoftmaxClassifier.fit(train_part(split), settings).save(run)
    predictions = (
        load_classifier(run).predict(split).withColumnRenamed("probability", "score")
    )
    return predictions.select("line_id", "label", "split", "predicted_label", "score")


def predict_ngram_softmax(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
    clean: bool = False,
) -> DataFrame:
    """Return each request's predicted merchant and probability from a saved n-gram softmax."""
    run = get_or_train_run(spark, data_dir, workspace, run_id, SoftmaxClassifier.FAMILY)
    predictions = _predict_request_merchants(spark, data_dir, run, clean)
    return predictions.select("request_id", "predicted_merchant", "probability")
