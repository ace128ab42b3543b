"""Model jobs: train, predict, train in resumable rounds, save and reload, trials.

Features come from the ``chunk_features`` table (one fixed-length speaker
representation per chunk).  Recordings are held out whole by a seeded hash,
so no recording contributes to both training and evaluation.
"""

from __future__ import annotations

import os
import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whospoke.functions.text import mean_pm_std
from whospoke.operators import classifier, metrics, splits
from whospoke.session import data_key, fresh_dir, path_exists, shared_dir, storage
from whospoke.sources.tables import read_table

DEFAULT_SEED = 42
DEFAULT_ROUNDS = 10
ITERATIONS_PER_ROUND = 10
TRIALS = 5
ROUND_DIR = re.compile(r"^round-(\d+)$")


def _rows(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    feats = read_table(spark, data_dir, "chunk_features")
    return classifier.held_out(classifier.labelled_rows(feats), seed)


def _held_out_predictions(model: classifier.SpeakerModel, rows: DataFrame) -> DataFrame:
    known = F.array(*[F.lit(lbl) for lbl in model.labels])
    test = rows.where(F.col("held_out") & F.array_contains(known, F.col("label")))
    return classifier.predict(model, test).select(
        "chunk_id", "recording_id", F.col("label").alias("true_label"), "pred_label", "score")


def train_speaker_classifier(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                             out_dir: str | None = None) -> DataFrame:
    """Fit on the training recordings, save the model, write and return held-out predictions."""
    rows = _rows(spark, data_dir, seed)
    model = classifier.fit(rows.where(~F.col("held_out")), seed)
    target = out_dir or fresh_dir(spark, "speaker_model")
    model.save(os.path.join(target, "model"))
    preds = _held_out_predictions(model, rows)
    preds.write.mode("overwrite").parquet(os.path.join(target, "held_out_predictions"))
    return spark.read.parquet(os.path.join(target, "held_out_predictions"))


def predict_speakers(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Apply the classifier trained with ``seed`` to every chunk with usable features."""
    rows = _rows(spark, data_dir, seed)
    model = classifier.fit(rows.where(~F.col("held_out")), seed)
    usable = classifier.labelled_rows(read_table(spark, data_dir, "chunk_features"),
                                      require_label=False)
    return classifier.predict(model, usable).select("chunk_id", "recording_id", "pred_label", "score")


def finetune_new_speakers(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                          out_dir: str | None = None) -> DataFrame:
    """Fit and save a model of the first half of the speakers, then train it on for all of them.

    Returns the resized model's held-out predictions; ``is_new`` marks speakers
    that the first model didn't know.
    """
    rows = _rows(spark, data_dir, seed)
    train = rows.where(~F.col("held_out"))
    labels = [r["label"] for r in splits.label_dictionary(train).orderBy("label_id").collect()]
    known = F.col("label").isin(labels[:(len(labels) + 1) // 2])
    target = out_dir or fresh_dir(spark, "finetuned_model")
    base, resized = os.path.join(target, "base"), os.path.join(target, "resized")
    classifier.fit(train.where(known), seed).save(base)
    model = classifier.fit(train, seed, start=classifier.SpeakerModel.load(spark, base), new_labels=True)
    model.save(resized)
    is_new = ~F.col("true_label").isin(labels[:(len(labels) + 1) // 2])
    return _held_out_predictions(model, rows).select(
        "chunk_id", "recording_id", "true_label", is_new.alias("is_new"), "pred_label", "score")


def _round_metrics(model: classifier.SpeakerModel, rows: DataFrame, rnd: int) -> DataFrame:
    preds = _held_out_predictions(model, rows).withColumn("round", F.lit(rnd))
    counts = metrics.class_counts(preds.withColumn("p_true", F.lit(1.0)), ["round"])
    return metrics.weighted_scores(counts, ["round"]).select(
        F.col("round").cast("int").alias("round"), "accuracy", "precision", "recall")


def saved_rounds(root: str) -> list[int]:
    """Complete saved rounds under ``root``, in numeric order."""
    fs, where = storage(root)
    if not fs.exists(where):
        return []
    found = []
    for name in (status.getPath().getName() for status in fs.listStatus(where)):
        m = ROUND_DIR.match(name)
        if m and classifier.SpeakerModel.is_saved(os.path.join(root, name, "model")) \
                and path_exists(os.path.join(root, name, "metrics")):
            found.append(int(m.group(1)))
    return sorted(found)


def train_rounds(spark: SparkSession, rows: DataFrame, root: str, rounds: int = DEFAULT_ROUNDS,
                 seed: int = DEFAULT_SEED, iterations: int = ITERATIONS_PER_ROUND,
                 stop_after: int | None = None) -> DataFrame:
    """Train ``rounds`` rounds, saving model and metrics after each; resume from the last saved.

    Round ``r`` continues from round ``r - 1``'s weights.  Rounds already
    saved are loaded, not retrained.  ``stop_after`` ends the run early (as a
    stopped job would) after that many rounds in total.
    """
    train = rows.where(~F.col("held_out"))
    done = [r for r in saved_rounds(root) if r <= rounds]
    last = max(done) if done else 0
    model = (classifier.SpeakerModel.load(spark, os.path.join(root, f"round-{last}", "model"))
             if last else None)
    for rnd in range(last + 1, rounds + 1):
        if stop_after is not None and rnd > stop_after:
            break
        model = classifier.fit(train, seed, max_iter=iterations, start=model)
        here = os.path.join(root, f"round-{rnd}")
        _round_metrics(model, rows, rnd).write.mode("overwrite").parquet(os.path.join(here, "metrics"))
        model.save(os.path.join(here, "model"))
    have = [r for r in saved_rounds(root) if r <= rounds]
    return spark.read.parquet(*[os.path.join(root, f"round-{r}", "metrics") for r in have])


def train_rounds_resumable(spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS,
                           seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Per round: held-out accuracy and weighted precision and recall, resuming saved rounds."""
    root = out_dir or shared_dir(spark, "speaker_rounds", data_key(data_dir), f"seed={seed}")
    return train_rounds(spark, _rows(spark, data_dir, seed), root, rounds, seed)


def save_load_model(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train, save, reload, and compare the two models' held-out predictions row by row."""
    rows = _rows(spark, data_dir, seed)
    model = classifier.fit(rows.where(~F.col("held_out")), seed)
    path = fresh_dir(spark, "saved_model")
    model.save(path)
    again = classifier.SpeakerModel.load(spark, path)
    before = _held_out_predictions(model, rows)
    after = _held_out_predictions(again, rows).select(
        "chunk_id", F.col("pred_label").alias("reloaded_label"), F.col("score").alias("reloaded_score"))
    return (before.join(after, on="chunk_id", how="full_outer")
            .withColumn("identical", F.coalesce((F.col("pred_label") == F.col("reloaded_label"))
                                                & (F.col("score") == F.col("reloaded_score")),
                                                F.lit(False))))


def run_trials(spark: SparkSession, rows: DataFrame, dataset_size: str, trials: int = TRIALS,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample by budget and split once, then train and evaluate ``trials`` times."""
    sample = splits.sample_by_budget(rows, dataset_size, seed, ["chunk_id"])
    sample = sample.persist()
    results = []
    for trial in range(trials):
        started = time.perf_counter()
        model = classifier.fit(sample.where(~F.col("held_out")), seed + trial)
        duration = time.perf_counter() - started
        preds = _held_out_predictions(model, sample).withColumn("p_true", F.lit(1.0))
        scores = metrics.weighted_scores(metrics.class_counts(preds, []), []).first()
        results.append((dataset_size, trial, float(scores["accuracy"]), float(scores["precision"]),
                        float(scores["recall"]), duration))
    sample.unpersist()
    return spark.createDataFrame(results, "dataset_size string, trial int, accuracy double, "
                                          "precision double, recall double, duration double")


def summarize(trials: DataFrame) -> DataFrame:
    """One summary row per dataset size, with display text."""
    summary = metrics.trial_summary(trials)
    text = [mean_pm_std(F.col(f"mean_{m}"), F.col(f"std_{m}"), 0 if m == "duration" else 3)
            .alias(f"{m}_text") for m in ("accuracy", "precision", "recall", "duration")]
    return summary.select("*", *text)


def example_model_trials(spark: SparkSession, data_dir: str, dataset_size: str = "15-minutes",
                         trials: int = TRIALS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Budget sample, one split, several train-and-evaluate trials, one summary row."""
    rows = _rows(spark, data_dir, seed)
    return summarize(run_trials(spark, rows, dataset_size, trials, seed))


def learning_curve_all_sizes(spark: SparkSession, data_dir: str, trials: int = TRIALS,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Trial summaries for 15, 30 and 60 minutes of audio, one row per size."""
    rows = _rows(spark, data_dir, seed).persist()
    parts = [run_trials(spark, rows, size, trials, seed) for size in splits.BUDGET_MINUTES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    target = fresh_dir(spark, "learning_curve")
    summary = summarize(out)
    summary.write.mode("overwrite").parquet(target)
    rows.unpersist()
    return spark.read.parquet(target)
