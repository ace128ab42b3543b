"""Evaluation jobs over model outputs: metrics, reports, best rounds, trial summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whospoke.functions.text import mean_pm_std, shortest_decimal
from whospoke.operators import metrics
from whospoke.session import fresh_dir
from whospoke.sources.tables import read_table


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    models = read_table(spark, data_dir, "models")
    return metrics.counted_predictions(read_table(spark, data_dir, "predictions"), models)


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of each prediction's logits."""
    return metrics.usable_probs(read_table(spark, data_dir, "predictions"))


def predict_labels_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted label, scores and true label of each prediction, via the model's classes."""
    models = read_table(spark, data_dir, "models")
    decoded = metrics.decode_predictions(read_table(spark, data_dir, "predictions"), models)
    return decoded.select("pred_id", "model_name", "round", "true_label", "pred_label",
                          "pred_scores", "known_label")


def round_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision and recall and log loss per model and round."""
    counts = metrics.class_counts(_counted(spark, data_dir), metrics.EVAL_KEY)
    return metrics.weighted_scores(counts, metrics.EVAL_KEY).select(
        "model_name", "round", "n", "accuracy", "precision", "recall", "loss")


def evaluate_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every model and round; write the scores as a table and one report file for each."""
    target = out_dir or fresh_dir(spark, "evaluation")
    round_scores(spark, data_dir).write.parquet(f"{target}/scores")
    scores = spark.read.parquet(f"{target}/scores")
    write_reports(eval_reports(scores), f"{target}/reports")
    return scores


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision and recall per model over all rounds."""
    counts = metrics.class_counts(_counted(spark, data_dir), ["model_name"])
    return metrics.weighted_scores(counts, ["model_name"]).select(
        "model_name", "n", "accuracy", "precision", "recall")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped negative log probability of the true class per model and round."""
    return round_scores(spark, data_dir).select("model_name", "round", "n", "loss")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, predictions, true positives, precision and recall per model and label."""
    counts = metrics.class_counts(_counted(spark, data_dir), ["model_name"])
    return metrics.per_class(counts)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions per (model, true label, predicted label)."""
    return metrics.confusion(_counted(spark, data_dir))


def best_round_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's best round by accuracy (then loss, then round)."""
    return metrics.best_round(round_scores(spark, data_dir))


def eval_reports(evaluation: DataFrame) -> DataFrame:
    """Markdown report text per model and round (percentages, loss as is)."""
    pct = {m: (F.col(m) * F.lit(100.0)).alias(f"{m}_pct") for m in ("accuracy", "precision", "recall")}
    rows = evaluation.select("model_name", "round", *pct.values(), "loss")
    report = F.concat(
        F.lit("\n## Results\n\n* **Validation Accuracy:** "), shortest_decimal("accuracy_pct"),
        F.lit("\n* **Precision:** "), shortest_decimal("precision_pct"),
        F.lit("\n* **Recall:** "), shortest_decimal("recall_pct"),
        F.lit("\n* **Validation Loss:** "), shortest_decimal("loss"),
        F.lit("\n\n### Confusion\n"))
    return rows.withColumn("report", report)


def write_reports(reports: DataFrame, path: str) -> None:
    """One text file per model and round under ``path/model_name=.../round=...``."""
    (reports.select("model_name", "round", "report")
     .repartition("model_name", "round")
     .write.mode("overwrite").partitionBy("model_name", "round").text(path))


def write_eval_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate every model and round, write its report file and return the reports."""
    target = out_dir or fresh_dir(spark, "evaluation")
    return eval_reports(evaluate_model(spark, data_dir, target))


def summarize_trials(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per dataset size: mean and population deviation of trial metrics, also as text.

    The summary is written as a table and as a text report beside it.
    """
    summary = metrics.trial_summary(read_table(spark, data_dir, "trial_runs"))
    text = {m: mean_pm_std(F.col(f"mean_{m}"), F.col(f"std_{m}"), 0 if m == "duration" else 3)
            .alias(f"{m}_text") for m in ("accuracy", "precision", "recall", "duration")}
    out = summary.select("*", *text.values())
    target = out_dir or fresh_dir(spark, "trial_summary")
    out.write.mode("overwrite").parquet(target + "/table")
    lines = F.concat_ws(" | ", "dataset_size", "accuracy_text", "precision_text", "recall_text",
                        "duration_text")
    out.select(lines.alias("line")).coalesce(1).write.mode("overwrite").text(target + "/report")
    return spark.read.parquet(target + "/table")


# Expected results of the jobs above, written as DuckDB SQL for tests.

_COUNTED_SQL = """
WITH j AS (
  SELECT p.*, m.labels FROM predictions p JOIN models m USING (model_name)
  WHERE p.logits IS NOT NULL AND len(p.logits) = len(m.labels)
),
d AS (
  SELECT *, labels[list_position(logits, list_max(logits))] AS pred_label,
         list_transform(logits, lambda x: exp(x - list_max(logits)))
           .list_transform(lambda e: e / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))
           AS pred_scores
  FROM j
),
c AS (
  SELECT *, pred_scores[list_position(labels, true_label)] AS p_true FROM d
  WHERE true_label IS NOT NULL AND list_contains(labels, true_label)
)
"""

EVALUATE_MODEL_SQL = _COUNTED_SQL + """,
k AS (SELECT model_name, round, true_label AS cls, 1 AS support, 0 AS predicted,
             CASE WHEN pred_label = true_label THEN 1 ELSE 0 END AS tp,
             -ln(greatest(least(p_true, 1 - 1e-15), 1e-15)) AS loss FROM c
      UNION ALL
      SELECT model_name, round, pred_label, 0, 1, 0, 0.0 FROM c),
pc AS (SELECT model_name, round, cls, sum(support) AS support, sum(predicted) AS predicted,
              sum(tp) AS tp, sum(loss) AS loss FROM k GROUP BY ALL)
SELECT model_name, round, sum(support) AS n, sum(tp) / sum(support) AS accuracy,
       sum(support * CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END) / sum(support) AS precision,
       sum(support * CASE WHEN support > 0 THEN tp / support ELSE 0 END) / sum(support) AS recall,
       sum(loss) / sum(support) AS loss
FROM pc GROUP BY ALL
"""

CLASSIFICATION_METRICS_SQL = _COUNTED_SQL + """,
pc AS (
  SELECT model_name, cls, sum(support) AS support, sum(predicted) AS predicted, sum(tp) AS tp FROM (
    SELECT model_name, true_label AS cls, 1 AS support, 0 AS predicted,
           CASE WHEN pred_label = true_label THEN 1 ELSE 0 END AS tp FROM c
    UNION ALL SELECT model_name, pred_label, 0, 1, 0 FROM c) GROUP BY ALL)
SELECT model_name, sum(support) AS n, sum(tp) / sum(support) AS accuracy,
       sum(support * CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END) / sum(support) AS precision,
       sum(support * CASE WHEN support > 0 THEN tp / support ELSE 0 END) / sum(support) AS recall
FROM pc GROUP BY ALL
"""

PER_CLASS_METRICS_SQL = _COUNTED_SQL + """,
pc AS (
  SELECT model_name, cls AS label, sum(support) AS support, sum(predicted) AS predicted,
         sum(tp) AS tp FROM (
    SELECT model_name, true_label AS cls, 1 AS support, 0 AS predicted,
           CASE WHEN pred_label = true_label THEN 1 ELSE 0 END AS tp FROM c
    UNION ALL SELECT model_name, pred_label, 0, 1, 0 FROM c) GROUP BY ALL)
SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
       CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM pc
"""

CONFUSION_COUNTS_SQL = _COUNTED_SQL + """
SELECT model_name, true_label, pred_label, count(*) AS n FROM c GROUP BY ALL
"""

LOG_LOSS_SQL = f"SELECT model_name, round, n, loss FROM ({EVALUATE_MODEL_SQL})"

BEST_ROUND_PER_MODEL_SQL = f"""
WITH e AS ({EVALUATE_MODEL_SQL})
SELECT model_name, arg_max(round, (accuracy, -loss, -round)) AS round,
       arg_max(accuracy, (accuracy, -loss, -round)) AS accuracy,
       arg_max(loss, (accuracy, -loss, -round)) AS loss, count(*) AS n_rounds
FROM e GROUP BY ALL
"""

SOFTMAX_SCORES_SQL = """
SELECT pred_id, list_transform(logits, lambda x: exp(x - list_max(logits)))
         .list_transform(lambda e: e / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))
         AS probs
FROM predictions
WHERE logits IS NOT NULL AND len(logits) >= 1 AND list_count(logits) = len(logits)
"""

PREDICT_LABELS_FROM_LOGITS_SQL = _COUNTED_SQL.split(",\nc AS")[0] + """
SELECT pred_id, model_name, round, true_label, pred_label, pred_scores,
       coalesce(list_contains(labels, true_label), false) AS known_label
FROM d
"""

SUMMARIZE_TRIALS_SQL = """
SELECT dataset_size, count(*) AS n_trials,
       avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
       avg(precision) AS mean_precision, stddev_pop(precision) AS std_precision,
       avg(recall) AS mean_recall, stddev_pop(recall) AS std_recall,
       avg(duration) AS mean_duration, stddev_pop(duration) AS std_duration
FROM trial_runs GROUP BY ALL
"""
