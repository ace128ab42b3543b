"""Classification metrics as aggregations.

Each prediction contributes two rows to a per-class table: one for its true
class (support, true positive, log loss) and one for its predicted class.
Summing those per class and then per group gives accuracy, support-weighted
precision and recall and mean log loss in two map-side-combined
aggregations, with no per-group collection of predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whospoke.functions.scores import argmax, clipped_log_loss, has_no_nulls, softmax

EVAL_KEY = ["model_name", "round"]


def decode_predictions(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Predictions with ``pred_label``, ``pred_scores`` and ``known_label``.

    Rows whose logits are null or do not have one value per model class are
    dropped.  The predicted class is the largest logit, the lowest class id on
    ties; ``pred_scores`` are the softmax probabilities in class order.
    """
    joined = predictions.join(models.select("model_name", "labels"), on="model_name", how="inner")
    usable = joined.where(F.col("logits").isNotNull()
                          & (F.size("logits") == F.size("labels")))
    return usable.select(
        "pred_id", "model_name", "round", "chunk_id", "true_label", "logits", "labels",
        F.element_at("labels", argmax(F.col("logits")) + 1).alias("pred_label"),
        softmax(F.col("logits")).alias("pred_scores"),
        F.coalesce(F.array_contains("labels", F.col("true_label")), F.lit(False)).alias("known_label"),
    )


def counted_predictions(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Predictions that count for evaluation, with the true class's probability.

    A row counts when its true label is known to the model and its logits
    match the model's classes.
    """
    decoded = decode_predictions(predictions, models)
    counted = decoded.where(F.col("true_label").isNotNull() & F.col("known_label"))
    true_pos = F.array_position("labels", F.col("true_label")).cast("int")
    return counted.withColumn("p_true", F.element_at("pred_scores", true_pos))


def class_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and class: support, predicted, true positives and summed log loss."""
    hit = (F.col("pred_label") == F.col("true_label")).cast("long")
    as_true = F.struct(F.col("true_label").alias("cls"), F.lit(1).cast("long").alias("support"),
                       F.lit(0).cast("long").alias("predicted"), hit.alias("tp"),
                       clipped_log_loss(F.col("p_true")).alias("loss"))
    as_pred = F.struct(F.col("pred_label").alias("cls"), F.lit(0).cast("long").alias("support"),
                       F.lit(1).cast("long").alias("predicted"), F.lit(0).cast("long").alias("tp"),
                       F.lit(0.0).alias("loss"))
    both = rows.select(*keys, F.explode(F.array(as_true, as_pred)).alias("_c"))
    return both.groupBy(*keys, F.col("_c.cls").alias("label")).agg(
        F.sum("_c.support").alias("support"), F.sum("_c.predicted").alias("predicted"),
        F.sum("_c.tp").alias("tp"), F.sum("_c.loss").alias("loss_sum"))


def weighted_scores(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Accuracy, weighted precision and recall and mean loss from class counts."""
    prec = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    n = F.sum("support")
    return (counts.groupBy(*keys).agg(
        n.alias("n"),
        (F.sum("tp") / n).alias("accuracy"),
        (F.sum(F.col("support") * prec) / n).alias("precision"),
        (F.sum(F.col("support") * rec) / n).alias("recall"),
        (F.sum("loss_sum") / n).alias("loss"))
        .where(F.col("n") > 0))


def per_class(counts: DataFrame) -> DataFrame:
    """Per-class precision and recall, 0 where undefined."""
    return counts.select(
        "model_name", "label", "support", "predicted", "tp",
        F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0)).cast("double").alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0)).cast("double").alias("recall"))


def confusion(rows: DataFrame, keys: Sequence[str] = ("model_name",)) -> DataFrame:
    """Counts per (true, predicted) pair that occurs."""
    return rows.groupBy(*keys, "true_label", "pred_label").agg(F.count(F.lit(1)).alias("n"))


def best_round(evaluation: DataFrame) -> DataFrame:
    """Each model's round with the highest accuracy; ties to lower loss, then lower round."""
    rank = F.struct(F.col("accuracy"), (-F.col("loss")).alias("neg_loss"),
                    (-F.col("round")).alias("neg_round"))
    pick = F.max_by(F.struct("round", "accuracy", "loss"), rank)
    return (evaluation.groupBy("model_name")
            .agg(pick.alias("_b"), F.count(F.lit(1)).alias("n_rounds"))
            .select("model_name", "_b.round", "_b.accuracy", "_b.loss", "n_rounds"))


def trial_summary(trials: DataFrame) -> DataFrame:
    """Mean and population deviation of each trial metric per dataset size."""
    aggs = [F.count(F.lit(1)).alias("n_trials")]
    for m in ("accuracy", "precision", "recall", "duration"):
        aggs += [F.avg(m).alias(f"mean_{m}"), F.stddev_pop(m).alias(f"std_{m}")]
    return trials.groupBy("dataset_size").agg(*aggs)


def usable_probs(predictions: DataFrame) -> DataFrame:
    """Softmax probabilities of every prediction with complete logits."""
    ok = (F.col("logits").isNotNull() & (F.size("logits") >= 1) & has_no_nulls(F.col("logits")))
    return predictions.where(ok).select("pred_id", softmax(F.col("logits")).alias("probs"))
