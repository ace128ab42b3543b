"""Per-chunk and per-turn decisions over classifier scores.

``chunk_scores`` holds one row per (chunk, candidate label).  A chunk is
identified by (recording_id, model_name, turn_idx, chunk_idx), where
``turn_idx`` is null for recordings scored in fixed windows (null equals
null: Spark groups nulls together).  Retried chunks are listed twice as
identical rows, so every statistic that counts rows de-duplicates first;
maxima do not need to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scores at or above this are sure; below it a chunk or turn is unknown.
CONFIDENCE_THRESHOLD = 0.85

# Rows that one task aggregates; each takes some hundred bytes there.
TASK_ROWS = 400_000

CHUNK_KEY = ["recording_id", "model_name", "turn_idx", "chunk_idx"]
TURN_KEY = ["recording_id", "model_name", "turn_idx"]


def scored(chunk_scores: DataFrame) -> DataFrame:
    """Rows that carry a score."""
    return chunk_scores.where(F.col("score").isNotNull())


def best_of(label: Column, score: Column) -> Column:
    """Label with the highest score, ties to the smallest label (an aggregate)."""
    return F.min_by(label, F.struct((-score).alias("neg"), label.alias("label")))


def best_label_per_chunk(chunk_scores: DataFrame) -> DataFrame:
    """One row per chunk: ``best_label`` and ``best_score`` (a single aggregation)."""
    return (scored(chunk_scores).groupBy(*CHUNK_KEY)
            .agg(best_of(F.col("label"), F.col("score")).alias("best_label"),
                 F.max("score").alias("best_score"),
                 F.min("start_ms").alias("start_ms"),
                 F.max("end_ms").alias("end_ms")))


def apply_confidence(chunk_scores: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Best label per chunk with both ways of treating unsure chunks.

    ``kept_naive`` is true when the chunk is sure (fixed-window mode drops
    the others); ``label_diarize`` keeps unsure chunks with a null label.
    """
    sure = F.col("best_score") >= F.lit(threshold)
    return best_label_per_chunk(chunk_scores).select(
        *CHUNK_KEY, "best_label", "best_score",
        sure.alias("kept_naive"),
        F.when(sure, F.col("best_label")).alias("label_diarize"),
    )


def top_k_labels(chunk_scores: DataFrame, k: int = 1) -> DataFrame:
    """Each chunk's ``k`` best (label, score) pairs, ranked from 1.

    The candidates of one chunk are gathered as a de-duplicated, sorted array
    (a chunk lists a handful of labels), so this is one map-side-combined
    aggregation and no window.
    """
    pairs = F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("neg"),
                                                F.col("label").alias("label"))))
    return (scored(chunk_scores).groupBy(*CHUNK_KEY).agg(pairs.alias("_pairs"))
            .select(*CHUNK_KEY, F.posexplode(F.slice("_pairs", 1, int(k))).alias("_r", "_p"))
            .select(*CHUNK_KEY, (F.col("_r") + 1).cast("int").alias("rank"),
                    F.col("_p.label").alias("label"), (-F.col("_p.neg")).alias("score")))


def dense_scores(chunk_scores: DataFrame, models: DataFrame) -> DataFrame:
    """Scores in the model's class order, 0.0 where a class is not listed.

    Listed labels the model does not know are ignored and counted in
    ``n_unknown``.  ``models`` is joined after the per-chunk aggregation, so
    only one row per chunk meets the (small) model table.
    """
    entries = (scored(chunk_scores).groupBy(*CHUNK_KEY)
               .agg(F.collect_set(F.struct("label", "score")).alias("_entries")))
    joined = entries.join(models.select("model_name", "labels"), on="model_name", how="inner")

    def score_of(lbl: Column) -> Column:
        listed = F.transform(F.filter("_entries", lambda e: e["label"] == lbl), lambda e: e["score"])
        return F.coalesce(F.array_max(listed), F.lit(0.0))

    unknown = F.array_distinct(F.transform(
        F.filter("_entries", lambda e: ~F.array_contains(F.col("labels"), e["label"])),
        lambda e: e["label"]))
    return joined.select(*CHUNK_KEY,
                         F.transform("labels", score_of).alias("scores"),
                         F.size(unknown).cast("int").alias("n_unknown"))


def turn_label_means(chunk_scores: DataFrame) -> DataFrame:
    """Mean score per (turn, label) over the turn's chunks that list the label.

    The input is hash-partitioned once on the turn key; the de-duplicating
    aggregation, the mean and any later per-turn aggregation all reuse that
    partitioning, so the whole chain costs a single shuffle.  The number of
    partitions follows the number of rows, so a task's memory doesn't grow
    with the table.
    """
    rows = (scored(chunk_scores).where(F.col("turn_idx").isNotNull())
            .repartition(1 + chunk_scores.count() // TASK_ROWS, *TURN_KEY))
    per_chunk = rows.groupBy(*TURN_KEY, "chunk_idx", "label").agg(
        F.max("score").alias("score"), F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"))
    return per_chunk.groupBy(*TURN_KEY, "label").agg(
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n_chunks"),
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"))


def best_speaker_per_turn(chunk_scores: DataFrame,
                          threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Per turn: the best mean score, its label (null when unsure) and the turn's span."""
    means = turn_label_means(chunk_scores)
    return (means.groupBy(*TURN_KEY)
            .agg(F.max("mean_score").alias("best_mean"),
                 best_of(F.col("label"), F.col("mean_score")).alias("_best"),
                 F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"))
            .withColumn("label", F.when(F.col("best_mean") >= F.lit(threshold), F.col("_best")))
            .drop("_best"))
