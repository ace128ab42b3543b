"""Jobs over classifier chunk scores: decisions, timelines and score reports.

Each job takes a session and a data folder holding the corpus tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whospoke.operators import scoring, timeline
from whospoke.sources.tables import read_table

# Relative standard deviation asked of the distinct-count sketches (1%).
REACH_RSD = 0.01
# Rank accuracy of the quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
REVIEW_QUEUE_SIZE = 100


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chunk_scores")


def turn_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's mean score over the chunks of each turn that list it."""
    return scoring.turn_label_means(_scores(spark, data_dir)).select(
        "recording_id", "model_name", "turn_idx", "label", "mean_score", "n_chunks")


def best_speaker_per_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turn's speaker: best mean label, or null (unknown) below 0.85."""
    return scoring.best_speaker_per_turn(_scores(spark, data_dir)).select(
        "recording_id", "model_name", "turn_idx", "best_mean", "label")


def apply_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best label per chunk under the 0.85 threshold, in drop and keep-as-unknown modes."""
    return scoring.apply_confidence(_scores(spark, data_dir))


def top_k_speakers(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Each chunk's k best (label, score) pairs, best first."""
    return scoring.top_k_labels(_scores(spark, data_dir), k)


def dense_score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk scores as a dense vector in each model's class order."""
    models = read_table(spark, data_dir, "models")
    return scoring.dense_scores(_scores(spark, data_dir), models)


def apply_naive_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline from fixed-window scores: best label, unsure dropped, touching merged."""
    return timeline.naive_timeline(_scores(spark, data_dir))


def apply_diarize_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline from turn scores: best mean label or unknown, touching turns merged."""
    return timeline.diarize_timeline(_scores(spark, data_dir))


def speaker_talk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speaking time per model and speaker, unknown speech under a null label."""
    return timeline.talk_time(apply_diarize_timeline(spark, data_dir))


def speaker_turn_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of turns per model and speaker, their mean and longest length."""
    return timeline.turn_stats(apply_diarize_timeline(spark, data_dir))


def turn_taking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who speaks after whom, how often by interrupting, and after what pause."""
    return timeline.turn_changes(apply_diarize_timeline(spark, data_dir))


def timeline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known versus unknown timeline time per recording and model."""
    return timeline.coverage(apply_diarize_timeline(spark, data_dir))


def low_confidence_review_queue(spark: SparkSession, data_dir: str,
                                size: int = REVIEW_QUEUE_SIZE,
                                threshold: float = scoring.CONFIDENCE_THRESHOLD) -> DataFrame:
    """Recordings ranked by their share of unsure chunks; the worst ``size``.

    The per-recording counts are one aggregation; ``orderBy().limit()`` keeps
    only ``size`` rows per task before the final merge, so ranking stays
    cheap however many recordings there are.
    """
    chunks = scoring.best_label_per_chunk(_scores(spark, data_dir))
    per_rec = chunks.groupBy("recording_id", "model_name").agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.sum(F.when(F.col("best_score") < F.lit(threshold), 1).otherwise(0))
        .cast("bigint").alias("n_unsure"))
    per_rec = per_rec.withColumn("unsure_share", F.col("n_unsure") / F.col("n_chunks"))
    order = [F.col("unsure_share").desc(), F.col("n_unsure").desc(),
             F.col("recording_id").asc(), F.col("model_name").asc()]
    top = per_rec.orderBy(*order).limit(int(size))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "recording_id", "model_name", "n_chunks", "n_unsure", "unsure_share")


def approx_label_reach(spark: SparkSession, data_dir: str, rsd: float = REACH_RSD) -> DataFrame:
    """Sketch-based distinct chunks and recordings per model and label."""
    rows = scoring.scored(_scores(spark, data_dir))
    chunk = F.struct("recording_id", "turn_idx", "chunk_idx")
    return rows.groupBy("model_name", "label").agg(
        F.approx_count_distinct(chunk, rsd).cast("double").alias("approx_chunks"),
        F.approx_count_distinct("recording_id", rsd).cast("double").alias("approx_recordings"))


def approx_score_quantiles(spark: SparkSession, data_dir: str,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile of scores per model and label."""
    rows = scoring.scored(_scores(spark, data_dir))
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("model_name", "label")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("model_name", "label", "n", F.col("_q")[0].alias("q50"),
                    F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")))


# Expected results of the jobs above, written as DuckDB SQL over the tables
# (registered as views under their names), for tests that compare the two.

_SCORED_ROWS = """
    SELECT DISTINCT recording_id, model_name, turn_idx, chunk_idx, label, start_ms, end_ms, score
    FROM chunk_scores WHERE score IS NOT NULL
"""

TURN_MEAN_SCORES_SQL = f"""
WITH s AS ({_SCORED_ROWS})
SELECT recording_id, model_name, turn_idx, label, avg(score) AS mean_score, count(*) AS n_chunks
FROM s WHERE turn_idx IS NOT NULL GROUP BY ALL
"""

BEST_SPEAKER_PER_TURN_SQL = f"""
WITH m AS ({TURN_MEAN_SCORES_SQL}),
b AS (SELECT * FROM m QUALIFY row_number() OVER (
        PARTITION BY recording_id, model_name, turn_idx ORDER BY mean_score DESC, label) = 1)
SELECT recording_id, model_name, turn_idx, mean_score AS best_mean,
       CASE WHEN mean_score >= 0.85 THEN label END AS label
FROM b
"""

APPLY_CONFIDENCE_SQL = f"""
WITH s AS ({_SCORED_ROWS}),
b AS (SELECT * FROM s QUALIFY row_number() OVER (
        PARTITION BY recording_id, model_name, turn_idx, chunk_idx ORDER BY score DESC, label) = 1)
SELECT recording_id, model_name, turn_idx, chunk_idx, label AS best_label, score AS best_score,
       score >= 0.85 AS kept_naive, CASE WHEN score >= 0.85 THEN label END AS label_diarize
FROM b
"""

TOP_K_SPEAKERS_SQL = f"""
WITH s AS ({_SCORED_ROWS}),
r AS (SELECT *, row_number() OVER (PARTITION BY recording_id, model_name, turn_idx, chunk_idx
                                   ORDER BY score DESC, label) AS rank FROM s)
SELECT recording_id, model_name, turn_idx, chunk_idx, CAST(rank AS INTEGER) AS rank, label, score
FROM r WHERE rank <= 1
"""

_MERGE_TOUCHING = """
o AS (SELECT *, lag(end_ms) OVER w AS pe, lag(label) OVER w AS pl, row_number() OVER w AS rn
      FROM tl WINDOW w AS (PARTITION BY recording_id, model_name ORDER BY start_ms, end_ms, ord)),
g AS (SELECT *, sum(CASE WHEN rn > 1 AND pe = start_ms AND pl IS NOT DISTINCT FROM label
                         THEN 0 ELSE 1 END)
                OVER (PARTITION BY recording_id, model_name ORDER BY start_ms, end_ms, ord
                      ROWS UNBOUNDED PRECEDING) AS grp FROM o)
SELECT recording_id, model_name, min(start_ms) AS start_ms, max_by(end_ms, rn) AS end_ms,
       any_value(label) AS label
FROM g GROUP BY recording_id, model_name, grp
"""

APPLY_DIARIZE_TIMELINE_SQL = f"""
WITH s AS ({_SCORED_ROWS}),
t AS (SELECT recording_id, model_name, turn_idx, min(start_ms) AS start_ms, max(end_ms) AS end_ms
      FROM s WHERE turn_idx IS NOT NULL GROUP BY ALL),
b AS ({BEST_SPEAKER_PER_TURN_SQL}),
tl AS (SELECT t.recording_id, t.model_name, t.turn_idx AS ord, t.start_ms, t.end_ms, b.label
       FROM t JOIN b USING (recording_id, model_name, turn_idx)),
{_MERGE_TOUCHING}
"""

APPLY_NAIVE_TIMELINE_SQL = f"""
WITH s AS ({_SCORED_ROWS}),
w AS (SELECT recording_id, model_name, chunk_idx, min(start_ms) AS start_ms, max(end_ms) AS end_ms,
             max(score) AS best FROM s WHERE turn_idx IS NULL GROUP BY ALL),
b AS (SELECT * FROM s WHERE turn_idx IS NULL QUALIFY row_number() OVER (
        PARTITION BY recording_id, model_name, chunk_idx ORDER BY score DESC, label) = 1),
tl AS (SELECT w.recording_id, w.model_name, w.chunk_idx AS ord, w.start_ms, w.end_ms, b.label
       FROM w JOIN b USING (recording_id, model_name, chunk_idx) WHERE w.best >= 0.85),
{_MERGE_TOUCHING}
"""

SPEAKER_TALK_TIME_SQL = f"""
WITH tl AS ({APPLY_DIARIZE_TIMELINE_SQL})
SELECT model_name, label, CAST(sum(end_ms - start_ms) AS BIGINT) AS talk_ms,
       count(*) AS n_segments, count(DISTINCT recording_id) AS n_recordings
FROM tl GROUP BY ALL
"""

TIMELINE_COVERAGE_SQL = f"""
WITH tl AS ({APPLY_DIARIZE_TIMELINE_SQL}),
c AS (SELECT recording_id, model_name,
             CAST(sum(CASE WHEN label IS NOT NULL THEN end_ms - start_ms ELSE 0 END) AS BIGINT) AS known_ms,
             CAST(sum(CASE WHEN label IS NULL THEN end_ms - start_ms ELSE 0 END) AS BIGINT) AS unknown_ms
      FROM tl GROUP BY ALL)
SELECT *, CASE WHEN known_ms + unknown_ms <> 0 THEN known_ms / (known_ms + unknown_ms) END AS known_share
FROM c
"""

LOW_CONFIDENCE_REVIEW_QUEUE_SQL = f"""
WITH c AS ({APPLY_CONFIDENCE_SQL}),
r AS (SELECT recording_id, model_name, count(*) AS n_chunks,
             CAST(sum(CASE WHEN best_score < 0.85 THEN 1 ELSE 0 END) AS BIGINT) AS n_unsure
      FROM c GROUP BY ALL),
q AS (SELECT *, n_unsure / n_chunks AS unsure_share FROM r)
SELECT CAST(row_number() OVER (ORDER BY unsure_share DESC, n_unsure DESC, recording_id, model_name)
            AS INTEGER) AS rank, *
FROM q ORDER BY rank LIMIT 100
"""

UPSERT_CHUNK_SCORES_SQL = """
SELECT recording_id, model_name, turn_idx, chunk_idx, label,
       arg_max(start_ms, (scored_at, coalesce(score, -1e300))) AS start_ms,
       arg_max(end_ms, (scored_at, coalesce(score, -1e300))) AS end_ms,
       arg_max(score, (scored_at, coalesce(score, -1e300))) AS score,
       max(scored_at) AS scored_at, count(*) AS n_versions
FROM chunk_scores GROUP BY ALL
"""

DENSE_SCORE_VECTORS_SQL = f"""
WITH s AS ({_SCORED_ROWS}),
c AS (SELECT recording_id, model_name, turn_idx, chunk_idx,
             list(struct_pack(label := label, score := score)) AS e FROM s GROUP BY ALL)
SELECT c.recording_id, c.model_name, c.turn_idx, c.chunk_idx,
       list_transform(m.labels, lambda l: coalesce(
           list_max(list_transform(list_filter(e, lambda x: x.label = l), lambda x: x.score)), 0.0))
         AS scores,
       CAST(len(list_distinct(list_transform(
           list_filter(e, lambda x: NOT list_contains(m.labels, x.label)), lambda x: x.label)))
         AS INTEGER) AS n_unknown
FROM c JOIN models m USING (model_name)
"""

SPEAKER_TURN_STATS_SQL = f"""
SELECT model_name, label, count(*) AS n_turns, avg(end_ms - start_ms) AS mean_turn_ms,
       max(end_ms - start_ms) AS longest_turn_ms
FROM ({APPLY_DIARIZE_TIMELINE_SQL}) GROUP BY model_name, label
"""

TURN_TAKING_SQL = f"""
WITH segments AS ({APPLY_DIARIZE_TIMELINE_SQL}),
p AS (SELECT *, lag(label) OVER w AS from_label, start_ms - lag(end_ms) OVER w AS pause FROM segments
      WINDOW w AS (PARTITION BY recording_id, model_name ORDER BY start_ms, end_ms, label NULLS FIRST))
SELECT model_name, from_label, label AS to_label, count(*) AS n_changes,
       count(*) FILTER (pause < 0) AS n_interruptions, avg(pause) FILTER (pause >= 0) AS mean_pause_ms
FROM p WHERE from_label <> label GROUP BY ALL
"""
