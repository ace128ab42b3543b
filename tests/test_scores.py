"""Score, decision and timeline jobs against expected-result SQL in DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same
from folders import data_dirs
from whospoke.operators import scoring
from whospoke.plans import scores

CASES = [
    (scores.turn_mean_scores, scores.TURN_MEAN_SCORES_SQL),
    (scores.best_speaker_per_turn, scores.BEST_SPEAKER_PER_TURN_SQL),
    (scores.apply_confidence, scores.APPLY_CONFIDENCE_SQL),
    (scores.top_k_speakers, scores.TOP_K_SPEAKERS_SQL),
    (scores.apply_diarize_timeline, scores.APPLY_DIARIZE_TIMELINE_SQL),
    (scores.apply_naive_timeline, scores.APPLY_NAIVE_TIMELINE_SQL),
    (scores.speaker_talk_time, scores.SPEAKER_TALK_TIME_SQL),
    (scores.timeline_coverage, scores.TIMELINE_COVERAGE_SQL),
    (scores.low_confidence_review_queue, scores.LOW_CONFIDENCE_REVIEW_QUEUE_SQL),
    (scores.speaker_turn_stats, scores.SPEAKER_TURN_STATS_SQL),
    (scores.turn_taking, scores.TURN_TAKING_SQL),
]


@pytest.mark.parametrize("data_dir", data_dirs("sf0.01", "odd"))
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, data_dir):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_tasks_aggregate_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(scoring, "TASK_ROWS", 100)
    rows = spark.range(1000).selectExpr("id div 500 recording_id", "string(id div 250) model_name", "int(id / 2) turn_idx", "0 chunk_idx", "0L start_ms", "9L end_ms", "string(id % 2) label", "0.5D score")
    means = scoring.turn_label_means(rows)
    assert means.rdd.getNumPartitions() == 11 and means.count() == 1000
