"""Cutting turns, monologues and recordings into model-sized chunks.

All cuts are built-in array expressions followed by ``explode``: no shuffle,
no Python, and rows stay in the partition they were read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whospoke.functions.intervals import MAX_CHUNK_MS, MIN_CHUNK_MS, explode_windows, window_spans

TURN_KEY = ["recording_id", "run_id", "turn_idx"]


def distinct_turns(turns: DataFrame) -> DataFrame:
    """Diarizer turns with retried copies removed.

    Rows equal in (recording_id, run_id, turn_idx) are copies of one turn,
    so de-duplicating on that key is exact and shuffles only the key columns'
    hash; the first copy seen is kept.
    """
    return turns.dropDuplicates(TURN_KEY)


def chunk_turns(turns: DataFrame, max_ms: int = MAX_CHUNK_MS, min_ms: int = MIN_CHUNK_MS,
                keep: list[str] | None = None) -> DataFrame:
    """Chunks ``[s + j*max, min(s + (j+1)*max, e))`` of each turn, kept when >= ``min_ms``."""
    keep = keep if keep is not None else TURN_KEY
    chunks = explode_windows(turns, width_ms=max_ms, keep=keep)
    return chunks.where((F.col("end_ms") - F.col("start_ms")) >= F.lit(int(min_ms)))


def turn_windows(turns: DataFrame, width_ms: int = MAX_CHUNK_MS,
                 min_ms: int = MIN_CHUNK_MS, variant_min_ms: int = 1) -> DataFrame:
    """Every window of every turn, flagged by the documented and the 1 ms minimum.

    ``kept_500`` marks windows of at least ``min_ms``; ``kept_1`` those of at
    least ``variant_min_ms`` (always true for a non-empty turn).  The 1 ms
    variant reproduces scoring that compares milliseconds with a minimum
    given in seconds, which in effect keeps every tail.
    """
    windows = explode_windows(turns, width_ms=width_ms, keep=TURN_KEY)
    length = F.col("end_ms") - F.col("start_ms")
    return windows.select(
        *TURN_KEY, "chunk_idx", "start_ms", "end_ms",
        (length >= F.lit(int(min_ms))).alias("kept_500"),
        (length >= F.lit(int(variant_min_ms))).alias("kept_1"),
    )


def tumbling_windows(recordings: DataFrame, width_ms: int = MAX_CHUNK_MS,
                     min_ms: int = MIN_CHUNK_MS) -> DataFrame:
    """Back-to-back windows from 0 over each recording; a short tail is dropped."""
    spans = window_spans(F.lit(0).cast("bigint"), F.col("duration_ms"), width_ms)
    windows = (recordings.where(F.col("duration_ms") > 0)
               .select("recording_id", F.explode(spans).alias("_w"))
               .select("recording_id", "_w.chunk_idx", "_w.start_ms", "_w.end_ms"))
    return windows.where((F.col("end_ms") - F.col("start_ms")) >= F.lit(int(min_ms)))


def filter_min_length(turns: DataFrame, min_ms: int = MIN_CHUNK_MS) -> DataFrame:
    """Turns at least ``min_ms`` long (inclusive), with their ``length_ms``."""
    length = F.col("end_ms") - F.col("start_ms")
    return (turns.where(length >= F.lit(int(min_ms)))
            .select("recording_id", "run_id", "turn_idx", "start_ms", "end_ms",
                    length.alias("length_ms")))
