"""Idempotent merges of arriving rows into "current" tables.

Both merges are associative and commutative folds: the current row of a key
is the greatest row under a fixed order, so applying rows in any order or
batching gives the same table.  Counts that must not double when a batch is
applied twice are derived from distinct row identities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_KEY = ["recording_id", "model_name", "turn_idx", "chunk_idx", "label"]
SCORE_COLUMNS = [*SCORE_KEY, "start_ms", "end_ms", "score", "scored_at", "n_versions"]
ANNOTATION_COLUMNS = ["recording_id", "annotation_id", "annotation_file", "submitted_at",
                      "versions", "n_monologues"]


def _score_rank():
    # Latest scored_at wins; among equal times the larger score, a null score last.
    return F.struct("scored_at", "score")


def current_chunk_scores(rows: DataFrame) -> DataFrame:
    """One row per chunk and label: the latest score, with ``n_versions`` rows seen."""
    payload = F.struct("start_ms", "end_ms", "score", "scored_at")
    return (rows.groupBy(*SCORE_KEY)
            .agg(F.max_by(payload, _score_rank()).alias("_cur"),
                 F.count(F.lit(1)).alias("n_versions"))
            .select(*SCORE_KEY, "_cur.start_ms", "_cur.end_ms", "_cur.score", "_cur.scored_at",
                    "n_versions"))


def merge_chunk_scores(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of raw score rows into a current table of the same shape.

    ``n_versions`` adds up; callers make re-application a no-op by recording
    which batches were applied.
    """
    incoming = current_chunk_scores(batch)
    both = current.select(*SCORE_COLUMNS).unionByName(incoming.select(*SCORE_COLUMNS))
    payload = F.struct("start_ms", "end_ms", "score", "scored_at")
    return (both.groupBy(*SCORE_KEY)
            .agg(F.max_by(payload, _score_rank()).alias("_cur"),
                 F.sum("n_versions").alias("n_versions"))
            .select(*SCORE_KEY, "_cur.start_ms", "_cur.end_ms", "_cur.score", "_cur.scored_at",
                    "n_versions"))


def _doc_rank():
    # Latest submission wins; equal times go to the larger annotation id.
    return F.struct("submitted_at", "annotation_id")


def current_documents(documents: DataFrame) -> DataFrame:
    """The full current document row per recording (monologues included)."""
    cols = [c for c in documents.columns if c != "recording_id"]
    return (documents.groupBy("recording_id")
            .agg(F.max_by(F.struct(*cols), _doc_rank()).alias("_doc"))
            .select("recording_id", *[F.col(f"_doc.{c}").alias(c) for c in cols]))
