"""Structured Streaming jobs that keep tables current as rows arrive.

Each job reads a corpus table as a file stream, merges every micro-batch
into tables under the shared folder with ``foreachBatch``, and records its
progress in a checkpoint beside them.  ``availableNow`` processes what has
arrived and stops; running the job again resumes from the checkpoint.  The
finished table equals the batch job over the whole input, whatever the
order and size of the micro-batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whospoke.operators.timeline import diarize_timeline
from whospoke.operators.upsert import ANNOTATION_COLUMNS, current_chunk_scores, merge_chunk_scores
from whospoke.session import ensure_checkpoint_dir, fresh_dir
from whospoke.sources.recordings import validate
from whospoke.sources.tables import read_table, stream_table
from whospoke.streaming.tables import SnapshotTable, append_new, exists, stream_root

TURN_KEY = ["recording_id", "run_id", "turn_idx"]
TURN_COLUMNS = ["recording_id", "turn_idx", "start_ms", "end_ms", "speaker_tag", "diarizer",
                "run_id", "run_at"]
SCORE_KEY = ["recording_id", "model_name", "turn_idx", "chunk_idx", "label"]
VALIDATED_COLUMNS = ["recording_id", "path", "stem", "extension", "valid", "reason"]


def run_available(stream: DataFrame, checkpoint: str,
                  merge: Callable[[DataFrame, int], None]) -> None:
    """Process everything that has arrived, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def dedup_turns_into(root: str):
    table = os.path.join(root, "turns")

    def merge(batch: DataFrame, epoch: int) -> None:
        append_new(batch.select(*TURN_COLUMNS), table, TURN_KEY)

    return table, merge


def stream_dedup_turns(spark: SparkSession, data_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct diarizer turn to a table exactly once."""
    root = stream_root(spark, "dedup_turns", data_dir)
    table, merge = dedup_turns_into(root)
    run_available(stream_table(spark, data_dir, "diarized_turns", max_files_per_trigger), os.path.join(root, "checkpoint"), merge)
    return spark.read.parquet(table)


def current_annotations_into(root: str):
    """Merge function keeping the current document per recording.

    Seen (recording, annotation) ids go to an append-only ledger, so
    ``versions`` counts distinct documents however often one arrives.  Only
    recordings touched by the batch are recomputed; the others are carried
    over from the previous snapshot.
    """
    ledger = os.path.join(root, "ledger")
    current = SnapshotTable(os.path.join(root, "current"))

    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        docs = batch.select("recording_id", "annotation_id", "annotation_file", "submitted_at",
                            F.size(F.coalesce("monologues", F.array())).cast("int").alias("n_monologues"))
        append_new(docs.select("recording_id", "annotation_id"), ledger,
                   ["recording_id", "annotation_id"])
        touched = docs.select("recording_id").distinct()
        prev = current.latest(spark, before=epoch)
        cand = docs
        if prev is not None:
            cand = cand.unionByName(prev.join(touched, "recording_id", "left_semi")
                                    .select(*docs.columns))
        pick = F.max_by(F.struct("annotation_id", "annotation_file", "submitted_at", "n_monologues"),
                        F.struct("submitted_at", "annotation_id"))
        best = cand.groupBy("recording_id").agg(pick.alias("_d")).select("recording_id", "_d.*")
        versions = (spark.read.parquet(ledger).join(touched, "recording_id", "left_semi")
                    .groupBy("recording_id").agg(F.count_distinct("annotation_id").alias("versions")))
        updated = best.join(versions, "recording_id").select(*ANNOTATION_COLUMNS)
        if prev is not None:
            updated = prev.join(touched, "recording_id", "left_anti").select(*ANNOTATION_COLUMNS) \
                .unionByName(updated)
        current.commit(updated, epoch)

    return current, merge


def stream_current_annotations(spark: SparkSession, data_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Current annotation document per recording, kept up to date from a stream."""
    root = stream_root(spark, "current_annotations", data_dir)
    current, merge = current_annotations_into(root)
    run_available(stream_table(spark, data_dir, "annotations", max_files_per_trigger), os.path.join(root, "checkpoint"), merge)
    return current.latest(spark)


def upsert_current_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a folder's annotation documents, as one batch, into a table of current ones."""
    current, merge = current_annotations_into(fresh_dir(spark, "current_annotations"))
    merge(read_table(spark, data_dir, "annotations"), 0)
    return current.latest(spark)


def chunk_scores_into(root: str):
    """Merge function keeping the current score per chunk and label.

    A batch is known by its epoch and merged into the snapshot before it, so
    applying it again writes the same snapshot and counts no row twice.
    """
    current = SnapshotTable(os.path.join(root, "current"))

    def merge(batch: DataFrame, epoch: int) -> None:
        prev = current.latest(batch.sparkSession, before=epoch)
        current.commit(current_chunk_scores(batch) if prev is None else merge_chunk_scores(prev, batch), epoch)

    return current, merge


def upsert_chunk_scores(spark: SparkSession, data_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the scores that have arrived since the last run into the table of current ones."""
    root = stream_root(spark, "chunk_scores", data_dir)
    current, merge = chunk_scores_into(root)
    run_available(stream_table(spark, data_dir, "chunk_scores", max_files_per_trigger), os.path.join(root, "checkpoint"), merge)
    return current.latest(spark)


def ingest_recordings_into(root: str):
    catalogue = os.path.join(root, "catalogue")
    quarantine = os.path.join(root, "quarantine")

    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        checked = validate(batch).select(*VALIDATED_COLUMNS).dropDuplicates(["recording_id"])
        for path in (catalogue, quarantine):
            if exists(path):
                checked = checked.join(spark.read.parquet(path).select("recording_id"),
                                       "recording_id", "left_anti")
        checked = checked.checkpoint(eager=True)
        checked.where(F.col("valid")).write.mode("append").parquet(catalogue)
        checked.where(~F.col("valid")).write.mode("append").parquet(quarantine)

    return catalogue, quarantine, merge


def stream_ingest_recordings(spark: SparkSession, data_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate arriving recordings into a catalogue and a quarantine; return both."""
    root = stream_root(spark, "ingest_recordings", data_dir)
    catalogue, quarantine, merge = ingest_recordings_into(root)
    run_available(stream_table(spark, data_dir, "recordings", max_files_per_trigger), os.path.join(root, "checkpoint"), merge)
    parts = [spark.read.parquet(p).select(*VALIDATED_COLUMNS) for p in (catalogue, quarantine)
             if exists(p)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diarize_timeline_into(root: str):
    """Merge function keeping the turn-based timeline current.

    Scored turn chunks are appended once per key; each batch recomputes the
    timeline of the (recording, model) pairs it touched from all their stored
    scores, so rows arriving late, however late, still change the result.
    """
    scores = os.path.join(root, "scores")
    timeline = SnapshotTable(os.path.join(root, "timeline"))

    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("turn_idx").isNotNull() & F.col("score").isNotNull())
        begun = exists(scores)
        stored = append_new(rows, scores, SCORE_KEY)  # all there is after the first batch
        # from the batch, not the rows added: a batch replayed after a stop adds none
        touched = rows.select("recording_id", "model_name").distinct()
        if begun:
            stored = spark.read.parquet(scores).join(touched, ["recording_id", "model_name"], "left_semi")
        fresh = diarize_timeline(stored)
        prev = timeline.latest(spark, before=epoch)
        if prev is not None:
            fresh = prev.join(touched, ["recording_id", "model_name"], "left_anti").unionByName(fresh)
        timeline.commit(fresh, epoch)

    return timeline, merge


def stream_diarize_timeline(spark: SparkSession, data_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The turn-based speaker timeline, maintained from a stream of chunk scores."""
    root = stream_root(spark, "diarize_timeline", data_dir)
    timeline, merge = diarize_timeline_into(root)
    run_available(stream_table(spark, data_dir, "chunk_scores", max_files_per_trigger), os.path.join(root, "checkpoint"), merge)
    return timeline.latest(spark)


# Expected result as DuckDB SQL: the streamed table equals the distinct turns.
STREAM_DEDUP_TURNS_SQL = """
SELECT DISTINCT ON (recording_id, run_id, turn_idx)
       recording_id, turn_idx, start_ms, end_ms, speaker_tag, diarizer, run_id, run_at
FROM diarized_turns
"""
