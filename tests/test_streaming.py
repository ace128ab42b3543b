"""Streaming jobs: final tables equal the batch results, across batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from folders import data_dirs
from whospoke.plans import annotations, scores
from whospoke.sources.tables import read_table
from whospoke.streaming import jobs
from whospoke.streaming.tables import append_new


def _split_copy(spark, src_dir: str, names: list[str], parts: int = 3) -> str:
    """A data folder whose tables are directories of several files (one per micro-batch)."""
    out = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    for name in names:
        df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
        df.repartition(parts).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_first_rows_of_a_table_are_written_once(spark, tmp_path):
    """Without earlier rows to compare with, nothing is kept beside the table."""
    kept = lambda: {x for _, folders, _ in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:")) for x in folders if x.startswith("rdd-")}
    before, rows = kept(), spark.range(9).union(spark.range(5))
    assert append_new(rows, str(tmp_path / "t"), ["id"]).count() == 9 and kept() <= before
    assert append_new(spark.range(12), str(tmp_path / "t"), ["id"]).count() == 3
    assert spark.read.parquet(str(tmp_path / "t")).count() == 12


def test_applying_a_batch_again_changes_nothing(spark, tmp_path):
    """Both merged tables stay the same when their batches are applied twice."""
    data_dir = data_dirs("odd")[0]
    for into, table, sql in ((jobs.chunk_scores_into, "chunk_scores", scores.UPSERT_CHUNK_SCORES_SQL),
                             (jobs.current_annotations_into, "annotations", annotations.UPSERT_CURRENT_ANNOTATIONS_SQL)):
        current, merge = into(str(tmp_path / table))
        rows = read_table(spark, data_dir, table)
        late = F.pmod(F.xxhash64("recording_id", *(["label"] if table == "chunk_scores" else ["annotation_id"])), F.lit(2)) == 1
        batches = [rows.where(~late), rows.where(late)]
        for epoch in (0, 0, 1, 1, 0):
            merge(batches[epoch], epoch)
        assert_same(current.latest(spark), data_dir, sql)


def test_documents_merge_as_one_batch(spark):
    data_dir = data_dirs("sf0.01")[0]
    assert_same(jobs.upsert_current_annotations(spark, data_dir), data_dir, annotations.UPSERT_CURRENT_ANNOTATIONS_SQL)
