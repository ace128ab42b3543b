"""Evaluation, turn and annotation jobs against expected-result SQL in DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same
from folders import data_dirs
from whospoke.plans import annotations, evaluation


@pytest.mark.parametrize("data_dir", data_dirs("sf0.01", "odd"))
def test_trial_summary_numbers(spark, data_dir):
    out = evaluation.summarize_trials(spark, data_dir)
    numeric = [c for c in out.columns if not c.endswith("_text")]
    assert_same(out.select(*numeric), data_dir, evaluation.SUMMARIZE_TRIALS_SQL)


FILE_CASES = []


def test_chunk_writer_refuses_shared_names_and_existing_targets(spark, tmp_path):
    # Made-up chunks: two of them would write the same clip file.
    unique = spark.createDataFrame([("a.wav",), ("b.wav",)], "audio string")
    doubled = unique.union(unique.limit(1))
    path = str(tmp_path / "chunks")
    with pytest.raises(ValueError):
        annotations.write_chunk_manifest(doubled, path)
    assert not (tmp_path / "chunks").exists()
    annotations.write_chunk_manifest(unique, path)
    with pytest.raises(FileExistsError):
        annotations.write_chunk_manifest(unique, path)
    annotations.write_chunk_manifest(doubled, path, overwrite=True)
    assert spark.read.parquet(path).count() == 3
