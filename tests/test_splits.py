"""Splits, sampling and equalising: laws that hold for any seed, and known sizes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from folders import data_root
from whospoke.operators import splits
from whospoke.operators.ranking import exact_rank
from whospoke.functions.ordering import seeded_hash
from whospoke.plans import annotations


@pytest.mark.parametrize("n,sizes", [(3, (1, 1, 1)), (6, (3, 1, 2)), (10, (6, 2, 2)), (15, (9, 3, 3))])
def test_holdout_sizes(n, sizes):
    got = splits.holdout_sizes(n)
    assert (got["train"], got["test"], got["valid"]) == sizes


@pytest.mark.parametrize("n,sizes", [(10, (8, 1, 1)), (11, (8, 2, 1))])
def test_file_split_sizes(n, sizes):
    got = splits.file_split_sizes(n)
    assert (got["train"], got["test"], got["valid"]) == sizes


def test_exact_rank_equals_row_number(spark):
    df = spark.range(5000).withColumn("g", F.col("id") % 3).withColumn("_h", seeded_hash(7, F.col("id")))
    ranked = exact_rank(df, "_h", ["id"], partition_by=["g"], bucket_bits=4).collect()
    by_group = {}
    for r in sorted(ranked, key=lambda r: (r["g"], r["_h"], r["id"])):
        by_group.setdefault(r["g"], []).append(r["rank"])
    for ranks in by_group.values():
        assert ranks == list(range(1, len(ranks) + 1))


def test_holdout_covers_every_label_and_is_repeatable(spark):
    # Made-up pairs: four labels spread over 12 conversations, plus one odd label in 3.
    rows = [(f"c{i}", lab) for i in range(12) for lab in ("a", "b", "c", "d")]
    rows += [("c0", "rare"), ("c5", "rare"), ("c9", "rare")]
    pairs = spark.createDataFrame(rows, "conversation_id string, label string")
    first = splits.holdout_split(pairs, seed=3).collect()
    again = splits.holdout_split(pairs.repartition(5), seed=3).collect()
    assert sorted(first) == sorted(again)
    assert len(first) == 12
    got = {r["conversation_id"]: r["split"] for r in first}
    for split in splits.SPLITS:
        labels = {lab for c, lab in rows if got[c] == split}
        assert labels == {"a", "b", "c", "d", "rare"}


def test_holdout_fails_for_thin_labels(spark):
    pairs = spark.createDataFrame([("c1", "a"), ("c2", "a"), ("c3", "a"), ("c1", "b"), ("c2", "b")],
                                  "conversation_id string, label string")
    with pytest.raises(splits.SplitError):
        splits.holdout_split(pairs, seed=1)


def test_thin_corpus_raises_instead_of_writing(spark):
    with pytest.raises(splits.SplitError):
        annotations.prepare_holdout_dataset(spark, os.path.join(data_root(), "sf0.01"))


def test_prepared_holdout_at_larger_scale(spark):
    data = os.path.join(data_root(), "sf0.1")
    ds = annotations.prepare_holdout(annotations.build_manifest(spark, data), seed=11)
    manifest = annotations.build_manifest(spark, data)
    assert ds.count() == manifest.count()
    per_conv = ds.groupBy("conversation_id").agg(F.count_distinct("split").alias("k"))
    assert per_conv.where("k > 1").count() == 0
    labels = manifest.select("label").distinct().count()
    cover = ds.groupBy("split").agg(F.count_distinct("label").alias("k")).collect()
    assert len(cover) == 3 and all(r["k"] == labels for r in cover)
    counts = splits.split_counts(ds)
    assert counts.where("train_counts + test_counts + valid_counts = 0").count() == 0
    eq = splits.equalize(ds, 11, annotations.MANIFEST_KEY)
    sizes = eq.groupBy("split", "label").count().groupBy("split").agg(
        F.min("count").alias("lo"), F.max("count").alias("hi")).collect()
    assert all(r["lo"] == r["hi"] for r in sizes)
    assert eq.count() == eq.dropDuplicates(annotations.MANIFEST_KEY).count()


def test_label_dictionary_is_dense_and_sorted(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("a",), (None,)], "label string")
    rows = splits.label_dictionary(df).orderBy("label_id").collect()
    assert [r["label"] for r in rows] == ["B", "a", "b"]
    assert [r["label_id"] for r in rows] == [0, 1, 2]


def test_saved_splits_load_from_any_path(spark, tmp_path):
    rows = [(1, 0, 0, "c", "ann", 0, "train", "a.wav"), (1, 0, 1, "c", "ann", 0, "test", "b.wav")]
    dataset = spark.createDataFrame(rows, "recording_id bigint, monologue_idx int, chunk_idx int, conversation_id string, label string, label_id int, split string, audio string")
    for path in (str(tmp_path / "plain"), f"file:{tmp_path}/with_scheme"):
        loaded = annotations.load_splits(spark, annotations.save_splits(dataset, path))
        assert loaded.dtypes == dataset.dtypes
        assert sorted(map(tuple, loaded.collect())) == rows
    assert annotations.save_splits(dataset, None) is None
    with pytest.raises(FileNotFoundError):
        annotations.load_splits(spark, str(tmp_path / "never"))


def test_label_coverage_and_sound_per_speaker_by_hand(spark):
    rows = [("a", "train"), ("a", "train"), ("b", "train"), ("a", "test"), ("b", "valid")]
    dataset = spark.createDataFrame(rows, "label string, split string")
    assert sorted(map(tuple, splits.missing_labels(dataset).collect())) == [("test", "b"), ("valid", "a")]
    found = {r["split"]: tuple(r)[1:] for r in splits.sound_per_label(dataset).collect()}
    assert found == {"train": (2, 3.0, 1.0), "test": (1, 2.0, 0.0), "valid": (1, 2.0, 0.0)}


def test_budget_sample_takes_so_many_rows(spark):
    rows = spark.range(1000)
    sample = splits.sample_by_budget(rows, "15-minutes", 1, ["id"])
    assert sample.count() == sample.distinct().count() == 450
    assert {r["id"] for r in sample.collect()} == {r["id"] for r in splits.sample_by_budget(rows.repartition(7), "15-minutes", 1, ["id"]).collect()}
    assert splits.sample_by_budget(rows, "60-minutes", 1, ["id"]).count() == 1000
    with pytest.raises(ValueError):
        splits.sample_by_budget(rows.limit(449), "15-minutes", 1, ["id"])
