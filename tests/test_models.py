"""Speaker model jobs: held-out accuracy, resuming rounds, save and reload."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from folders import data_dirs
from whospoke.plans import models


def test_held_out_accuracy(spark):
    data_dir = data_dirs("sf0.01")[0]
    preds = models.train_speaker_classifier(spark, data_dir, seed=42,
                                            out_dir=tempfile.mkdtemp(prefix="model-", dir="/tmp"))
    n = preds.count()
    correct = preds.where(F.col("pred_label") == F.col("true_label")).count()
    majority = preds.groupBy("true_label").count().agg(F.max("count")).first()[0]
    assert n > 0 and correct / n >= 0.80
    assert majority / n < 0.25
    assert preds.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_rounds_resume_after_stop(spark):
    data_dir = data_dirs("sf0.01")[0]
    root = tempfile.mkdtemp(prefix="rounds-", dir="/tmp")
    rows = models._rows(spark, data_dir, 42)
    first = models.train_rounds(spark, rows, root, rounds=4, seed=42, stop_after=2)
    assert sorted(r["round"] for r in first.collect()) == [1, 2]
    stamp = os.path.getmtime(os.path.join(root, "round-2", "model", "_complete"))
    full = models.train_rounds(spark, rows, root, rounds=4, seed=42)
    got = {r["round"]: r for r in full.collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert os.path.getmtime(os.path.join(root, "round-2", "model", "_complete")) == stamp
    for r in got.values():
        assert abs(r["recall"] - r["accuracy"]) < 1e-12
    assert got[4]["accuracy"] >= 0.80


def test_saved_model_predicts_identically(spark):
    data_dir = data_dirs("sf0.01")[0]
    out = models.save_load_model(spark, data_dir)
    assert out.count() > 0
    assert out.where(~F.col("identical")).count() == 0


def test_new_and_known_speakers_are_told_apart_after_finetuning(spark):
    found = models.finetune_new_speakers(spark, data_dirs("sf0.01")[0])
    right = F.avg((F.col("pred_label") == F.col("true_label")).cast("int"))
    shares = {r["is_new"]: r["right"] for r in found.groupBy("is_new").agg(right.alias("right")).collect()}
    assert set(shares) == {True, False} and min(shares.values()) >= 0.8
