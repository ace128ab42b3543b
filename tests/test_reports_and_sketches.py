"""Label queries, sketches within their error bounds, and report formats."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from folders import data_dirs
from whospoke.functions.text import mean_pm_std, shortest_decimal
from whospoke.plans import evaluation, scores


@pytest.mark.parametrize("data_dir", data_dirs("sf0.01", "odd"))
def test_label_reach_within_five_percent(spark, data_dir):
    got = {(r["model_name"], r["label"]): r for r in scores.approx_label_reach(spark, data_dir).collect()}
    path = os.path.join(data_dir, "chunk_scores.parquet")
    exact = duckdb.sql(f"""
        SELECT model_name, label, count(DISTINCT (recording_id, turn_idx, chunk_idx)) AS c,
               count(DISTINCT recording_id) AS r
        FROM '{path}' WHERE score IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for model, label, c, r in exact:
        row = got[(model, label)]
        assert abs(row["approx_chunks"] - c) <= 0.05 * c
        assert abs(row["approx_recordings"] - r) <= 0.05 * r


@pytest.mark.parametrize("data_dir", data_dirs("sf0.01"))
def test_score_quantiles_within_one_percent_of_rank(spark, data_dir):
    path = os.path.join(data_dir, "chunk_scores.parquet")
    values = {}
    for model, label, score in duckdb.sql(
            f"SELECT model_name, label, score FROM '{path}' WHERE score IS NOT NULL").fetchall():
        values.setdefault((model, label), []).append(score)
    for row in scores.approx_score_quantiles(spark, data_dir).collect():
        vals = sorted(values[(row["model_name"], row["label"])])
        n = len(vals)
        assert row["n"] == n
        assert row["q50"] <= row["q90"] <= row["q99"]
        for p, q in ((0.5, row["q50"]), (0.9, row["q90"]), (0.99, row["q99"])):
            target = math.ceil(p * n)
            lo = vals[max(0, target - 1 - math.ceil(0.01 * n))]
            hi = vals[min(n - 1, target - 1 + math.ceil(0.01 * n))]
            assert lo <= q <= hi


def test_report_text(spark):
    data_dir = data_dirs("sf0.01")[0]
    rows = evaluation.write_eval_report(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert r["report"].startswith("\n## Results\n\n* **Validation Accuracy:** ")
        assert f"* **Validation Accuracy:** {r['accuracy_pct']!r}\n" in r["report"]
        assert f"* **Validation Loss:** {r['loss']!r}\n\n### Confusion\n" in r["report"]


def test_numbers_of_reports_as_text(spark):
    rows = [(0.94, 0.007, 0.00005, 101.4), (1.0, 0.0, 93.0, 100.5), (0.8744, 0.0291, 93.7, None)]
    made = spark.createDataFrame(rows, "mean double, std double, loss double, duration double")
    texts = made.select(mean_pm_std(made["mean"], made["std"], 3), shortest_decimal("loss"), mean_pm_std(made["duration"], made["duration"], 0)).collect()
    assert [tuple(r) for r in texts] == [("0.94 ± 0.007", "5e-05", "101 ± 101"), ("1.0 ± 0.0", "93.0", "100 ± 100"), ("0.874 ± 0.029", "93.7", None)]


def test_reports_are_written_for_each_model_and_round(spark, tmp_path):
    data_dir = data_dirs("sf0.01")[0]
    scored = evaluation.evaluate_model(spark, data_dir, str(tmp_path / "evaluation"))
    files = list((tmp_path / "evaluation" / "reports").glob("model_name=*/round=*/*.txt"))
    assert len(files) == scored.count() > 0
    assert all("## Results" in f.read_text() for f in files)
