"""All stages of the corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_clean_repeat_and_encode(spark, tmp_path):
    pick = random.Random(9)
    vocabulary = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(pick.choices(vocabulary, k=120)) for _ in range(60)]
    rows = [(i, text, "en", "ab"[i % 2], "x", 5) for i, text in enumerate(texts)]
    rows += [(100, texts[0] + " more", "en", "a", "x", 5), (101, texts[1], None, None, None, None), (102, None, "en", "a", "x", 5), (103, "", None, "b", "x", 5), (104, "too short", "en", "a", "x", 5), rows[3]]
    schema = "doc_id bigint, text string, lang string, source string, copy string, mix_copy int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "all" / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path / "all")).collect()
    assert all(r["lossless"] and len(r["ids"]) >= 120 for r in found)
    kept = {r["doc_id"] for r in found}
    assert len(kept & set(range(60))) >= 50 and not kept & {100, 102, 103, 104}
    assert len(found) == len({(r["doc_id"], tuple(r["ids"])) for r in found}) > len(kept)
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
