"""The training-data operators on small invented rows, beside brute force and round trips."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from whospoke.llm import chats, fingerprints, licenses, merge_dropout, mixing, near_duplicates, pieces, quality, token_counts, warc

DOCS = "doc_id bigint, text string, lang string, source string, size string"
BASE = " ".join(f"word{i}" for i in range(120))
# Invented rows: nulls, empty and repeated texts, a near copy, a long word, and a column named like a result.
ROWS = [
    (1, BASE, "en", "a", "x"), (2, BASE, "en", "a", "x"), (3, BASE + " more", None, "b", None), (4, None, "en", None, "x"),
    (5, "", "en", "b", "x"), (6, "one two", "de", "c", "x"), (7, "x" * 3000 + " 日本 ▁ a  b\n", "en", "c", "x"), (8, "One TWO", "de", "c", "x"),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


def test_edits_and_equal_texts(docs):
    rows = {r["doc_id"]: r for r in fingerprints.compare_edits(docs).collect()}
    texts, ids = {r[0]: r[1] or "" for r in ROWS}, sorted(rows, reverse=True)
    assert len(rows) == len(ROWS)
    for at, i in enumerate(ids):
        text, following = texts[i], texts[ids[(at + 1) % len(ids)]]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[1]["fingerprint"] == rows[2]["fingerprint"] != rows[3]["fingerprint"]
    assert rows[2]["near_next"] == 1.0


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        words = (text or "").lower().split(" ")
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if text else set()

    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    sets = {r[0]: shingles(r[1]) for r in ROWS}
    for i, a in sets.items():
        near = [j for j, b in sets.items() if a and 100 * len(a & b) >= 85 * len(a | b)] or [i]
        assert found[i] == min(near)


def test_a_large_group_of_near_copies_matches_brute_force(spark):
    # Made-up copies of one text, each with a few words changed, so that many pairs lie close to the threshold.
    pick, rows = random.Random(5), []
    for i in range(700):
        words = [f"w{k}" for k in range(150)]
        for _ in range(pick.choice((0, 1, 3, 5, 7, 9))):
            words[pick.randrange(150)] = f"x{pick.randrange(1000)}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(w[k:k + 3]) for k in range(148)} for w in (text.split() for _, text in rows)]
    lowest = list(range(len(rows)))

    def root(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                lowest[high] = low
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85).collect()
    assert len({root(i) for i in range(len(rows))}) > 20
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: root(i) for i in range(len(rows))}


def test_near_copies_that_share_a_passage_with_an_earlier_text_meet(spark):
    # Made-up triples: two near copies, and an earlier text with seven tenths of their words.
    pick, rows = random.Random(3), []
    for i in range(700):
        words = [f"t{i}w{k}" for k in range(150)]
        near = list(words)
        for at in pick.sample(range(150), 3):
            near[at] = f"t{i}x{at}"
        earlier = words[:105] + [f"t{i}z{k}" for k in range(45)]
        rows += [(3 * i, " ".join(earlier)), (3 * i + 1, " ".join(words)), (3 * i + 2, " ".join(near))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - (i % 3 == 2) for i in range(len(rows))}


def test_one_row_of_each_group_stays(spark, docs):
    again = docs.union(docs.where("doc_id in (1, 7)")).union(spark.createDataFrame([(None, "no id", "en", "a", "x")] * 2, DOCS))
    kept = Counter(r["doc_id"] for r in near_duplicates.drop_near_duplicates(again).collect())
    assert kept == Counter({1: 1, 4: 1, 5: 1, 6: 1, 7: 1, None: 2})


def test_remembered_hashes_of_words_take_little_memory():
    value = " ".join(f"word{i}" for i in range(300_000))
    near_duplicates.shingles("warm up", 3, near_duplicates._Hashes())
    hashes = near_duplicates._Hashes()
    tracemalloc.start()
    near_duplicates.shingles(value, 3, hashes)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 15e6


def test_mix_takes_the_targets(spark):
    rows = [(i, "w " * (i % 9 + 1), None if i % 3 == 0 else "s" + str(i % 3)) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    by_source = mixed.groupBy("source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(r["target"] for r in by_source) == pytest.approx(1.5 * sum(r["source_size"] for r in by_source))
    assert all(abs(r["taken"] - r["target"]) <= 0.01 * r["target"] and r["most"] <= 2 for r in by_source)


def test_tokens_decode_and_match_the_libraries():
    import sentencepiece
    from tokenizers import Tokenizer, models

    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    vocabulary = pieces.load(pieces.default_model())
    texts = [r[1] for r in ROWS] + ["aaaa aaa", " the end.\n\nthe  "]
    varied, plain = merge_dropout.TextEncoder(vocabulary, 0.3), merge_dropout.TextEncoder(vocabulary, 0.0)
    for ids, text in zip(varied.encode(texts, range(len(texts))), texts, strict=True):
        assert merge_dropout.decode(ids, vocabulary.surface) == (text or "")
    for ids, text in zip(plain.encode(texts, range(len(texts))), texts, strict=True):
        assert pieces.SPACE in (text or "") or ids.tolist() == model.encode(text or "")
    unigram = Tokenizer(models.Unigram([(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))], 0, True))
    count = token_counts.text_counter(vocabulary)
    for text in texts:
        assert count(text) == (len(unigram.encode(pieces.SPACE + text.replace(" ", pieces.SPACE)).ids) if text else 0)


def test_each_occurrence_of_a_word_is_segmented_on_its_own(spark):
    vocabulary = pieces.load(pieces.default_model())
    encoder, word = merge_dropout.TextEncoder(vocabulary, 0.3), "international"
    alone = [tuple(encoder.encode([word], [key])[0]) for key in range(400)]
    assert len(set(alone)) > 20
    assert alone == [tuple(x) for x in merge_dropout.TextEncoder(vocabulary, 0.3).encode([word] * 400, range(400))]
    docs = spark.createDataFrame([(1, " ".join([word] * 20), n) for n in (0, 1)], "doc_id bigint, text string, copy int")
    first, second = (r["ids"] for r in merge_dropout.encode_texts(docs, pieces.default_model(), copy="copy").collect())
    assert first != second


def plain_agenda(word, key, vocabulary, merges, dropout):
    """Ids of one word, merging one place at a time; all places of the best merge draw first, from the left."""
    symbols = [vocabulary.ids[c] for c in word.replace(" ", pieces.SPACE)]
    names, skipped, turn = {i: p for p, i in vocabulary.ids.items()}, set(), 0
    while True:
        pairs = {at: vocabulary.ids.get(names[a] + names[b]) for at, (a, b) in enumerate(zip(symbols, symbols[1:]))}
        open_ = {at: merges.rank[i] for at, i in pairs.items() if i is not None and at not in skipped}
        if not open_:
            return symbols
        merging = []
        for at in [at for at, rank in open_.items() if rank == min(open_.values())]:
            if merge_dropout._skips(np.array([key], np.uint64), np.array([turn], np.uint64), dropout)[0]:
                skipped.add(at)
            else:
                merging.append(at)
            turn += 1
        gone = []
        for at in merging:
            if not gone or gone[-1] != at:
                gone.append(at + 1)
        for second in reversed(gone):
            symbols[second - 1:second + 1] = [pairs[second - 1]]
            skipped = {at - (at >= second) for at in skipped if at not in (second - 2, second - 1, second)}


def test_words_merge_like_a_plain_agenda():
    vocabulary, pick = pieces.load(pieces.default_model()), random.Random(6)
    merges = merge_dropout.Merges(vocabulary)
    words = ["international", " the", "aaaaaaa", " bananas", "a", "misrepresentation"] * 30
    words += ["".join(pick.choices("aetn", k=9)) for _ in range(200)]
    keys = np.arange(len(words), dtype=np.uint64) * np.uint64(7919)
    for dropout in (0.0, 0.1, 0.5):
        ids, _ = merge_dropout.encode_words(words, keys, vocabulary, merges, dropout)
        assert [np.frombuffer(x, np.int32).tolist() for x in ids] == [plain_agenda(w, k, vocabulary, merges, dropout) for w, k in zip(words, keys)]


def test_remembered_words_do_not_change_the_ids():
    vocabulary = pieces.load(pieces.default_model())
    text = " ".join(["international bananas misrepresentation aaaa"] * 50)
    encoder = merge_dropout.TextEncoder(vocabulary, 0.2)
    first = encoder.encode([text], [5])[0].tolist()
    assert first == encoder.encode(["bananas", text], [9, 5])[1].tolist()
    assert len(encoder.seen) == 4


def test_basic_quality_counts():
    text = "a b c d a b c\nx\nx\n \n#1"
    words = quality.ngrams.split(text)
    assert quality.measure_text(text, words) == (10, 11, 1, 1, 6)
    assert quality.measure_text(None, []) == (0, 0, 0, 0, 0)


def test_few_texts_are_measured_at_once(spark):
    value = "one two three " * (quality.text.SLICE // 20)
    model = quality.language_model(spark.createDataFrame([("one two", "en")], "text string, lang string"))
    batch = pa.RecordBatch.from_arrays([pa.array([value, value, None, value]), pa.array(["=en"] * 4)], names=["text", "part"])
    found = [x.field("n_words").to_pylist() for x in quality.measure_batches(iter([batch]), model)]
    n = len(value.split())
    assert found == [[n], [n, 0], [n]]


def test_copies_of_one_text_leave_the_others_in_the_band(spark):
    # Made-up texts of one vocabulary; one of them is repeated until it fills two thirds of the rows.
    pick = random.Random(4)
    vocabulary = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(pick.choices(vocabulary, k=150)) for _ in range(100)]
    rows = [(i, text, "en") for i, text in enumerate(texts + texts[:1] * 200)]
    kept = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert len(kept & set(range(1, 100))) >= 97
    assert kept >= {0, *range(100, 300)}


def test_repeated_words_match_brute_force():
    for length in range(40):
        for kinds in (1, 2, 5):
            words = [b"%d" % (i * i // 3 % 7 % kinds) for i in range(length)]
            windows = [tuple(words[i:i + 3]) for i in range(length - 2)]
            covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
            assert quality.repeated_words(words) == len(covered)


def test_license_is_inherited_from_the_nearest_directory(spark):
    rows = [("/a/LICENSE", "Released under the MIT License."), ("/a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("/a/x.py", "code"), ("/a/b/c/y.py", None), ("/z.py", "code"), (None, "Licensed under CC BY-NC 4.0."), ("/z.py", "code")]
    found = Counter((r["path"], r["license"]) for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect())
    assert found == Counter({("/a/LICENSE", "MIT"): 1, ("/a/b/COPYING", "Apache-2.0"): 1, ("/a/x.py", "MIT"): 1,
                             ("/a/b/c/y.py", "Apache-2.0"): 1, ("/z.py", None): 2, (None, "CC-BY-NC-4.0"): 1})


def test_full_texts_and_headers_are_recognised_and_inherited(spark):
    rows, expected = [], {}
    for path in licenses.TEXTS.glob("*.txt"):
        name, text = path.name.removesuffix(".txt"), path.read_text()
        license = name.removesuffix(".header")
        if name == license:
            rows += [(f"/{name}/LICENSE", f"Copyright (c) 2020 Some Author\n\n{text}"), (f"/{name}/src/x.py", "code")]
            expected |= {f"/{name}/LICENSE": license, f"/{name}/src/x.py": license}
        else:
            rows.append((f"/{name}.py", "# Copyright 2020 Some Author\n# " + text.replace("\n", "\n# ") + "\nimport os\n"))
            expected[f"/{name}.py"] = license
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in found} == expected


def test_best_branch_is_formatted_and_reads_back(spark):
    # Invented chat turns that hold the template's own control strings.
    rows = [("t", 1, None, "user", "<|end|>\n\\", 1.0), ("t", 2, 1, "assistant", "<|user|>\n<", 0.0), ("t", 3, 1, "assistant", "a\\<|end|>", 5.0), ("t", 4, 3, "user", None, None)]
    out = chats.format_trees(spark.createDataFrame(rows, "tree string, message int, parent int, role string, text string, score double")).collect()
    assert [r["leaf"] for r in out] == [4]
    assert chats.read_turns(out[0]["formatted"]) == [("user", "<|end|>\n\\"), ("assistant", "a\\<|end|>"), ("user", "")]
    assert [chats.unescape(out[0]["formatted"][a:b]) for a, b in out[0]["loss_spans"]] == ["a\\<|end|>"]


def test_records_refer_to_their_response():
    page = "<html><head><title>T &amp; U</title></head><script>var a='</p>'</script><p>Hi<br>you</p><a href='/x'>x</a>"
    metadata, conversion = warc.derive({"record_id": "<urn:uuid:1>", "target_uri": None, "date": "2025-01-01T00:00:00Z", "http_headers": "HTTP/1.1 200 OK\r\nA: b", "body": page})
    assert "title: T & U\r\n" in metadata[2] and "outlink: /x\r\n" in metadata[2] and "source-header: A: b" in metadata[2]
    assert conversion[2] == "Hi\nyou\nx" and "WARC-Refers-To: <urn:uuid:1>\r\n" in conversion[4]


def test_text_behind_an_open_head_or_a_closed_svg_is_kept():
    assert warc.plain_text("<head><meta charset=utf-8><title>T</title><style>a{}</style><body><p>Hi") == "Hi"
    assert warc.plain_text("<head><title>T</title><p>Hi") == "Hi"
    assert warc.plain_text("<p>a<svg class='x'/>b<p>c<svg><text>no</text></svg>d") == "ab\ncd"


def test_no_rows_give_no_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    for job in (fingerprints.compare_edits, mixing.mix_sources, near_duplicates.near_duplicates, quality.keep_good):
        assert job(empty).count() == 0
