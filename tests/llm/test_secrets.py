"""Secret scans on made-up credentials, open and wrapped in several encodings."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import urllib.parse
import zlib

from whospoke.llm import secrets

# Invented for these tests; none of them opens anything.
KEY = "AKIA" + "ABCDEFGH01234567"
WORD = 'Password = "hunter2.hunter2"'


def found(text):
    opened, deeper = secrets.find_secrets(text)
    return [(secrets.KINDS[k], text[a:b]) for a, k, b in opened], [(secrets.KINDS[k], text[a:b], depth) for a, k, b, depth in deeper]


def test_open_secrets_match_the_plain_patterns():
    texts = [f"x {WORD} {KEY}0 y", "token: ab secret=abcdef", "api_key='token' = abcdefgh", "AKIA" * 3, "0" * 24 + "g" + "a" * 23, "ſecret=abcdefg", "apikey:=abcdefg", "é" + WORD]
    rules = [(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", lambda m: len(m[2]) >= 6),
             ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    for text in texts:
        expected = sorted((m.start(), kind, m.end()) for kind, (rule, long) in enumerate(rules) for m in re.finditer(rule, text) if long(m))
        assert secrets.find_secrets(text)[0] == expected


def test_each_encoding_is_unwrapped_and_mapped_back():
    coded = base64.b64encode(f"é {KEY} !".encode()).decode()
    opened, deeper = found(f"see {coded} there")
    # the key lies in bytes 3 to 23, so in characters 4 to 31 of the token
    assert (opened, deeper) == ([], [("access", coded[4:31], 1)])
    escaped = "".join(f"%{b:02X}" for b in KEY.encode())
    assert found(f"é%C3%A9 {escaped} z") == ([], [("access", escaped, 1)])
    written = "".join(f"\\u{ord(c):04x}" for c in KEY)
    assert found(f"\\ud83d\\ude00 {written} z") == ([], [("access", written, 1)])
    for packed in (zlib.compress(WORD.encode()), gzip.compress(gzip.compress(WORD.encode()))):
        token = base64.b64encode(packed).decode()
        assert ("assign", token, 1) in found(f"a {token} b")[1]


def test_nested_layers_end_at_a_fixpoint():
    text = WORD
    for _ in range(4):
        text = urllib.parse.quote(base64.b64encode(text.encode()).decode(), safe="")
    opened, deeper = found(f"<{text}>")
    assert not opened and [(k, d >= 4) for k, _, d in deeper] == [("assign", True)]
    assert found("%25" * 1000 + "41") == ([], [])


def test_rows_of_all_sorts(spark):
    long = "word " * 40_000 + KEY
    rows = [(1, KEY, 1), (1, KEY, 1), (2, None, 2), (3, "", 3), (None, long, 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, secrets int")
    spans = {(r["doc_id"], tuple((s["kind"], s["start"], s["end"], s["depth"]) for s in r["secrets"])) for r in secrets.scan_secrets(docs).collect()}
    assert spans == {(1, (("access", 0, 20, 0),)), (2, ()), (3, ()), (None, (("access", 200_000, 200_020, 0),))}
    assert secrets.scan_secrets(docs.where("false")).count() == 0


def test_spans_are_counted_and_listed(spark, tmp_path):
    wrapped = "".join(f"%{b:02X}" for b in KEY.encode())
    text = f"{WORD} {wrapped} {KEY} {'a1' * 12}"
    spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in secrets.scan_documents(spark, str(tmp_path)).collect()}
    opened = ["assign:0:27", "access:90:110", "hex:111:135"]
    assert rows[1]["spans"] == ",".join([opened[0], "access:29:89", *opened[1:]])
    assert rows[1]["base_sha256"] == hashlib.sha256(",".join(opened).encode()).hexdigest()
    assert [tuple(rows[i])[1:4] for i in (1, 2)] == [(1, 1, 1), (0, 0, 0)] and rows[2]["spans"] == ""
