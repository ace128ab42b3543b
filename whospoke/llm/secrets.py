"""Secret scans that look through nested encodings.

A worklist starts with the text itself.  Each layer is scanned for secrets, then
unwrapped in every way that applies: URL escapes, Unicode escapes, and base64,
whose bytes may be compressed.  What comes out is a new layer, until nothing new
turns up.  A layer seen before isn't taken up again, so that data which unpack to
themselves come to an end.

Every character of a layer knows which characters of the text it came from, so
findings of all layers are spans of the text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import lzma
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whospoke.llm import text

# Kinds of secrets in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
MIN_VALUE = 6            # characters of an assigned value
MAX_UNPACKED = 1 << 26   # bytes of one compressed layer; larger ones are taken for decompression bombs and left packed

_URL = re.compile("(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
_BASE64 = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")
_CONTROLS = re.compile("[\x00-\x08\x0e-\x1f\x7f]")


class Layer(NamedTuple):
    """A text, and where in the scanned text each of its characters begins and ends (None: the text itself)."""

    text: str
    begins: np.ndarray | None
    ends: np.ndarray | None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.begins is None:
            return start, end
        return int(self.begins[start:end].min()), int(self.ends[start:end].max())


def scan(value: str) -> Iterator[tuple[int, int, int]]:
    """(place in KINDS, start, end) of the secrets that stand openly in a text."""
    for match in _ASSIGN.finditer(value):
        if match.end(1) - match.start(1) >= MIN_VALUE:
            yield 0, match.start(), match.end()
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        for match in pattern.finditer(value):
            yield kind, match.start(), match.end()


def _character_sizes(value: str) -> np.ndarray:
    """UTF-8 bytes of each character."""
    codes = np.frombuffer(value.encode("utf-32-le"), np.uint32)
    return 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)


def _readable(data: bytes) -> str | None:
    """The text that some bytes hold, or None where they hold none."""
    try:
        value = data.decode()
    except UnicodeDecodeError:
        return None
    return None if _CONTROLS.search(value) else value


def _url_escapes(value: str) -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray]]:
    for match in _URL.finditer(value):
        if (plain := _readable(bytes.fromhex(match[0].replace("%", "")))) is not None:
            ends = match.start() + 3 * np.cumsum(_character_sizes(plain))
            yield match.start(), match.end(), plain, np.r_[match.start(), ends[:-1]], ends


def _unicode_escapes(value: str) -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray]]:
    lead = None
    for match in _UNICODE.finditer(value):
        code = int(match[match.lastindex], 10 if match.lastindex == 6 else 16)
        start = match.start()
        if lead and lead[1] == start and 0xDC00 <= code < 0xE000:  # the second half of a surrogate pair
            start, code = lead[0], 0x10000 + (lead[2] - 0xD800 << 10) + code - 0xDC00
        lead = (start, match.end(), code) if 0xD800 <= code < 0xDC00 else None
        if code < 0xD800 or 0xE000 <= code < 0x110000:
            yield start, match.end(), chr(code), np.array([start]), np.array([match.end()])


def _replaced(layer: Layer, escapes: Iterator[tuple[int, int, str, np.ndarray, np.ndarray]]) -> Layer | None:
    """The layer with some escapes written out, or None if it has none."""
    parts, begins, ends, at = [], [], [], 0
    for start, end, plain, first, last in escapes:
        for piece, a, b in ((layer.text[at:start], np.arange(at, start), np.arange(at, start) + 1), (plain, first, last)):
            parts.append(piece)
            begins.append(a)
            ends.append(b)
        at = end
    if not parts:
        return None
    begins.append(np.arange(at, len(layer.text)))
    ends.append(begins[-1] + 1)
    a, b = np.concatenate(begins), np.concatenate(ends)
    if layer.begins is not None:
        a, b = layer.begins[a], layer.ends[b - 1]
    return Layer("".join(parts) + layer.text[at:], a, b)


def _decompressed(data: bytes) -> bytes | None:
    """What compressed bytes hold; None for other bytes and for what is too large."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2]) % 31 == 0:
        unpack = zlib.decompressobj(wbits=47)
    elif data[:3] == b"BZh":
        unpack = bz2.BZ2Decompressor()
    elif data[:6] == b"\xfd7zXZ\x00":
        unpack = lzma.LZMADecompressor()
    else:
        return None
    try:
        out = unpack.decompress(data, MAX_UNPACKED)
    except (zlib.error, OSError, EOFError, lzma.LZMAError):
        return None
    return out if unpack.eof else None


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    for match in _BASE64.finditer(layer.text):
        token = match[0].rstrip("=")
        if len(token) % 4 == 1:
            continue
        try:
            data = base64.b64decode(token.replace("-", "+").replace("_", "/") + "=" * (-len(token) % 4), validate=True)
        except binascii.Error:
            continue
        packed, seen = False, set()
        while (inner := _decompressed(data)) is not None and data not in seen:
            seen.add(data)
            packed, data = True, inner
        plain = _readable(data)
        if not plain:
            continue
        if packed:  # any character may depend on all of the token
            a, b = np.full(len(plain), match.start()), np.full(len(plain), match.end())
        else:
            last = np.cumsum(_character_sizes(plain))
            a, b = match.start() + np.r_[0, last[:-1]] * 4 // 3, match.start() + -(-last * 4 // 3)
        if layer.begins is not None:
            a, b = layer.begins[a], layer.ends[b - 1]
        yield Layer(plain, a, b)


def find_secrets(value: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, int]]]:
    """(start, kind, end) of the open secrets, and (start, kind, end, depth) of those found in deeper layers only."""
    known = {(start, kind, end) for kind, start, end in scan(value)}
    opened, deeper = sorted(known), []
    work, seen = [(Layer(value, None, None), 0)], {value}
    for layer, depth in work:  # the list grows as layers are unwrapped
        inner = [_replaced(layer, _url_escapes(layer.text))] if "%" in layer.text else []
        if "\\" in layer.text or "&#" in layer.text:
            inner.append(_replaced(layer, _unicode_escapes(layer.text)))
        for new in (*inner, *_base64_layers(layer)):
            if new is None or new.text in seen:
                continue
            seen.add(new.text)
            work.append((new, depth + 1))
            for kind, start, end in scan(new.text):
                start, end = new.span(start, end)
                if (start, kind, end) not in known:
                    known.add((start, kind, end))
                    deeper.append((start, kind, end, depth + 1))
    return opened, deeper


def scan_secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``secrets``: kind, start, end (exclusive, in code points) and depth.

    Depth is the number of encodings around a secret, 0 for open ones.  The
    spans are ordered by start, kind and end.  A null or empty text has none, and
    equal texts have equal ones.
    """
    schema = T.StructType([*docs.select(*keep).schema, *T.StructType.fromDDL(
        "secrets array<struct<kind: string, start: int, end: int, depth: int>>")])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())]))

    def found(value: str | None) -> list[tuple[str, int, int, int]]:
        if not value:
            return []
        opened, deeper = find_secrets(value)
        return [(KINDS[kind], start, end, depth) for start, kind, end, depth in sorted([*((*x, 0) for x in opened), *deeper])]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "_text"):
            secrets = pa.array(map(found, batch["_text"].to_pylist()), arrow)
            yield pa.RecordBatch.from_arrays([*(batch[i] for i in range(len(keep))), secrets], names=schema.names)

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(search, schema)


def _listed(secrets: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of open secrets of each kind, a digest of their spans, and all spans."""
    found = scan_secrets(text.read(spark, data_dir, "documents"))
    opened = F.filter("secrets", lambda s: s["depth"] == 0)
    kinds = F.transform(opened, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(opened), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
