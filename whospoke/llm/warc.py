"""WARC derivatives: metadata and plain-text conversion records of web responses.

Each response gives two records that refer to it by its identifier: ``metadata``
holds title, links, the HTTP headers of the source and its digests;
``conversion`` holds the page as plain text.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A head may lack its end tag, so what it can hold is hidden instead; of these elements only svg can close itself.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
_BLOCK = re.compile(r"</?(?:p|div|br|hr|h[1-6]|li|ul|ol|dl|dt|dd|table|tr|td|th|article|section|nav|main|header|footer|aside|pre|blockquote|figure|form|body|html|title)\b[^>]*>", re.IGNORECASE)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.DOTALL | re.IGNORECASE)
_LINK = re.compile(r"<a\s[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.IGNORECASE)
_RECORDS = "array<struct<record_type string, record_id string, block string, block_digest string, record string>>"


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one block a line."""
    text = _TAG.sub("", _BLOCK.sub("\n", _HIDDEN.sub("", page)))
    lines = map(_line, html.unescape(text).split("\n"))
    return "\n".join(filter(None, lines))


def digest(block: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _line(value: str) -> str:
    return " ".join(value.split())


def _record(kind: str, response: dict[str, str | None], content_type: str, block: str) -> tuple[str, str, str, str, str]:
    """Type, identifier, block, its digest and the whole record; retries give the same identifier."""
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {response["record_id"]}')}>"
    body = block.encode()
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": response["date"],
        "WARC-Refers-To": response["record_id"], "WARC-Target-URI": response["target_uri"],
        "WARC-Block-Digest": digest(body), "Content-Type": content_type, "Content-Length": str(len(body)),
    }
    head = "".join(f"{k}: {_line(v)}\r\n" for k, v in headers.items() if v)
    return kind, name, block, headers["WARC-Block-Digest"], f"WARC/1.1\r\n{head}\r\n{block}"


def derive(response: dict[str, str | None]) -> list[tuple[str, str, str, str, str]]:
    """The metadata and the conversion record of one response."""
    page, status = response["body"] or "", (response["http_headers"] or "").splitlines()
    title = _TITLE.search(page)
    links = dict.fromkeys(html.unescape("".join(x)) for x in _LINK.findall(page))
    fields = [
        ("title", title and html.unescape(title[1])), ("source-status", status[0] if status else ""),
        *(("source-header", x) for x in status[1:]), ("source-payload-digest", digest(page.encode())),
        *(("outlink", x) for x in links),
    ]
    metadata = "".join(f"{k}: {_line(v)}\r\n" for k, v in fields if v and v.strip())
    return [_record("metadata", response, "application/warc-fields", metadata),
            _record("conversion", response, "text/plain; charset=utf-8", plain_text(page))]


def derive_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two derived records for every response.

    Reads record_id, target_uri, date (as WARC writes it), http_headers and
    body, all strings.  Returns the ``keep`` columns, refers_to, target_uri,
    source_digest and, for each record, record_type, record_id, block,
    block_digest and record (the whole record as written to a WARC file).

    A null body is empty; a header without a value is left out.  Repeated
    responses give equal records.
    """
    read = ["record_id", "target_uri", "date", "http_headers", "body"]

    @F.pandas_udf(f"source_digest string, records {_RECORDS}")
    def derived(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [dict(zip(read, x, strict=True)) for x in zip(*batch, strict=True)]
            yield pd.DataFrame({"source_digest": [digest((x["body"] or "").encode()) for x in rows],
                                "records": [[dict(zip(("record_type", "record_id", "block", "block_digest", "record"), r, strict=True)) for r in derive(x)] for x in rows]})

    made = responses.select(F.struct(*keep, F.col("record_id").alias("refers_to"), "target_uri").alias("row"), derived(*read).alias("made"))
    return made.select("row.*", "made.source_digest", F.inline("made.records"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as compressed WARC files, one for each partition."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
