"""Derived web-archive records: metadata and plain text of archived responses.

Each response gives a ``metadata`` record (source headers, digests, title and links as JSON) and
a ``conversion`` record (its text). Both refer to the response by its record id, and the
conversion's text is linked to the payload it was made from by that payload's digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

from eventflow.llm.frames import on_arrow

RECORDS = ("record_id string, type string, refers_to string, target_uri string, date string, "
           "block_digest string, source_digest string, content string, record string")

HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|$)", re.S | re.I)
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
HEAD = re.compile(r"<head\b.*?</head\s*>", re.S | re.I)
LINK = re.compile(r"<(a|img|link|iframe)\b[^>]*?\s(?:href|src)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
BREAK = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|tr|table|h[1-6]|section|article|nav|header|footer|main|"
                   r"aside|blockquote|pre|form|figure|option)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, the form that web archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(response: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response, with chunked bodies joined."""
    head, _, body = response.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines) if k.strip()]
    if any(k.lower() == "transfer-encoding" and "chunked" in v.lower() for k, v in headers):
        body = join_chunks(body)
    return status, headers, body


def join_chunks(body: bytes) -> bytes:
    """The body of a chunked transfer; returned as it is if it isn't one."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return body
        if not size:
            break
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def as_text(headers: list[tuple[str, str]], body: bytes) -> str:
    """The body decoded by the charset that its header or its first kilobyte names."""
    kind = next((v for k, v in headers if k.lower() == "content-type"), "").encode("latin-1", "replace")
    named = CHARSET.search(kind) or CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """What a reader sees, one line for each block of the page."""
    page = TAG.sub(" ", BREAK.sub("\n", re.sub(r"\s+", " ", HEAD.sub(" ", page))))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def record_text(fields: list[tuple[str, str]], content: str) -> str:
    """A whole record, but for the line feed that ends it."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v)
    return f"WARC/1.1\r\n{head}Content-Length: {len(content.encode())}\r\n\r\n{content}\r\n\r"


def derive_one(record_id: str, uri: str, date: str, response: bytes) -> list[tuple[str, ...]]:
    status, headers, body = split_response(response)
    source = digest(body)
    page = HIDDEN.sub(" ", as_text(headers, body))
    title = TITLE.search(page)
    links = dict.fromkeys((kind.lower(), html.unescape(a or b or c)) for kind, a, b, c in LINK.findall(page))
    metadata = json.dumps({
        "status": status, "headers": headers, "payload_digest": source, "block_digest": digest(response),
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "links": [{"element": kind, "url": absolute(uri, link)} for kind, link in links],
    }, ensure_ascii=False)
    rows = []
    for kind, media, content in (("metadata", "application/json", metadata),
                                 ("conversion", "text/plain; charset=utf-8", plain_text(page))):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id}')}>"
        checked = digest(content.encode())
        fields = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", record_id),
                  ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Block-Digest", checked),
                  ("Content-Type", media)]
        rows.append((own, kind, record_id, uri, date, checked, source, content, record_text(fields, content)))
    return rows


def absolute(uri: str, link: str) -> str:
    try:
        return urljoin(uri, link)
    except ValueError:
        return link


def derive(responses: DataFrame) -> DataFrame:
    """Two records for each response: ``record_id``, ``target_uri``, ``date``, ``response``.

    ``response`` holds the HTTP response as bytes, head and body. A null response is an empty
    one, and null fields are left out of the records' headers. The ids of the new records follow
    from the response's, so a rerun gives the same records.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for i in range(0, len(batch), 500):
                rows = [row for old in batch.slice(i, 500).to_pylist() for row in derive_one(
                    old["record_id"] or "", old["target_uri"] or "", old["date"] or "", old["response"] or b"")]
                yield pa.RecordBatch.from_arrays([pa.array(v, pa.string()) for v in zip(*rows)], names=names)

    return on_arrow(responses.selectExpr("record_id", "target_uri", "date", "cast(response as binary) response"),
                    run, RECORDS)


def write_archive(records: DataFrame, path: str) -> None:
    """Writes the records of ``derive`` as gzipped archive files into a new folder."""
    records.select("record").write.option("lineSep", "\n").option("compression", "gzip").text(path)
