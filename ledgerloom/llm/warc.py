"""Derive metadata and plain-text conversion records from archived web responses.

Each response gives two records of the WARC 1.1 kind. Both name it in ``WARC-Refers-To``
and carry its target and date on, and in fields that begin with ``X-Source-`` its payload
digest, status line and headers. The metadata record lists what the response's
headers and markup say (one ``name: value`` line each); the conversion record holds the
page's text. The ids of derived records follow from the id of the response, so a repeated
run makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

RECORD = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, content_type string, "
    "content string, content_length long, block_digest string, source_payload_digest string, source_http_headers string, header string"
)
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard one for URLs

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|hr|h[1-6]|li|ul|ol|dl|dt|dd|tr|table|section|article|header|footer|nav|aside|main|blockquote|pre|title|form|figure)\b[^<>]*+>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*+>")
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_TITLE = re.compile(r"<title\b[^<>]*+>", re.I)
_TITLE_END = re.compile(r"</title", re.I)
_TOKEN = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")  # what may name a header
_LANGUAGE = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)


def page_text(markup: str) -> str:
    """The text of a page: one line for each block, without scripts, styles and comments."""
    text = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", markup)))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def page_title(visible: str) -> str | None:
    """What stands between the first title tag and the next end of one; none if it is never closed."""
    start = _TITLE.search(visible)
    end = start and _TITLE_END.search(visible, start.end())
    return visible[start.end() : end.start()] if end else None


def source_fields(headers: str) -> list[tuple[str, str]]:
    """Status line and headers of a response as fields of a derived record; folded lines are joined."""
    status, *lines = re.sub(r"\r?\n[ \t]+", " ", headers.strip()).splitlines() or [""]
    named = [(k.strip(), v.strip()) for k, colon, v in (f.partition(":") for f in lines) if colon and _TOKEN.fullmatch(k.strip())]
    return [("X-Source-Status", status.strip() or None), *((f"X-Source-{k}", v) for k, v in named)]


def page_metadata(headers: str, markup: str) -> str:
    """``name: value`` lines: status, stated type, title, language and outgoing links."""
    status, *fields = re.split(r"\r?\n", headers.strip())
    named = {k.strip().lower(): v.strip() for k, _, v in (f.partition(":") for f in fields)}
    visible = _HIDDEN.sub(" ", markup)
    title, language = page_title(visible), _LANGUAGE.search(visible)
    clean = lambda s: " ".join(html.unescape(s).split())
    lines = [("http-status", status), ("http-content-type", named.get("content-type")), ("title", title and clean(title)), ("language", language and language[1])]
    lines += [("outlink", clean("".join(x))) for x in _LINK.findall(visible)]
    return "".join(f"{k}: {v}\r\n" for k, v in lines if v)


def digest(data: bytes) -> str:
    """The labelled form that WARC files use: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _records(row: dict) -> Iterator[tuple]:
    markup, headers = row["payload"] or "", row["http_headers"] or ""
    source = row["payload_digest"] or digest(markup.encode())
    made = (("metadata", "application/warc-fields", page_metadata(headers, markup)), ("conversion", "text/plain; charset=utf-8", page_text(markup)))
    for kind, content_type, content in made:
        body = content.encode()
        name = f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{kind} {row["record_id"]} {row["target_uri"]} {source}')}>"
        fields = [
            ("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", row["record_id"]), ("WARC-Target-URI", row["target_uri"]),
            ("WARC-Date", row["date"]), ("WARC-Block-Digest", digest(body)), ("Content-Type", content_type), ("Content-Length", len(body)),
            ("X-Source-Payload-Digest", source), *source_fields(headers),
        ]
        header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
        yield name, kind, row["record_id"], row["target_uri"], row["date"], content_type, content, len(body), digest(body), source, row["http_headers"], header


def derive_records(responses: DataFrame) -> DataFrame:
    """Two rows for each response: its metadata and its conversion record.

    ``responses`` has strings ``record_id``, ``target_uri``, ``date``, ``http_headers``,
    ``payload`` and ``payload_digest``; other columns are left out. Missing headers or
    payloads give records with less or empty content; a missing digest is computed. Each
    record is ``header``, an empty line, ``content`` and two empty lines when written.
    """
    names = ["record_id", "target_uri", "date", "http_headers", "payload", "payload_digest"]
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = [r for row in batch.slice(at, 500).to_pylist() for r in _records(row)]
                types = [pa.int64() if c == "content_length" else pa.string() for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], columns)

    return responses.select(*names).mapInArrow(run, RECORD)
