"""Derived records of small pages made up for the test."""

import base64
import hashlib
import time

from ledgerloom.llm.warc import derive_records, page_metadata, page_text, source_fields

PAGE = """<!DOCTYPE html><html lang="fr"><head><title>A &amp; B</title><style>p{}</style><script>var t="</p>";</script></head>
<body><!-- <a href="/no">no</a> --><p>One <b>two</b>&nbsp;3 &lt; 4</p><ul><li><a href="/x?a=1&amp;b=2">x</a></li><li>y</li></ul>a<br/>b 1 < 2</body></html>"""
SCHEMA = "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string, header string"


def test_text_of_a_page():
    assert page_text(PAGE) == "A & B\nOne two 3 < 4\nx\ny\na\nb 1 < 2"
    assert page_text("") == page_text("<script>unclosed") == ""


def test_broken_markup_takes_linear_time():
    start = time.process_time()
    for piece in ("<title>", "<a href=", "<a href='", "<!--", "<script>", "<html lang", "<p", "</script "):
        markup = piece * (1_000_000 // len(piece))
        page_metadata("", markup)
        page_text(markup)
    assert time.process_time() - start < 20
    assert "title: a\r\n" in page_metadata("", "<title>a</title><title>b</title>") and "title" not in page_metadata("", "<title>a")


def test_headers_of_the_source_stay_in_the_record():
    headers = "HTTP/1.1 200 OK\r\nA: 1\r\nLong: x\r\n  y\r\nno colon\r\nbad name: z\r\nA: 2\r\n\r\n"
    assert source_fields(headers) == [("X-Source-Status", "HTTP/1.1 200 OK"), ("X-Source-A", "1"), ("X-Source-Long", "x y"), ("X-Source-A", "2")]
    assert source_fields("") == [("X-Source-Status", None)]


def test_records_refer_to_their_response(spark):
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n", PAGE, "sha1:GIVEN", "clash"), (None,) * 7]
    out = derive_records(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r["record_type"] for r in out] == ["metadata", "conversion"] * 2
    assert len({r["record_id"] for r in out}) == 4
    meta, text, empty_meta, empty_text = out
    assert meta["content"] == "http-status: HTTP/1.1 200 OK\r\nhttp-content-type: text/html\r\ntitle: A & B\r\nlanguage: fr\r\noutlink: /x?a=1&b=2\r\n"
    for r in (meta, text):
        assert (r["refers_to"], r["source_payload_digest"], r["source_http_headers"]) == ("<urn:uuid:1>", "sha1:GIVEN", rows[0][3])
        body = r["content"].encode()
        assert r["block_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert "WARC-Refers-To: <urn:uuid:1>\r\n" in r["header"] and f"Content-Length: {len(body)}\r\n" in r["header"]
        assert r["header"].endswith("X-Source-Payload-Digest: sha1:GIVEN\r\nX-Source-Status: HTTP/1.1 200 OK\r\nX-Source-Content-Type: text/html\r\n")
    assert empty_meta["content"] == empty_text["content"] == "" and empty_text["refers_to"] is None
    assert derive_records(spark.createDataFrame([], SCHEMA)).collect() == []
