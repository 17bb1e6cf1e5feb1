"""ARC parsing and conversion on archives written by hand."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from quarry.llm.archives import arc_records, convert, http_field, payload_index, read_arc, read_warc, to_warc, warc_records, write_warc

BLOCK_1 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
BLOCK_2 = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(block: bytes, more: bytes, captures: list[tuple[bytes, bytes, bytes]]) -> bytes:
    out = b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain " + more + b"%d\n" % len(block) + block
    for url, date, body in captures:
        out += b"\n%s 192.0.2.7 %s text/html %s%d\n%s" % (url, date, more, len(body), body)
    return out + b"\n"


PAGE = b"HTTP/1.0 200 OK\r\nContent-Length: 9\r\n\r\nsame\r\n\r\n\n"
OLD = arc(BLOCK_1, b"", [(b"http://a.example/x y", b"20010203040506", PAGE), (b"http://b.example/", b"20010203040507", b"")])
NEW = arc(BLOCK_2, b"200 - - 0 x.arc ", [(b"http://c.example/", b"20020203040506", PAGE.replace(b"1.0", b"1.1"))])


def test_record_lines_of_both_versions():
    (_, first, body), (_, second, empty) = arc_records(OLD)
    assert (first["url"], first["date"], body) == ("http://a.example/x y", "20010203040506", PAGE)
    assert (second["url"], empty) == ("http://b.example/", b"")
    assert [f["status"] for _, f, _ in arc_records(NEW)] == ["200"]


def test_damaged_archives_are_reported():
    with pytest.raises(ValueError, match="cut off"):
        list(arc_records(NEW[:-9]))
    with pytest.raises(ValueError, match="no record line"):
        list(arc_records(OLD + b"junk\n"))


def test_conversion(spark, scratch):
    os.mkdir(f"{scratch}/arc")
    with open(f"{scratch}/arc/old.arc", "wb") as file:
        file.write(OLD)
    with open(f"{scratch}/arc/new.arc.gz", "wb") as file:
        file.write(gzip.compress(NEW))
    write_warc(to_warc(read_arc(spark, f"{scratch}/arc"), F.col("date")), f"{scratch}/warc")
    rows = {r.url: r for r in read_warc(spark, f"{scratch}/warc").collect()}
    assert {url: r.record_type for url, r in rows.items()} == {
        "http://a.example/x y": "revisit", "http://b.example/": "response", "http://c.example/": "response"}
    revisit, response = rows["http://a.example/x y"], rows["http://c.example/"]
    assert revisit.refers_to == response.record_id and revisit.captured == "2001-02-03T04:05:06Z"
    assert response.payload == b"same\r\n\r\n\n" and revisit.payload == b""
    digest = base64.b32encode(hashlib.sha1(b"same\r\n\r\n\n").digest()).decode()
    assert revisit.digest == response.digest == digest


def test_odd_dates_and_records_without_http(spark, scratch):
    dates = {b"20011350996199": "2001-01-01T00:00:00Z", b"200102030405": "2001-02-03T04:05:00Z", b"0": "2001-01-01T00:00:00Z",
             b"20010203040506": "2001-02-03T04:05:06Z"}
    captures = [(b"http://%s.example/" % date, date, PAGE + date) for date in dates] + [(b"dns:a.example", b"20010203040506", b"192.0.2.7\n")] * 2
    with open(f"{scratch}/odd.arc", "wb") as file:
        file.write(arc(BLOCK_1, b"", captures))
    write_warc(to_warc(read_arc(spark, f"{scratch}/odd.arc"), F.col("date")), f"{scratch}/warc")
    rows = read_warc(spark, f"{scratch}/warc").collect()
    assert {r.url: r.captured for r in rows if r.record_type == "response"} == {f"http://{d.decode()}.example/": t for d, t in dates.items()}
    assert [(r.record_type, r.payload) for r in rows if r.url == "dns:a.example"] == [("resource", b"192.0.2.7\n")] * 2


def test_payload_index(spark, scratch):
    """Pages with equal, empty and long payloads, one of them stored twice."""
    pages = [(1, b"same"), (2, b""), (3, b"same"), (4, b"long page " * 200_000), (5, b""), (3, b"same")]
    captures = [(b"http://a.example/", b"20010203040506", b"HTTP/1.1 200 OK\r\nX-Number: %d\r\nContent-Length: %d\r\n\r\n%s" % (
        number, len(html), html)) for number, html in pages]
    with open(f"{scratch}/pages.arc", "wb") as file:
        file.write(arc(BLOCK_1, b"", captures))
    convert(spark, f"{scratch}/pages.arc", f"{scratch}/warc", http_field("X-Number"))
    rows = payload_index(spark, f"{scratch}/warc", http_field("X-Number")).collect()
    assert sorted((r.key, r.payload_bytes, r.record_type, r.refers_to or 0) for r in rows) == [
        (1, 4, "revisit", 3), (2, 0, "revisit", 5), (3, 4, "response", 0), (3, 4, "revisit", 3), (4, 2_000_000, "response", 0),
        (5, 0, "response", 0)]
    digests = {html: base64.b32encode(hashlib.sha1(html).digest()).decode() for _, html in pages}
    assert {(r.key, r.payload_digest) for r in rows} == {(number, digests[html]) for number, html in pages}


def test_an_archive_without_captures(spark, scratch):
    with open(f"{scratch}/none.arc", "wb") as file:
        file.write(arc(BLOCK_1, b"", []))
    write_warc(to_warc(read_arc(spark, f"{scratch}/none.arc"), F.col("date")), f"{scratch}/warc")
    assert read_warc(spark, f"{scratch}/warc").count() == 0
    assert payload_index(spark, f"{scratch}/warc", http_field("X-Number")).count() == 0


def test_warc_records_by_declared_length():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 12\r\n\r\na\r\n\r\nWARC/1.\r\n\r\n"
    assert [block for _, block in warc_records(record * 2)] == [b"a\r\n\r\nWARC/1."] * 2
