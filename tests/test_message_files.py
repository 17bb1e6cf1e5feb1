"""Raw message files: decoding and record splitting against Python's own
decoders and csv module, and the merged table."""

from __future__ import annotations

import csv
import io
import os

import pytest

from quarry.plans import messages as plans
from quarry.sources.csv_files import decode_files, parse_records

from .conftest import DATA_ROOT, SF_MID


def python_reference(file_id: int, content: bytes, with_tail: bool = False):
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        enc, text = "UTF-16", content[: len(content) // 2 * 2].decode("utf-16")
    else:
        body = content[3:] if content[:3] == b"\xef\xbb\xbf" else content
        try:
            enc, text = "UTF-8", body.decode("utf-8")
        except UnicodeDecodeError as err:
            if err.reason == "unexpected end of data" and err.end == len(body):
                enc, text = "UTF-8", body[: err.start].decode("utf-8")
            else:
                enc, text = "ISO-8859-1", content.decode("latin-1")
    rows = list(csv.reader(io.StringIO(text, newline="")))
    data = rows[1:]
    has_tail = bool(text) and (not text.endswith("\n") or text.count('"') % 2 == 1)
    if data and has_tail:
        data = data[:-1]
    if with_tail:
        return has_tail
    return [(file_id, i, enc, r[0] if r else None, r[1] if len(r) > 1 else None, len(r))
            for i, r in enumerate(data, start=1)]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_files_match_python_csv(spark, folder):
    path = os.path.join(DATA_ROOT, folder)
    files = spark.read.parquet(f"{path}/message_files.parquet")
    data, quarantine = parse_records(decode_files(files))
    got = sorted(tuple(r) for r in data.collect())
    want = sorted(row for f in files.collect() for row in python_reference(f["file_id"], bytes(f["content"])))
    assert got == want
    tails = {f["file_id"] for f in files.collect() if python_reference(f["file_id"], bytes(f["content"]), True)}
    assert tails == {r["file_id"] for r in quarantine.collect()}


def test_made_up_file_with_quotes_newlines_and_open_tail(spark):
    # Made-up CSV text: quoted comma, doubled quote, embedded newline, cut-off last row.
    content = 'v1,v2,,,\r\nham,"a, b",,,\r\nspam,"say ""hi""\nthere",x,,\r\nham,"cut off'.encode("utf-8")
    files = spark.createDataFrame([(1, bytearray(content))], "file_id long, content binary")
    data, quarantine = parse_records(decode_files(files))
    rows = sorted(tuple(r) for r in data.collect())
    assert rows == [(1, 1, "UTF-8", "ham", "a, b", 5), (1, 2, "UTF-8", "spam", 'say "hi"\nthere', 5)]
    q = quarantine.collect()
    assert len(q) == 1 and q[0]["reason"] == "open_quote"


def test_ingest_keeps_first_of_repeats(spark):
    merged = plans.message_ingest_all(spark, SF_MID)
    assert merged.groupBy("labels", "message").count().where("count > 1").count() == 0
    export_only = plans.message_clean_load(spark, SF_MID)
    # Every cleaned export row survives: exports come first in the order.
    assert merged.where("source = 'export'").count() == export_only.count()


def test_stray_quotes_lone_returns_and_long_rows(spark):
    # Made-up CSV text with quotes inside fields, after closing quotes, and by the thousand.
    rows = ['v1,v2', 'ham,one', 'ham,5" nails,,,', 'ham,"a"b,c', f'spam,"{chr(34) * 100_000}",x', "ham,last"]
    text = "\r\n".join(rows) + "\r\n"
    files = spark.createDataFrame([(1, bytearray(text.encode())), (2, bytearray(b"v1,v2\nham,a\rb\nham,open \"x")),
                                   (3, bytearray(b'v1\nx,"never closed\n'))], "file_id long, content binary")
    data, quarantine = parse_records(decode_files(files))
    got: dict[int, list] = {}
    for r in data.orderBy("file_id", "row_no").collect():
        got.setdefault(r.file_id, []).append((r.v1, r.v2, r.n_fields))
    want = list(csv.reader(io.StringIO(text, newline="")))[1:]
    assert got[1] == [(r[0], r[1], len(r)) for r in want]
    assert got[2] == [("ham", "a\rb", 2)] and 3 not in got
    assert {(r.file_id, r.reason) for r in quarantine.collect()} == {(2, "no_line_break"), (3, "open_quote")}
