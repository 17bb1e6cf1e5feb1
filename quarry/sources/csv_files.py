"""CSV files of unknown encoding held as binary content, one file per row.

Each file is decoded by SQL expressions and split into records by a scanner inside
the task that holds it, so files are parsed in parallel and nothing is collected.

Encoding: UTF-16 when the content starts with a UTF-16 byte-order mark; else
UTF-8 (without its byte-order mark) when the bytes are valid UTF-8, allowing
only a truncated multi-byte sequence at the very end; else ISO-8859-1.

Records: comma-separated fields, double-quote quoting with doubled quotes
inside, quoted fields may hold commas and line breaks, a record ends at LF or
CR LF.  A quote opens a quoted field only at the field's start, and a lone CR is an
ordinary character.  What follows the last complete record, such as a row cut off
without its line break or with an open quote, is the file's unfinished tail and goes
to quarantine."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

_QUOTED = r'"((?:[^"]++|"")*+)"'
_PLAIN = r"((?:[^,\r\n]|\r(?!\n))*+)"
# One field and what ends it.  Text between a closing quote and the next comma belongs
# to the field.
_FIELD = re.compile(rf'(?:{_QUOTED}{_PLAIN}|(?!"){_PLAIN})(,|\r?\n)')
# Hex of a truncated UTF-8 sequence of 1, 2 or 3 bytes at the end of a file:
# a lead byte followed by fewer continuation bytes than it announces.
_PARTIAL_TAIL = {1: "^(C[2-9A-F]|D[0-9A-F]|E[0-9A-F]|F[0-4])$",
                 2: "^(E[0-9A-F]|F[0-4])[89AB][0-9A-F]$",
                 3: "^F[0-4][89AB][0-9A-F][89AB][0-9A-F]$"}


def _bytes_as_text(b: Column) -> Column:
    return b.cast("string")


def decode_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``encoding`` and ``text`` columns."""
    c = F.col(content)
    n = F.length(c)
    bom16 = F.hex(F.substring(c, 1, 2)).isin("FFFE", "FEFF")
    body = F.when(F.hex(F.substring(c, 1, 3)) == "EFBBBF", F.substring(c, 4, 2147483647)).otherwise(c)
    m = F.length(body)
    whole_ok = F.is_valid_utf8(_bytes_as_text(body))
    trimmed = [F.substring(body, 1, m - k) for k in (1, 2, 3)]
    tails = [F.hex(F.substring(body, m - k + 1, k)) for k in (1, 2, 3)]
    cut = (F.when(whole_ok, F.lit(0))
             .when((m > 1) & tails[0].rlike(_PARTIAL_TAIL[1]) & F.is_valid_utf8(_bytes_as_text(trimmed[0])), F.lit(1))
             .when((m > 2) & tails[1].rlike(_PARTIAL_TAIL[2]) & F.is_valid_utf8(_bytes_as_text(trimmed[1])), F.lit(2))
             .when((m > 3) & tails[2].rlike(_PARTIAL_TAIL[3]) & F.is_valid_utf8(_bytes_as_text(trimmed[2])), F.lit(3)))
    even16 = F.substring(c, 1, n - n % 2)
    encoding = (F.when(bom16, F.lit("UTF-16")).when(cut.isNotNull(), F.lit("UTF-8"))
                 .otherwise(F.lit("ISO-8859-1")))
    text = (F.when(bom16, F.decode(even16, "UTF-16"))
             .when(cut.isNotNull(), F.decode(F.substring(body, 1, m - cut), "UTF-8"))
             .otherwise(F.decode(c, "ISO-8859-1")))
    return files.withColumn("encoding", encoding).withColumn("text", text)


def split_records(text: str) -> tuple[list[list[str]], str]:
    """The complete records of a CSV text, and the unfinished rest."""
    records, fields, at, done = [], [], 0, 0
    while field := _FIELD.match(text, at):
        quoted, after, plain, end = field.groups()
        fields.append(plain if quoted is None else quoted.replace('""', '"') + after)
        at = field.end()
        if end != ",":
            records.append(fields)
            fields, done = [], at
    return records, text[done:]


def _tail_reason(tail: str) -> str:
    """Whether a quoted field of the unfinished record is still open."""
    at = 0
    while field := _FIELD.match(tail, at):
        at = field.end()
    return "open_quote" if tail[at:at + 1] == '"' and not re.match(_QUOTED, tail[at:]) else "no_line_break"


def parse_records(decoded: DataFrame, key: str = "file_id") -> tuple[DataFrame, DataFrame]:
    """(data rows, quarantine).  Data rows: key, row_no (1-based after the
    header), encoding, v1, v2 and n_fields.  Quarantine: key, reason, tail."""
    ship_package(decoded.sparkSession)
    names = [key, "row_no", "encoding", "v1", "v2", "n_fields", "reason", "tail"]
    types = [pa.int32(), *[pa.string()] * 3, pa.int32(), *[pa.string()] * 2]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                encoding, text = batch.column(1)[i].as_py(), batch.column(2)[i].as_py()
                records, tail = split_records(text or "")
                rows = [(n, encoding, r[0], r[1] if len(r) > 1 else None, len(r), None, None) for n, r in enumerate(records[1:], 1)]
                if tail:
                    rows.append((None, encoding, None, None, None, _tail_reason(tail), tail))
                if rows:
                    keys = batch.column(0).take(pa.array([i] * len(rows)))
                    yield pa.RecordBatch.from_arrays([keys, *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    kind = decoded.schema[key].dataType.simpleString()
    parsed = decoded.select(key, "encoding", "text").mapInArrow(
        parse, f"{key} {kind}, row_no int, encoding string, v1 string, v2 string, n_fields int, reason string, tail string")
    return parsed.where(F.col("reason").isNull()).select(*names[:6]), parsed.where(F.col("reason").isNotNull()).select(key, "reason", "tail")
