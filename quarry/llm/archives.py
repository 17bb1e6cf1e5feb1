"""Conversion of legacy ARC web archives to WARC, and reading of WARC files.

An ARC file starts with a version block that names the fields of its record lines;
each record line ends with the length of what follows.  From these the matching WARC
records are made: identifiers, timestamps, types and digests.  Captures of a payload
that another record holds become revisits of it."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage, ship_package

#: Fields of a record line by ARC version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
_RECORD = "file string, filed string, offset long, url string, ip string, date string, type string, head binary, payload binary"
#: A year, followed by month, day, hour, minute and second as far as they are possible.
_LEADING_DATE = r"^\d{4}((0[1-9]|1[0-2])((0[1-9]|[12]\d|3[01])(([01]\d|2[0-3])([0-5]\d([0-5]\d)?)?)?)?)?"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _plain(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's header with its blank line, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, fields, block) of each record after the version block.

    A URL may hold spaces, so fields are counted from the right.  A record line that
    doesn't fit its version, or a block shorter than declared, raises ValueError."""
    end = content.index(b"\n")
    at = end + 1 + int(content[:end].rpartition(b" ")[2])
    fields = ARC_FIELDS[content[end + 1:end + 2]]
    while True:
        while content[at:at + 1] == b"\n":
            at += 1
        if at >= len(content):
            return
        end = content.index(b"\n", at)
        values = content[at:end].decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"no record line at byte {at}")
        size = int(values[-1])
        if end + 1 + size > len(content):
            raise ValueError(f"record at byte {at} is cut off")
        yield at, dict(zip(fields, values)), content[end + 1:end + 1 + size]
        at = end + 1 + size


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures of all ARC files under ``path``, plain or gzip; ``filed`` is the date of the
    file itself.  A file is read whole by one task."""
    ship_package(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, plain = [], _plain(content.as_py())
                filed = (plain[:plain.index(b"\n")].decode("utf-8", "replace").split(" ") + [""] * 3)[2]
                for offset, f, block in arc_records(plain):
                    rows.append((file.as_py(), filed, offset, f["url"], f["ip"], f["date"], f["type"], *_http(block)))
                    if len(rows) == 500:
                        yield _batch(rows, _RECORD)
                        rows = []
                if rows:
                    yield _batch(rows, _RECORD)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, _RECORD)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(part.split() for part in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], list(names))


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column, five bytes at a time."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def arc_time(date: Column) -> Column:
    """The time that an ARC date tells, from as many of its leading digits as make sense:
    14 down to 4.  Null when not even the year does."""
    lead = F.regexp_extract(date, _LEADING_DATE, 0)

    def time(digits: Column) -> Column:
        # What is missing becomes the earliest month, day or time.
        return F.try_to_timestamp(F.concat(digits, F.substring(F.lit("00000101000000"), F.length(digits) + 1, F.lit(14))), F.lit("yyyyMMddHHmmss"))

    # A month that is too short for its day still counts.
    return F.when(lead != "", F.coalesce(time(lead), time(F.substring(lead, 1, 6))))


def to_warc(captures: DataFrame, keep: Column) -> DataFrame:
    """WARC records of ARC captures.

    What did not come by HTTP, such as a ``dns:`` answer, or has no HTTP header becomes a
    resource of its own content type.  A date that can't be read gives way to the file's.

    Of the captures with one payload, that with the largest ``keep`` is the response
    and the others revisit it; ties go to the later place in the archive.  Identifiers
    follow from a capture's place, so a second conversion gives the same ones."""
    place = F.md5(F.concat_ws(" ", "file", "offset", "url", "date"))
    resource = (F.length("head") == 0) & ((F.length("payload") > 0) | ~F.col("url").rlike("(?i)^https?:"))
    captured = F.coalesce(arc_time(F.col("date")), arc_time(F.col("filed")), F.timestamp_seconds(F.lit(0)))
    made = captures.select(
        resource.alias("resource"), F.when(resource, F.col("type")).otherwise("application/http;msgtype=response").alias("content_type"), "url", "head", "payload", base32_sha1(F.col("payload")).alias("digest"), keep.alias("keep"),
        F.regexp_replace(place, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "urn:uuid:$1-$2-3$3-a$4-$5").alias("record_id"),
        F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"))
    first = made.groupBy(F.col("digest").alias("_digest")).agg(F.max(F.when(~F.col("resource"), F.struct("keep", "record_id", "url", "captured"))).alias("first"))
    made = made.join(first, F.col("digest") == F.col("_digest"))
    revisit = ~F.col("resource") & (F.col("record_id") != F.col("first.record_id"))
    return made.select(
        "record_id", F.when(revisit, "revisit").when(F.col("resource"), "resource").otherwise("response").alias("record_type"), "content_type", "url", "captured", "digest",
        F.when(revisit, F.col("first.record_id")).alias("refers_to"), F.when(revisit, F.col("first.url")).alias("refers_url"),
        F.when(revisit, F.col("first.captured")).alias("refers_date"),
        F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload")).alias("block"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzip WARC 1.1 files, one per partition, by Spark's text writer.
    A revisit holds the HTTP header only."""
    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    profile = F.when(F.col("refers_to").isNotNull(), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = reduce(F.concat, [
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("captured")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Block-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("block")))), line("WARC-Profile", profile),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", F.col("refers_url")), line("WARC-Refers-To-Date", F.col("refers_date")),
        line("Content-Type", F.col("content_type")), line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n")])
    records.select(F.concat(head, F.col("block").cast("string")).alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record, by declared lengths."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        head = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(head["content-length"])
        yield head, content[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under ``path``, plain or gzip.  Each file is read
    whole by one task."""
    ship_package(spark)
    schema = "record_id string, record_type string, url string, captured string, digest string, refers_to string, head binary, payload binary"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for head, block in warc_records(_plain(content.as_py())):
                    refers = head.get("warc-refers-to")
                    rows.append((head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-target-uri"), head.get("warc-date"),
                                 head.get("warc-payload-digest", "").removeprefix("sha1:"), refers and refers.strip("<>"), *_http(block)))
                    if len(rows) == 500:
                        yield _batch(rows, schema)
                        rows = []
                if rows:
                    yield _batch(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def convert(spark: SparkSession, arc_path: str, warc_path: str, keep: Column) -> None:
    """Write the captures of all ARC files under ``arc_path`` as WARC files."""
    write_warc(to_warc(read_arc(spark, arc_path), keep), warc_path)


def http_field(name: str) -> Column:
    """A number from a record's HTTP header."""
    return F.regexp_extract(F.col("head").cast("string"), rf"\r\n{name}: (\d+)\r\n", 1).cast("long")


def payload_index(spark: SparkSession, path: str, key: Column) -> DataFrame:
    """Rows (key, payload_bytes, payload_digest, record_type, refers_to) of all WARC records
    under ``path``; ``key`` names a record by its columns, and refers_to is the key of the
    response that a revisit repeats, null where that is not among the records.

    A revisit doesn't hold its payload, so the HTTP header tells the length.  The archives
    are read once.  Pages that are null or empty have a payload of 0 bytes, repeated rows
    are records of their own, and no files give no rows."""
    records = cut_lineage(read_warc(spark, path).select(
        key.alias("key"), F.when(F.col("record_type") == "revisit", http_field("Content-Length")).otherwise(
            F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", "record_id", "refers_to"))
    kept = records.where("record_type = 'response'").select(F.col("record_id").alias("_id"), F.col("key").alias("_key"))
    revisits = records.where("record_type = 'revisit'").join(kept, F.col("refers_to") == F.col("_id"), "left")
    columns = ["key", "payload_bytes", "payload_digest", "record_type"]
    return records.where("record_type != 'revisit'").select(*columns, F.lit(None).cast(records.schema["key"].dataType).alias("refers_to")).unionByName(
        revisits.select(*columns, F.col("_key").alias("refers_to")))
