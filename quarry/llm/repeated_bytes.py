"""Suffix-array removal of byte strings that an earlier document already has.

A byte goes when it lies in a string of ``length`` bytes that also starts earlier:
in a document with a smaller id, or earlier in the same one.  Documents are cut
into runs that share an anchor, identical runs collapse into their first holder
(``repeats``), and within each bucket an enhanced suffix array over the texts that
differ yields the maximal repeats with all their occurrences.  All but the first
occurrence of each repeat go."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.repeats import (deal_runs, fetch_texts, search_texts, settle_copies, union_ranges, unpack_range,
                                whole_keys, with_ranges)
from quarry.llm.rolling import byte_units, merged
from quarry.llm.suffixes import maximal_repeats
from quarry.session import ship_package
from quarry.sources.tables import table_path

#: Bytes of text in one suffix array.
ARRAY_BYTES = 1 << 21


def _later_occurrences(length: int, array_bytes: int):
    """Per bucket: ranges of all occurrences but the first of every maximal repeat."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("doc_id", "ascending"), ("range", "ascending")])
        keys, docs, ranges = (table.column(c).to_numpy() for c in ("key", "doc_id", "range"))
        texts = table.column("text").to_pylist()
        begin, _ = unpack_range(ranges)
        found = [(docs[:0], begin[:0], begin[:0])]
        for part in whole_keys(keys, np.array([len(t) for t in texts], dtype=np.int64), array_bytes):
            group, text, offset, size = maximal_repeats(texts[part], length)
            if len(group):
                doc, start = docs[part][text], begin[part][text] + offset
                order = np.lexsort((start, doc, group))
                group, doc, start, size = group[order], doc[order], start[order], size[order]
                first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
                first = np.repeat(first, np.diff(np.concatenate((first, [len(group)]))))
                later = (doc != doc[first]) | (start != start[first])
                found.append((doc[later], start[later], (start + size)[later]))
        return union_ranges(found)  # nested repeats overlap

    return search


def mark_repeated_bytes(docs: DataFrame, length: int = 100, gram: int | None = None,
                        array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """``docs`` with a column ``_ranges`` of packed byte ranges that repeat earlier text.

    Null and short texts have none.  Rows without an id take no part.  Rows that
    repeat an id count as one document, so exact repeats of a row keep what the row
    keeps.  ``gram`` is the anchor length (a third of ``length`` by default)."""
    ship_package(docs.sparkSession)
    gram = gram or max(1, length // 3)
    runs = settle_copies(deal_runs(docs, byte_units, length, gram, True), True)
    texts = fetch_texts(docs, runs, byte_units, length, True)
    found = search_texts(texts, _later_occurrences(length, array_bytes), True)
    return with_ranges(docs, runs.where(F.col("key").isNull()), found)


def kept_parts(text: bytes, packed: np.ndarray) -> tuple[bytes, int, int]:
    """The bytes outside the packed ranges, how many went, and in how many stretches."""
    starts, ends = unpack_range(packed)
    inside = starts < len(text)
    starts, ends = merged(starts[inside], np.minimum(ends[inside], len(text)))
    cuts = np.stack((np.concatenate(([0], ends)), np.concatenate((starts, [len(text)]))), axis=1)
    return b"".join([text[a:b] for a, b in cuts.tolist()]), int((ends - starts).sum()), len(starts)


def _each_kept(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int, tuple[bytes, int, int]]]:
    """(text, row, kept parts) of every document of a batch."""
    offsets, values = batch.column("_ranges"), np.zeros(0, dtype=np.int64)
    values = offsets.values.to_numpy() if len(offsets.values) else values
    bounds = offsets.offsets.to_numpy()
    missing = offsets.is_null().to_numpy(zero_copy_only=False)
    for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
        text = text or b""
        packed = values[:0] if missing[i] else values[bounds[i]:bounds[i + 1]]
        yield text, i, (kept_parts(text, packed) if len(packed) else (text, 0, 0))


def drop_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with repeated byte strings cut out of ``text``, and a column n_removed with
    the number of bytes cut; other columns stay.

    A character that loses some of its bytes goes whole.  Null stays null.  ``docs``
    is read more than once and should come from a table."""
    names = [c for c in docs.columns if c != "n_removed"]
    marked = mark_repeated_bytes(docs.select(names), length)
    schema = docs.select(names).withColumn("n_removed", F.lit(0).cast("long")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [cut for _, _, cut in _each_kept(batch)]
            absent = batch.column("text").is_null().to_numpy(zero_copy_only=False)
            kept = np.array([c[0].decode("utf-8", "ignore") for c in cuts], dtype=object)
            columns = [pa.array(kept, pa.string(), mask=absent) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([c[1] for c in cuts], pa.int64())], [*names, "n_removed"])

    return marked.mapInArrow(cut, schema)


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, those inside 100-byte strings that also start earlier
    (n_removed, in n_spans stretches), and the SHA-256 of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(text), removed, spans, hashlib.sha256(kept).hexdigest())
                    for text, _, (kept, removed, spans) in _each_kept(batch)]
            columns = [list(c) for c in zip(*rows)] or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()]))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return mark_repeated_bytes(docs).select("doc_id", "text", "_ranges").mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
