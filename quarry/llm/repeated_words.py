"""FM-index removal of word sequences that another document already has.

A word goes when it lies in a window of ``window`` words that also occurs in a
document with a smaller id.  Documents are cut into runs that share an anchor and
dealt out by it (``repeats``).  Each bucket is a shard: an index over its
texts, against which the same texts are streamed.  Backward search gives each
text's matching statistics, and matches of at least ``window`` words with a smaller
document are the ranges to remove."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.fm_index import FMIndex
from quarry.llm.repeats import (deal_runs, fetch_texts, search_texts, settle_copies, union_ranges, unpack_range,
                                whole_keys, with_ranges)
from quarry.llm.rolling import merged, word_units
from quarry.session import ship_package
from quarry.sources.tables import table_path

#: Bytes of text in one index.
INDEX_BYTES = 1 << 22


def _matches(window: int, index_bytes: int):
    """Per bucket: word ranges that match a document with a smaller id."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("doc_id", "ascending"), ("range", "ascending")])
        keys, docs, ranges = (table.column(c).to_numpy() for c in ("key", "doc_id", "range"))
        texts = table.column("text").to_pylist()
        begin, _ = unpack_range(ranges)
        found = [(docs[:0], begin[:0], begin[:0])]
        for part in whole_keys(keys, np.array([len(t) for t in texts], dtype=np.int64), index_bytes):
            sizes = np.array([len(t) for t in texts[part]])
            units = word_units(np.frombuffer(b"".join(texts[part]), dtype=np.uint8), np.concatenate(([0], np.cumsum(sizes))))
            words = np.unique(units.codes, return_inverse=True)[1] + 1
            owners = np.unique(docs[part], return_inverse=True)[1]
            count = np.diff(units.limits)
            text, start, end = FMIndex(words, count, owners).matching_statistics(
                words, units.limits[:-1], count, owners, window)
            found.append((docs[part][text], begin[part][text] + start, begin[part][text] + end))
        return union_ranges(found)

    return search


def mark_repeated_words(docs: DataFrame, window: int = 50, gram: int | None = None,
                        index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``docs`` with a column ``_ranges`` of packed word ranges that repeat a document
    with a smaller id.

    Words are runs of bytes other than ASCII white space.  Null texts and texts
    shorter than the window have no ranges.  Rows without an id take no part; rows
    that repeat an id count as one document.  ``gram`` is the anchor length in words
    (a third of the window by default)."""
    ship_package(docs.sparkSession)
    gram = gram or max(1, window // 3)
    runs = settle_copies(deal_runs(docs, word_units, window, gram, False), False)
    found = search_texts(fetch_texts(docs, runs, word_units, window, False), _matches(window, index_bytes), False)
    return with_ranges(docs, runs.where(F.col("key").isNull()), found)


def kept_words(text: bytes | None, packed: list[int] | None) -> tuple[bytes, int, int]:
    """The words outside the packed ranges joined by single spaces, the number of
    words of the text and the number removed."""
    words = (text or b"").split()
    if not packed:
        return b" ".join(words), len(words), 0
    starts, ends = merged(*unpack_range(np.array(packed, dtype=np.int64)))
    starts, ends = np.minimum(starts, len(words)), np.minimum(ends, len(words))
    kept, at = [], 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        kept += words[at:start]
        at = end
    return b" ".join(kept + words[at:]), len(words), int((ends - starts).sum())


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside 50-word windows that also occur in a
    document with a smaller id, and the SHA-256 of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ranges = batch.column("text").cast(pa.binary()), batch.column("_ranges")
            rows = [kept_words(text.as_py(), packed.as_py()) for text, packed in zip(texts, ranges)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64()),
                 pa.array([hashlib.sha256(r[0]).hexdigest() for r in rows], pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return mark_repeated_words(docs).select("doc_id", "text", "_ranges").mapInArrow(
        report, "doc_id long, n_words long, n_removed long, kept_sha256 string")
