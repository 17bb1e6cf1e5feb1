"""Removal of runs of lines that earlier text already has, found by winnowing.

Every window of ``lines`` consecutive lines has its smallest line hash as a
fingerprint, so any repeated run of that length shares one with its earlier copy.
Fingerprints meet by value (``repeats``), the lines around them are compared on
both sides, and matching windows that overlap grow into one run.  Later runs go.

Fewer lines count as a run if they hold many words, such as a long paragraph or a
document of one line.  Each such window is its own fingerprint."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.repeats import (Runs, deal_runs, fetch_texts, search_texts, settle_copies, union_ranges, unpack_range,
                                whole_keys, with_ranges)
from quarry.llm.rolling import Units, line_units, merged, prefix_sums, span_hashes, words_before
from quarry.session import ship_package
from quarry.sources.tables import table_path

#: Bytes of text whose lines are compared at once.
COMPARED_BYTES = 1 << 24
#: Words that make a run of fewer lines.
MANY_WORDS = 50


def _wordy_windows(lines: int, words: int):
    """Per slice: windows of fewer than ``lines`` lines with at least ``words`` words."""

    def windows(data: np.ndarray, units: Units) -> Runs:
        before, sums = words_before(data, units), prefix_sums(units.codes)
        sizes = np.concatenate(([0], np.cumsum(units.ends - units.starts)))
        doc = np.searchsorted(units.limits, np.arange(len(units.codes)), side="right")
        found = [(np.zeros(0, dtype=np.int64),) * 4]
        for n in range(1, min(lines, len(doc) + 1)):
            start = np.flatnonzero((before[n:] - before[:-n] >= words) & (doc[n - 1:] == doc[:len(doc) - n + 1]))
            stop = start + n
            digest = (before[stop] - before[start]) << 32 | (sizes[stop] - sizes[start])
            found.append((start, stop, span_hashes(sums, start, stop).view(np.int64), digest))
        return tuple(np.concatenate(c) for c in zip(*found))

    return windows


def _later_windows(lines: int):
    """Per bucket: line ranges of all windows but the first of equal ones."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("doc_id", "ascending"), ("range", "ascending")])
        keys, docs, ranges = (table.column(c).to_numpy() for c in ("key", "doc_id", "range"))
        texts = table.column("text").to_pylist()
        begin, _ = unpack_range(ranges)
        found = [(docs[:0], begin[:0], begin[:0])]
        for part in whole_keys(keys, np.array([len(t) for t in texts], dtype=np.int64), COMPARED_BYTES):
            sizes = np.array([len(t) for t in texts[part]])
            units = line_units(np.frombuffer(b"".join(texts[part]), dtype=np.uint8), np.concatenate(([0], np.cumsum(sizes))))
            count = np.maximum(np.diff(units.limits) - lines + 1, 0)
            text = np.repeat(np.arange(len(count)), count)
            offset = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            at = units.limits[text] + offset
            window = span_hashes(prefix_sums(units.codes), at, at + lines)
            doc, start = docs[part][text], begin[part][text] + offset
            order = np.lexsort((start, doc, window))
            window, doc, start = window[order], doc[order], start[order]
            first = np.flatnonzero(np.concatenate(([True], window[1:] != window[:-1])))
            first = np.repeat(first, np.diff(np.concatenate((first, [len(window)]))))
            later = (doc != doc[first]) | (start != start[first])
            found.append((doc[later], start[later], start[later] + lines))
        return union_ranges(found)

    return search


def mark_repeated_lines(docs: DataFrame, lines: int = 3, words: int = MANY_WORDS) -> DataFrame:
    """``docs`` with a column ``_ranges`` of packed ranges of lines, blank lines not
    counted, that lie in a run which also starts earlier.  A run has at least ``lines``
    lines or at least ``words`` words.

    Null texts and shorter texts have none.  Rows without an id take no part; rows that
    repeat an id count as one document."""
    ship_package(docs.sparkSession)
    runs = settle_copies(deal_runs(docs, line_units, lines, 1, True, _wordy_windows(lines, words)), True)
    found = search_texts(fetch_texts(docs, runs, line_units, lines, True), _later_windows(lines), True)
    return with_ranges(docs, runs.where(F.col("key").isNull()), found)


def kept_lines(text: bytes, packed: list[int]) -> tuple[bytes, int, int]:
    """The text without the ranged lines, its number of lines, and how many went.
    A line goes with everything up to the next line that isn't blank."""
    units = line_units(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
    starts, ends = merged(*unpack_range(np.array(packed, dtype=np.int64)))
    n = len(units.starts)
    inside = starts < n
    starts, ends = starts[inside], np.minimum(ends[inside], n)
    edges = np.concatenate((units.starts, [len(text)]))
    kept, at = [], 0
    for start, end in zip(edges[starts].tolist(), edges[ends].tolist()):
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), n, int((ends - starts).sum())


def drop_repeated_lines(docs: DataFrame, lines: int = 3, words: int = MANY_WORDS) -> DataFrame:
    """``docs`` with later repeated runs of lines cut out of ``text``, and two columns
    n_lines and n_removed.  Documents without such runs keep their text as it is;
    null stays null and has no lines."""
    marked = mark_repeated_lines(docs, lines, words)
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines_in, gone = [], [], []
            for text, packed in zip(batch.column("text").cast(pa.binary()), batch.column("_ranges")):
                text, n, removed = text.as_py(), 0, 0
                if text is not None:
                    kept, n, removed = kept_lines(text, packed.as_py() or [])
                    text = kept.decode("utf-8", "replace")
                texts.append(text)
                lines_in.append(n)
                gone.append(removed)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines_in, pa.int64()), pa.array(gone, pa.int64())],
                                             [*names, "n_lines", "n_removed"])

    schema = docs.select(*names).withColumns({"n_lines": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return marked.select(*names, "_ranges").mapInArrow(cut, schema)


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines that aren't blank, how many lie in runs of three lines
    or 50 words that also start earlier, and the SHA-256 of the remaining text."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
