"""Shared steps for removing text that an earlier document already has.

A window of fixed length (bytes or words) is repeated when the same window also
starts earlier.  Comparing all windows with each other is out of the question, so
documents are cut into short runs of windows that share an anchor (``rolling``):
equal windows always have equal anchor keys, and Spark deals runs out by key.

1. ``deal_runs``: every run's key and digest, packed per target bucket.
2. ``settle_copies``: within a bucket, runs whose key occurs once are done; a run
   identical to an earlier run is a later copy.  What is left are the first
   holders of differing texts with one key.
3. The caller fetches the texts of those (``fetch_texts``) and lets its index
   decide, bucket by bucket, which of their windows are repeated (``search_texts``).
   An anchor inside a very common passage meets many different surroundings, and an
   index over all of them would grow with the table.  Such runs are cut into single
   windows, each with a key of its own, and equal windows are settled like equal runs.
4. ``with_ranges`` brings all repeated ranges back to their documents.

Copies inside one batch of rows are settled before the shuffle, so a passage that
a third of all documents share reaches a bucket once per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rolling import Units, anchored_runs, merged, prefix_sums, span_hashes, text_slices
from quarry.session import scratch_path

Unit = Callable[[np.ndarray, np.ndarray], Units]
#: First unit, end, key and digest of each run.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
_LISTS = ("keys", "digests", "docs", "ranges", "copy_docs", "copy_ranges")
_FOUND = pa.schema([("doc_id", pa.int64()), ("range", pa.int64())])
_RUNS = "bucket int, " + ", ".join(f"{name} array<bigint>" for name in _LISTS)
#: Differing texts from which on the runs of a key are dealt out window by window.
CROWD = 400
#: Windows of such runs that are settled together before the shuffle.
_PACK_WINDOWS = 1 << 20
#: Bytes of text whose runs are packed together.
_PACK_BYTES = 64 << 20


def pack_range(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A range of units in one long; ranges sort by their start."""
    return (start.astype(np.int64) << 32) | end.astype(np.int64)


def unpack_range(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> 32, packed & 0xFFFFFFFF


def buckets_for(df: DataFrame) -> int:
    """Buckets follow the session's shuffle partitions, which follow the data."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _later_copies(keys: np.ndarray, digests: np.ndarray, docs: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal runs together, earliest first, and the position of
    each run's earliest holder in that order."""
    order = np.lexsort((ranges, docs, digests, keys))
    k, d = keys[order], digests[order]
    first = np.concatenate(([True], (k[1:] != k[:-1]) | (d[1:] != d[:-1]))) if len(k) else np.zeros(0, bool)
    return order, np.flatnonzero(first)[np.cumsum(first) - 1] if len(k) else order


def _lists(bucket: np.ndarray, n: int, columns: list[np.ndarray]) -> list[pa.Array]:
    order = np.argsort(bucket, kind="stable")
    offsets = pa.array(np.searchsorted(bucket[order], np.arange(n + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns]


def deal_runs(docs: DataFrame, unit: Unit, window: int, gram: int, same_document: bool,
              also: Callable[[np.ndarray, Units], Runs] | None = None) -> DataFrame:
    """One row per batch and bucket with the runs of that batch's documents.
    ``same_document``: whether an earlier holder in the same document counts.  ``also``
    gives further runs of a slice, which are repeated only as a whole."""
    n = buckets_for(docs)

    def pack(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        keys, digests, ids, ranges = (np.concatenate(c) for c in zip(*found))
        order, first = _later_copies(keys, digests, ids, ranges)
        keys, digests, ids, ranges = keys[order], digests[order], ids[order], ranges[order]
        # The same document and place can only come twice from a repeated row.
        copy = (ids != ids[first]) | ((ranges != ranges[first]) & same_document)
        lists = _lists(keys[~copy] % n, n, [c[~copy] for c in (keys, digests, ids, ranges)])
        lists += _lists((ids[copy] * 31 + (ranges[copy] >> 32)) % n, n, [ids[copy], ranges[copy]])
        return pa.RecordBatch.from_arrays([pa.array(np.arange(n, dtype=np.int32)), *lists], ["bucket", *_LISTS])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, bounds in text_slices(batch.column(1)):
                units = unit(data, bounds)
                start, stop, key = anchored_runs(units.codes, units.limits, window, gram)
                digest = span_hashes(prefix_sums(units.codes), start, stop).view(np.int64)
                if also:
                    start, stop, key, digest = (np.concatenate(c) for c in zip((start, stop, key, digest), also(data, units)))
                doc = np.searchsorted(units.limits, start, side="right") - 1
                base = units.limits[doc]
                found.append([key, digest, ids[row:end][doc].astype(np.int64), pack_range(start - base, stop - base)])
                held += len(data)
                if held >= _PACK_BYTES:
                    yield pack(found)
                    found, held = [], 0
        if found:
            yield pack(found)

    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(deal, _RUNS).where(
        (F.size("keys") > 0) | (F.size("copy_docs") > 0))


def settle_copies(runs: DataFrame, same_document: bool) -> DataFrame:
    """Rows (doc_id, range, key, crowded): repeated ranges have no key; runs that still
    need their texts compared have one.  ``same_document``: whether an earlier holder in
    the same document counts.  The rows are written to the shared folder, where
    both later readers and retried tasks find the same ones."""

    limit = CROWD

    def settle(table: pa.Table) -> pa.Table:
        keys, digests, docs, ranges, copy_docs, copy_ranges = (
            table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in _LISTS)
        order, first = _later_copies(keys, digests, docs, ranges)
        keys, digests, docs, ranges = keys[order], digests[order], docs[order], ranges[order]
        copy = (docs != docs[first]) | ((ranges != ranges[first]) & same_document)
        group = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])) if len(keys) else np.zeros(1, int)
        texts = np.add.reduceat(np.arange(len(keys)) == first, group[:-1]) if len(keys) else group[:0]
        open_ = ~copy & np.repeat(texts > 1, np.diff(group))
        pick = np.flatnonzero(copy | open_)
        key = pa.array(keys[pick], mask=copy[pick])
        crowded = np.repeat(texts > limit, np.diff(group))[pick]
        out = pa.table({"doc_id": docs[pick], "range": ranges[pick], "key": key, "crowded": crowded})
        late = pa.table({"doc_id": copy_docs, "range": copy_ranges, "key": pa.nulls(len(copy_docs), pa.int64()),
                         "crowded": np.zeros(len(copy_docs), dtype=bool)})
        return pa.concat_tables([out, late])

    spark = runs.sparkSession
    path = scratch_path(spark, "repeated-runs")
    runs.groupBy("bucket").applyInArrow(settle, "doc_id long, range long, key long, crowded boolean").write.parquet(path)
    return spark.read.parquet(path)


def whole_keys(keys: np.ndarray, sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows sorted by key into parts of up to ``limit`` units.  No key is split,
    so a part with a single key may be larger."""
    edges = np.concatenate((np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
    filled = np.concatenate(([0], np.cumsum(sizes)))
    row = 0
    while row < len(keys):
        fits = np.searchsorted(filled, filled[row] + limit, side="right") - 1
        end = int(edges[max(np.searchsorted(edges, fits, side="right") - 1, np.searchsorted(edges, row, side="right"))])
        yield slice(row, end)
        row = end


def union_ranges(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    """Rows (doc_id, range) for the union of each document's (id, start, end) ranges."""
    doc, start, end = (np.concatenate(c) for c in zip(*found))
    ids, doc = np.unique(doc, return_inverse=True)
    start, end = merged((doc << 32) + start, (doc << 32) + end)
    return pa.table({"doc_id": ids[start >> 32], "range": pack_range(start & 0xFFFFFFFF, end & 0xFFFFFFFF)})


def _split_copies(windows: list[np.ndarray], same_document: bool) -> tuple[list[np.ndarray], pa.Table]:
    """From (key, anchor, doc_id, range) of windows: the first holders among them, and
    rows (doc_id, range) for all later ones."""
    order, first = _later_copies(*windows)
    windows = [c[order] for c in windows]
    _, _, docs, ranges = windows
    copy = (docs != docs[first]) | ((ranges != ranges[first]) & same_document)
    return [c[~copy] for c in windows], union_ranges([(docs[copy], *unpack_range(ranges[copy]))])


def fetch_texts(docs: DataFrame, runs: DataFrame, unit: Unit, window: int, same_document: bool) -> DataFrame:
    """Rows (bucket, key, anchor, doc_id, range, text) for the runs that have a key.

    Runs of a crowded key come as single windows without text; ``anchor`` is the key they
    had.  Windows that repeat one of the same task have no key either."""
    n = buckets_for(docs)
    names = ["bucket", "key", "anchor", "doc_id", "range", "text"]

    def windows_of(texts: list[bytes], at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, key and range of every window of texts that begin at unit ``at``."""
        units = unit(np.frombuffer(b"".join(texts), dtype=np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts]))))
        start, stop, key = anchored_runs(units.codes, units.limits, window, window)
        owner = np.searchsorted(units.limits, start, side="right") - 1
        move = at[owner] - units.limits[owner]
        return owner, key, pack_range(start + move, stop + move)

    def pack(windows: list[list[np.ndarray]]) -> pa.RecordBatch:
        (key, anchor, doc, packed), late = _split_copies([np.concatenate(c) for c in zip(*windows)], same_document)
        late_doc, late_range = (late.column(c).to_numpy() for c in ("doc_id", "range"))
        none = pa.nulls(len(late_doc), pa.int64())
        bucket = np.concatenate((key % n, (late_doc * 31 + (late_range >> 32)) % n)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket), pa.concat_arrays([pa.array(key), none]), pa.concat_arrays([pa.array(anchor), none]),
             pa.array(np.concatenate((doc, late_doc))), pa.array(np.concatenate((packed, late_range))),
             pa.nulls(len(bucket), pa.binary())], names)

    wanted = (runs.where(F.col("key").isNotNull()).groupBy(F.col("doc_id").alias("_id"))
              .agg(F.collect_list("range").alias("_ranges"), F.collect_list("key").alias("_keys"), F.collect_list("crowded").alias("_crowded")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, held = [], 0
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for row, end, data, bounds in text_slices(texts):
                units, buffer = unit(data, bounds), data.tobytes()
                ranges, keys = batch.column(2).slice(row, end - row), batch.column(3).slice(row, end - row)
                doc = np.repeat(np.arange(end - row), ranges.value_lengths().to_numpy(zero_copy_only=False))
                packed, key = ranges.flatten().to_numpy(), keys.flatten().to_numpy()
                crowded = batch.column(4).slice(row, end - row).flatten().to_numpy(zero_copy_only=False)
                start, stop = unpack_range(packed)
                # A repeated id whose texts differ can ask for more than this text has.
                fits = units.limits[doc] + stop <= units.limits[doc + 1]
                doc, packed, key, start, stop, crowded = (x[fits] for x in (doc, packed, key, start, stop, crowded))
                first, last = units.starts[units.limits[doc] + start], units.ends[units.limits[doc] + stop - 1]
                text = [buffer[a:b] for a, b in zip(first.tolist(), last.tolist())]
                owners = ids.slice(row, end - row).to_numpy(zero_copy_only=False).astype(np.int64)[doc]
                if crowded.any():
                    many, plain = np.flatnonzero(crowded), np.flatnonzero(~crowded)
                    owner, new_key, new_range = windows_of([text[i] for i in many], start[many])
                    windows.append([new_key, key[many][owner], owners[many][owner], new_range])
                    held += len(new_key)
                    if held >= _PACK_WINDOWS:
                        yield pack(windows)
                        windows, held = [], 0
                    owners, key, packed, text = owners[plain], key[plain], packed[plain], [text[i] for i in plain]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((key % n).astype(np.int32)), pa.array(key), pa.nulls(len(key), pa.int64()), pa.array(owners),
                     pa.array(packed), pa.array(text, pa.binary())], names)
        if windows:
            yield pack(windows)

    return (docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "_ranges", "_keys", "_crowded")
            .mapInArrow(cut, "bucket int, key long, anchor long, doc_id long, range long, text binary"))


def search_texts(texts: DataFrame, search: Callable[[pa.Table], pa.Table], same_document: bool) -> DataFrame:
    """Rows (doc_id, range) of all repeated ranges among ``fetch_texts``: ``search`` finds
    them in a bucket's texts, and equal single windows are settled here."""

    def find(table: pa.Table) -> pa.Table:
        bare, keyed = table.column("text").is_null(), table.column("key").is_valid()
        windows = table.filter(pc.and_(bare, keyed))
        _, late = _split_copies([windows.column(c).to_numpy() for c in ("key", "anchor", "doc_id", "range")], same_document)
        known = table.filter(pc.invert(keyed)).select(["doc_id", "range"])
        return pa.concat_tables([t.cast(_FOUND) for t in (search(table.filter(pc.invert(bare))), late, known)])

    return texts.groupBy("bucket").applyInArrow(find, "doc_id long, range long")


def with_ranges(docs: DataFrame, *found: DataFrame) -> DataFrame:
    """``docs`` with a column ``_ranges``: the packed ranges found for each document."""
    ranges = found[0].select("doc_id", "range")
    for more in found[1:]:
        ranges = ranges.unionByName(more.select("doc_id", "range"))
    ranges = ranges.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("range").alias("_ranges"))
    return docs.join(ranges, F.col("doc_id") == F.col("_id"), "left").drop("_id")
