"""Near duplicates by word shingles: MinHash bands find candidates, odd sketches screen
them, and the full shingle sets decide.

A document's MinHash values are folded into a bitmap of parities: each value flips one
bit.  Two bitmaps then differ in about as many bits as the documents have different
MinHash values, so a bit count over their XOR estimates high similarities closely from
64 bytes a document.

Equal sets are one row from the start.  Members of a band bucket are screened in blocks
of bounded size; documents that the screen connects form a family, and the members of a
family are compared exactly, in blocks again.  Both steps return a spanning forest of
what they find, so a crowd of near copies gives links in proportion to its size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.rolling import mix, prefix_sums, span_hashes, text_slices, word_units
from quarry.session import scratch_path, ship_package
from quarry.sources.tables import table_path

#: MinHash values: all go into the sketch, the first BANDS x ROWS also into the bands.
#: At a similarity of 0.8 all bands miss a pair in 1 of 20 million cases.
SAMPLES, BANDS, ROWS = 256, 32, 4
SKETCH_BITS = 512
#: Standard deviations that the screen allows an estimate to fall short.
SLACK = 5.0
#: Rows of a group that are compared with each other at once, at most about twice.
BLOCK_ROWS = 512
#: Bits of the map that tells which texts are read again: 16 MB with their places.
MARKS = 1 << 26
_HASH_BITS = 56
_MULTIPLIERS = np.random.default_rng(20250111).integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingles of slices of texts: 56-bit hashes, sorted within each text, and
    the n+1 limits of the texts.  A-Z count as lower case; a text of fewer words is one
    shingle."""
    for row in range(0, len(texts), 250):
        for _, _, data, bounds in text_slices(texts.slice(row, 250)):
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
            units = word_units(data, bounds)
            count = np.diff(units.limits)
            size = np.minimum(count, words)
            n = np.where(count > 0, count - size + 1, 0)
            owner = np.repeat(np.arange(len(n)), n)
            starts = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + units.limits[:-1][owner]
            hashes = span_hashes(prefix_sums(units.codes), starts, starts + size[owner])
            coded = np.unique(owner.astype(np.uint64) << np.uint64(_HASH_BITS) | hashes >> np.uint64(64 - _HASH_BITS))
            limits = np.searchsorted(coded, np.arange(len(n), dtype=np.uint64) << np.uint64(_HASH_BITS))
            yield coded & np.uint64((1 << _HASH_BITS) - 1), np.append(limits, len(coded))


def signatures(hashes: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (texts x BANDS) and odd sketches (texts x SKETCH_BITS / 64) of non-empty sets."""
    codes, starts = mix(hashes + np.uint64(1)), limits[:-1]
    least = np.stack([np.minimum.reduceat(codes * m, starts) for m in _MULTIPLIERS])
    place = np.arange(SAMPLES, dtype=np.uint64)[:, None]
    keys = np.zeros((BANDS, len(starts)), dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[i:BANDS * ROWS:ROWS])
    keys = mix(keys + place[:BANDS])
    bits = (mix(least + place) >> np.uint64(40)).astype(np.int64) % SKETCH_BITS
    flips = np.bincount((np.arange(len(starts)) * SKETCH_BITS + bits).ravel(), minlength=len(starts) * SKETCH_BITS)
    sketches = np.packbits((flips & 1).astype(np.uint8).reshape(len(starts), SKETCH_BITS), axis=1, bitorder="little")
    return keys.T, sketches.view("<u8")


def most_different_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of this similarity differ at most, up to a
    chance of about one in a few million."""
    apart = SAMPLES * (1 - similarity)
    spread = math.sqrt(apart * similarity)
    flips = 2 * (apart + SLACK * spread)
    return math.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips) + math.sqrt(SLACK * flips))


def _lists(rows: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(rows).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), flat)


def with_sketch(docs: DataFrame, words: int) -> DataFrame:
    """Rows (doc_id, n_shingles, digest, bands, sketch).  Texts without words have no
    shingles and null in the other columns."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, limits in shingle_sets(batch.column(1), words):
                n = np.diff(limits)
                held = np.flatnonzero(n)
                at = pa.array(np.where(n > 0, np.cumsum(n > 0) - 1, 0), mask=n == 0)
                digests, bands, sketches = [], np.zeros((0, BANDS), np.uint64), np.zeros((0, SKETCH_BITS // 64), np.uint64)
                if len(held):
                    digests = [xxhash.xxh3_128_digest(hashes[limits[i]:limits[i + 1]].tobytes()) for i in held]
                    bands, sketches = signatures(hashes, np.append(limits[held], len(hashes)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)), pa.array(n), pa.array(digests, pa.binary()).take(at),
                     _lists(bands).take(at), _lists(sketches).take(at)], ["doc_id", "n_shingles", "digest", "bands", "sketch"])
                row += len(n)

    return docs.select("doc_id", "text").mapInArrow(
        compute, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spanning_forest(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Edges (a, b) that connect all rows which the symmetric matrix ``near`` connects."""
    free, a, b = np.ones(len(near), dtype=bool), [], []
    for root in range(len(near)):
        reached = [root] if free[root] else []
        free[root] = False
        while reached:
            row = reached.pop()
            new = np.flatnonzero(near[row] & free)
            free[new] = False
            a += [row] * len(new)
            b += new.tolist()
            reached += new.tolist()
    return a, b


def sketches_near(table: pa.Table, similarity: float) -> np.ndarray:
    """Which rows' sizes and sketches allow the similarity."""
    n = table["n"].to_numpy()
    sketches = table["payload"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(n), -1)
    differing = np.zeros((len(n), len(n)), dtype=np.int32)
    for word in sketches.T:
        differing += np.bitwise_count(word[:, None] ^ word)
    return (np.minimum(n[:, None], n) >= (similarity - 1e-9) * np.maximum(n[:, None], n)) & (
        differing <= most_different_bits(similarity))


def sets_near(table: pa.Table, percent: int) -> np.ndarray:
    """Which rows' sets share ``percent`` per cent of their union or more, exactly."""
    sets = table["payload"].combine_chunks()
    n = np.diff(sets.offsets.to_numpy())
    shingles, column, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(n)), n), np.cumsum(times > 1) - 1
    owner, column = owner[times[column] > 1], common[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(n), len(n)), dtype=np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        holds = np.zeros((len(n), min(4096, int(column[-1]) + 1 - low)), dtype=np.float32)
        holds[owner[part], column[part] - low] = 1
        shared += holds @ holds.T
    return 100 * shared >= percent * (n[:, None] + n - shared)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal (key, i, j), which come one after another."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = np.stack([table[c].to_numpy() for c in ("key", "i", "j")])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        for start, end in zip(edges, edges[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(edges[-1])
    if rest is not None and len(rest):
        yield rest


def links_within(members: DataFrame, sets: DataFrame, near: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links (a, b) that connect the nodes of each key which ``near`` finds alike.

    ``members`` has the columns key and node, ``sets`` node, n and payload.  A key's rows
    are dealt into blocks, and each two blocks meet in one group, so no group grows with
    the key."""
    sizes = members.groupBy("key").agg(F.count("node").alias("size")).where("size > 1").select(
        "key", F.ceil(F.col("size") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = members.join(sizes, "key").withColumn("i", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or i != j").select(
        "key", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"), "node").join(sets, "node").select(
        "key", "i", "j", "node", "n", "payload")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches):
            a, b = spanning_forest(near(group))
            node = group["node"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    return dealt.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(find, "a long, b long")


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows (doc_id, text) whose id may be in ``ids`` (doc_id), without a shuffle of the texts.

    The ids' hashes are marked in a bitmap, which is broadcast: MARKS bits at most, however
    many ids there are.  When it fills up, more rows pass; none of ``ids`` is ever lost."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    marks = ids.select(word.alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {MARKS}) & 63 as int))").alias("mark"))
    marks = marks.groupBy("word").agg(F.bit_or("mark").alias("marks"))
    found = docs.select("doc_id", "text", word.alias("word"), bit.alias("bit")).join(F.broadcast(marks), "word")
    return found.where(F.expr("getbit(marks, bit) = 1")).select("doc_id", "text")


def with_shingles(docs: DataFrame, words: int) -> DataFrame:
    """Rows (node, n, payload): every document's distinct shingle hashes."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, limits in shingle_sets(batch.column(1), words):
                sets = pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(hashes.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array(np.diff(limits)), sets],
                                                 ["node", "n", "payload"])
                row += len(sets)

    return docs.select("doc_id", "text").mapInArrow(compute, "node long, n long, payload array<long>")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id): documents that are linked by steps of at least
    ``percent`` per cent similarity share the smallest doc_id among them.

    Texts that are null, empty or blank have no shingles and stand alone.  Repeated rows
    and equal sets fall into one group.  A row without an id has a null group unless an
    equal text has an id."""
    prints = _stored(with_sketch(docs, words), "sketches")
    firsts = prints.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = _stored(prints.join(firsts, "digest").where("doc_id = node").select(
        "node", F.col("n_shingles").alias("n"), "bands", F.col("sketch").alias("payload")), "distinct-sets")
    screened = links_within(nodes.select(F.explode("bands").alias("key"), "node"), nodes.drop("bands"),
                            lambda rows: sketches_near(rows, percent / 100))
    families = connected_components(screened).withColumnRenamed("component", "key")
    ids = families.select(F.col("node").alias("doc_id"))
    # An inner join, as Spark would run a semi join before the filter by the bitmap.
    sets = with_shingles(likely_among(docs, ids).join(ids, "doc_id"), words)
    links = links_within(families, sets, lambda rows: sets_near(rows, percent))
    groups = connected_components(links)
    found = firsts.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of four-word shingles and its group of near duplicates (80 % of
    the shingles in common), of which the smallest doc_id is kept."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    groups = near_duplicate_groups(docs, words=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
