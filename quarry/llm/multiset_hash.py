"""Homomorphic multiset fingerprints of documents.

A document is the multiset of its paragraphs (lines).  Every paragraph is hashed to
a wide vector, and the fingerprint is the sum of these vectors modulo a power of
two: the order of paragraphs does not matter, and a paragraph is inserted or deleted
by adding or subtracting its vector.  The vector has two parts: eight 64-bit lanes
from a cryptographic hash, which tell different multisets apart, and 256 32-bit
lanes that count signed word shingles, whose inner products estimate how much two
documents share."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rolling import prefix_sums, span_hashes, word_units
from quarry.session import ship_package
from quarry.sources.tables import table_path

EXACT, LANES, SHINGLE = 8, 256, 5


def fingerprints(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The two parts of each text's fingerprint, one row per text."""
    lines = [text.split(b"\n") for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(part) for part in lines])
    digests = b"".join([hashlib.blake2b(line, digest_size=8 * EXACT).digest() for part in lines for line in part])
    exact = np.zeros((len(texts), EXACT), dtype=np.uint64)
    np.add.at(exact, owner, np.frombuffer(digests, dtype="<u8").reshape(-1, EXACT))

    sizes = np.array([len(line) for part in lines for line in part], dtype=np.int64)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    units = word_units(np.frombuffer(b"".join([line for part in lines for line in part]), dtype=np.uint8), bounds)
    count = np.diff(units.limits)
    shingles = np.where(count == 0, 0, np.maximum(count - SHINGLE + 1, 1))  # a short paragraph is one shingle
    line = np.repeat(np.arange(len(count)), shingles)
    start = units.limits[line] + np.arange(len(line)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    hashes = span_hashes(prefix_sums(units.codes), start, np.minimum(start + SHINGLE, units.limits[line + 1]))
    lane = owner[line] * LANES + (hashes % np.uint64(LANES)).astype(np.int64)
    sign = 1.0 - 2.0 * (hashes >> np.uint64(63)).astype(np.float64)
    counted = np.bincount(lane, sign, minlength=len(texts) * LANES).astype(np.int64).reshape(-1, LANES)
    return exact, counted.astype(np.uint32)


def combine(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], sign: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Insert (sign 1) or delete (sign -1) the paragraphs of b in a."""
    return (a[0] + b[0], a[1] + b[1]) if sign > 0 else (a[0] - b[0], a[1] - b[1])


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of common shingles, from 0 to 1, row by row; 1 for equal
    fingerprints, and below 1 for different ones."""
    x, y = a[1].view(np.int32).astype(np.float64), b[1].view(np.int32).astype(np.float64)
    whole = (x * x).sum(axis=1) + (y * y).sum(axis=1)
    same = (a[0] == b[0]).all(axis=1)
    return np.where(same, 1.0, np.clip(2 * (x * y).sum(axis=1) / np.maximum(whole, 1), 0, 1 - 1e-6))


def encoded(prints: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Fingerprints as base64 text."""
    return [base64.b64encode(a.astype("<u8").tobytes() + b.astype("<u4").tobytes()).decode() for a, b in zip(*prints)]


def in_order(docs: DataFrame) -> DataFrame:
    """Rows (place, guest, doc_id, text) so that each document and the next one by id
    lie in the same place: ids are cut into places at quantiles, and the first document of
    each place is also the last guest of the place before it (of the last, for the first).
    Only the cut points and one id per place reach the driver."""
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    places = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / places for i in range(1, places)], 0.2 / places)
    at = Bucketizer(splits=[-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")], inputCol="id", outputCol="place")
    placed = at.transform(docs.withColumn("id", F.col("doc_id").cast("double"))).drop("id")
    firsts = [r[1] for r in sorted(placed.groupBy("place").agg(F.min("doc_id")).collect())]
    used = [r[0] for r in sorted(placed.select("place").distinct().collect())] if firsts else []
    hosts = spark.createDataFrame(list(zip(firsts, used[-1:] + used[:-1])), "first_id long, host double")
    own = F.struct(F.col("place"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("host").alias("place"), F.lit(True).alias("guest"))
    return (placed.join(F.broadcast(hosts), F.col("doc_id") == F.col("first_id"), "left")
            .withColumn("at", F.explode(F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, guest))))
            .select("at.place", "at.guest", "doc_id", "text")
            .repartition(places, "place").sortWithinPartitions("place", "guest", "doc_id", "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, in which the next document's start
    replaces the last half, and compare both and the next document with it.

    Null texts count as empty.  Documents without an id have no place in the order and
    are left out.  Rows that repeat an id follow each other."""
    ship_package(docs.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in batches:
            for row in range(0, len(batch), 64):
                part = batch.slice(row, 64)
                rows = [*([held] if held else []), *zip(*(c.to_pylist() for c in part.columns))]
                held = rows[-1]
                # A guest is only there to be the next document.
                pairs = [i for i in range(len(rows) - 1) if not rows[i][1]]
                if not pairs:
                    continue
                texts = [r[3] or "" for r in rows]
                edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in pairs]
                edited = [text.encode() for text in edited]
                plain, changed = fingerprints([text.encode() for text in texts]), fingerprints(edited)
                own, following = (tuple(p[np.array(pairs) + i] for p in plain) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows[i][2] for i in pairs], pa.int64()), pa.array([len(texts[i]) for i in pairs], pa.int64()),
                     pa.array([hashlib.sha256(text).hexdigest() for text in edited]), pa.array(encoded(own)),
                     pa.array(encoded(changed)), pa.array(likeness(own, changed)), pa.array(likeness(own, following))],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return in_order(docs).mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses."""
    return compare_with_edits(spark.read.parquet(table_path(data_dir, "documents")))
