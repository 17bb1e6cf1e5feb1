"""Near-duplicate documents by SimHash and the general pigeonhole principle.

The 64 fingerprint bits are split into partitions, correlated bits together.  If
the partitions' thresholds t_i add up to d - m + 1 (m partitions, d allowed bits),
two fingerprints within d bits differ by at most t_i bits in some partition i.
Thresholds are allotted by dynamic programming on the estimated number of
candidates, so that partitions whose bits say little get small thresholds or none.
The estimates steer the cost only; every link within d bits is found."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.components import connected_components
from quarry.session import cut_lineage, ship_package
from quarry.sources.tables import table_path

BITS = 64
#: Distinct fingerprints used to estimate candidate counts.
ESTIMATE_ROWS = 2000
#: Cost of one probe, in candidates compared.
PROBE_COST = 20.0


def fingerprint(text: bytes | None, words: int = 4) -> int:
    """Majority of the bits of all word shingles' hashes (XXH64, seed 42), A-Z taken
    as lower case.  A text of fewer words is one shingle; one without words gives 0."""
    joined = b" ".join((text or b"").lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(joined)]))[min(words, len(starts)) - 1:]
    digest, total, n = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64), len(ends)
    for i in range(0, n, 1 << 16):
        pairs = zip(starts[i:min(n, i + (1 << 16))].tolist(), ends[i:i + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in pairs], dtype=">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, words: int = 4) -> DataFrame:
    """Rows (doc_id, simhash): the 64-bit fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(1).cast(pa.binary())], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "simhash"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, simhash long")


def correlated_partitions(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bit positions into equal partitions.  Each partition starts with the
    free bit that is most correlated overall and takes the free bits that go with it."""
    spread = bits - bits.mean(axis=0)
    norm = np.maximum(np.sqrt((spread ** 2).sum(axis=0)), 1e-9)
    tie = np.abs(spread.T @ spread) / np.outer(norm, norm)
    free, found = list(range(bits.shape[1])), []
    for part in range(parts, 0, -1):
        size = len(free) // part
        chosen = [max(free, key=lambda b: (tie[b, free].sum(), -b))]
        while len(chosen) < size:
            chosen.append(max((b for b in free if b not in chosen), key=lambda b: (tie[b, chosen].sum(), -b)))
        free = [b for b in free if b not in chosen]
        found.append(sorted(chosen))
    return found


def allot_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 (partition unused) up that add up to ``total`` at the least
    cost; costs[i][t + 1] is what threshold t costs in partition i."""
    best = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, price in enumerate(row, start=-1):
                option = (cost + price, [*chosen, t])
                if spent + t not in step or option < step[spent + t]:
                    step[spent + t] = option
        best = step
    return best[total]


def plan_probes(sample: np.ndarray, rows: int, distance: int) -> list[tuple[int, list[int]]]:
    """Partition masks with the bit flips to probe, for the partitioning that is
    estimated to cost least over ``rows`` fingerprints."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    options = []
    for parts in range(2, distance + 2):
        groups = correlated_partitions(bits, parts)
        costs = []
        for group in groups:
            own = bits[:, group]
            apart = own @ (1 - own).T
            apart = np.rint(apart + apart.T)[np.triu_indices(len(own), 1)]
            row, balls = [0.0], 0
            for t in range(distance + 1):
                balls += len(list(combinations(group, t))) if t < 4 else 10 ** 9
                # Half a pair stands for what a sample of this size can't see.
                near = ((apart <= t).sum() + 0.5 * balls / 2 ** len(group)) / max(1, len(apart))
                row.append(PROBE_COST * rows * balls + near * rows * rows / 2)
            costs.append(row)
        cost, thresholds = allot_thresholds(costs, distance - parts + 1)
        options.append((cost, parts, groups, thresholds))
    _, _, groups, thresholds = min(options, key=lambda o: o[:2])
    flips = [[sum(1 << b for b in c) for n in range(t + 1) for c in combinations(group, n)]
             for group, t in zip(groups, thresholds)]
    return [(sum(1 << b for b in group), flip) for group, flip in zip(groups, flips) if flip]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits.

    Neighbours in sorted order are linked first.  The probes then compare only
    fingerprints of different groups, so a crowd of near copies gives about as many
    links as it has members, not one for each pair."""
    rows = prints.count()
    sample = prints.orderBy(F.xxhash64("simhash")).limit(ESTIMATE_ROWS).toPandas()["simhash"].to_numpy(np.int64)
    if rows < 2:
        return prints.select(F.col("simhash").alias("a"), F.col("simhash").alias("b")).limit(0)
    plan = plan_probes(sample.view(np.uint64), rows, distance)

    buckets = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("simhash").bitwiseAND(F.lit(_signed(mask))).alias("key"))
                                  for i, (mask, _) in enumerate(plan)]))
    near = prints.select("simhash", buckets.alias("k")).select("simhash", "k.*")
    order = Window.partitionBy("part", "key", F.shiftright("simhash", 60)).orderBy("simhash")
    chains = near.select(F.col("simhash").alias("a"), F.lag("simhash").over(order).alias("b"))
    chains = cut_lineage(chains.where(_apart("a", "b") <= distance).distinct())
    groups = connected_components(chains)
    known = cut_lineage(prints.join(groups, F.col("simhash") == F.col("node"), "left").select(
        "simhash", F.coalesce("component", "simhash").alias("component")))

    found = chains
    for mask, flips in plan:
        key = F.col("simhash").bitwiseAND(F.lit(_signed(mask)))
        index = known.select(F.col("simhash").alias("b"), F.col("component").alias("cb"), key.alias("key"))
        probe = known.select(F.col("simhash").alias("a"), F.col("component").alias("ca"),
                             F.explode(F.array(*[key.bitwiseXOR(F.lit(_signed(f))) for f in flips])).alias("key"))
        pairs = probe.join(index, "key").where((F.col("ca") != F.col("cb")) & (F.col("a") < F.col("b"))
                                               & (_apart("a", "b") <= distance))
        found = found.unionByName(pairs.select("a", "b"))
    return found


def near_duplicate_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Rows (doc_id, simhash, component_id): documents whose fingerprints are linked by
    steps of at most ``distance`` bits share the smallest doc_id among them.

    Equal fingerprints are one node, however many documents have them.  Null, empty
    and blank texts have fingerprint 0.  Rows without an id keep a null component
    unless another document is linked with them."""
    prints = cut_lineage(with_fingerprint(docs, words))
    nodes = cut_lineage(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(nodes.select("simhash"), distance))
    nodes = nodes.join(groups, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    first = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(nodes.join(first, "component").select("simhash", "component_id"), "simhash").select(
        "doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with the smallest doc_id of each group; other columns stay.  Rows
    without an id stay too."""
    groups = near_duplicate_groups(docs, words, distance)
    gone = groups.where("component_id < doc_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint (four-word shingles) and its group of near
    duplicates (links of up to four bits)."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicate_groups(docs, words=4, distance=4).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
