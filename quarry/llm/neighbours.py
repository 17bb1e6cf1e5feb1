"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table multiplies the unit vectors with random Gaussian directions and cuts the
products into cells.  A neighbour's displacement along such a direction is Gaussian as
well, so the probability that it lies in a given cell is known.  A query visits the
cells around its own in that order until the probabilities of the visited cells add up
to a target, in every table.  Cosines are computed for the vectors in visited cells only.

How far neighbours are differs between dense and sparse regions.  Each query takes the
distance of its own nearest vectors in a sample, which its true neighbours can't
exceed, and uses cells of a width that suits it.  It also visits the cells of those
sampled vectors, so it always meets enough candidates.

Cells that are close in their first directions form a region.  Vectors and queries meet
by region: vectors are dealt into blocks of bounded size, and queries stream past them."""

from __future__ import annotations

from collections.abc import Iterator
from math import erf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType
from pyspark.sql.window import Window

from quarry.llm.rolling import mix
from quarry.session import cut_lineage, ship_package
from quarry.sources.tables import table_path

TABLES, DIRECTIONS, CELL_WIDTH, SEED = 4, 12, 2.3, 5
#: Probability of meeting a neighbour in one table, and the probes that a query makes
#: there at most.
TARGET, PROBES = 0.6, 512
#: Vectors sampled to estimate how far neighbours are, and the least distance assumed.
SAMPLE, NEAREST = 2000, 0.075
#: Cells of one level are wider by this factor than those of the level before.
LEVEL = 2.0
#: Directions that make a region, and regions told apart in one table and level.
REGION_DIRECTIONS, REGIONS = 3, 64
#: Vectors of a region held together, and queries compared with them at once.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 512


class Hashing(NamedTuple):
    """Directions of all tables, and offsets as parts of a cell."""

    directions: np.ndarray
    offsets: np.ndarray

    def places(self, vectors: np.ndarray, table: int, level: int) -> np.ndarray:
        """Products in cell widths; their whole parts are the cells."""
        return vectors @ self.directions[table] / (CELL_WIDTH * NEAREST * LEVEL ** level) + self.offsets[table]


def _normal(x: np.ndarray) -> np.ndarray:
    grid = np.linspace(-8, 8, 4001)
    return np.interp(x, grid, [0.5 * (1 + erf(g / 2 ** 0.5)) for g in grid])


def cell_codes(cells: np.ndarray) -> np.ndarray:
    """One hash per row of cell numbers."""
    code = np.zeros(cells.shape[:-1], dtype=np.uint64)
    for i in range(cells.shape[-1]):
        code = mix(code + cells[..., i].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i + 1))
    return code


def regions(cells: np.ndarray, table: int, level: int) -> np.ndarray:
    """The region of each row of cell numbers."""
    return (level * TABLES + table) * REGIONS + (cell_codes(cells[..., :REGION_DIRECTIONS]) % np.uint64(REGIONS)).astype(np.int64)


def probes(places: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, cell numbers) of the cells to visit in one table, likeliest first.
    ``spread``: each query's assumed distance in cell widths."""
    home, steps = np.floor(places).astype(np.int64), np.arange(-2, 3)
    low = (home[:, :, None] + steps - places[:, :, None]) / spread[:, None, None]
    chance = _normal(low + 1 / spread[:, None, None]) - _normal(low)
    best, moves = np.ones((len(places), 1)), np.zeros((len(places), 1, 0), dtype=np.int64)
    for i in range(DIRECTIONS):
        product = (best[:, :, None] * chance[:, None, i]).reshape(len(places), -1)
        order = np.argsort(-product, axis=1)[:, :PROBES]
        best = np.take_along_axis(product, order, axis=1)
        moved = np.take_along_axis(moves, (order // len(steps))[:, :, None], axis=1)
        moves = np.concatenate((moved, steps[order % len(steps)][:, :, None]), axis=2)
    visited = np.concatenate((np.zeros((len(best), 1)), np.cumsum(best, axis=1)[:, :-1]), axis=1) < TARGET
    query, rank = np.nonzero(visited)
    return query, home[query] + moves[query, rank]


def plan_visits(hashing: Hashing, queries: np.ndarray, sample: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(level, query, region, cell code) of the cells that queries visit, by the distance
    of their nearest sampled vectors."""
    likeness = queries @ sample.T
    # One of the k + 1 nearest can be the query itself.
    near = np.argsort(-likeness, axis=1)[:, :k + 1]
    kth = np.take_along_axis(likeness, near[:, -1:], axis=1)[:, 0]
    distance = np.sqrt(np.maximum(2 - 2 * kth, NEAREST ** 2))
    levels = np.ceil(np.log(distance / NEAREST) / np.log(LEVEL) - 1e-9).astype(np.int64)
    for level in np.unique(levels).tolist():
        at = np.flatnonzero(levels == level)
        spread = distance[at] / (CELL_WIDTH * NEAREST * LEVEL ** level)
        for table in range(TABLES):
            query, cells = probes(hashing.places(queries[at], table, level), spread)
            met = np.floor(hashing.places(sample, table, level)).astype(np.int64)[near[at]].reshape(-1, DIRECTIONS)
            cells = np.concatenate((cells, met))
            yield level, np.concatenate((at[query], np.repeat(at, near.shape[1]))), regions(cells, table, level), cell_codes(cells)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (id, v): vectors without null, zero and non-finite ones and those of another
    length than most, with which they have no cosine."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kind = "array<float>" if isinstance(vectors.schema[vector].dataType.elementType, FloatType) else "array<double>"
    rows = vectors.where(F.col(key).isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), v.cast(kind).alias("v"))
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == F.lit(sizes["n"] if sizes else 0))


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps very large and small ones in range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def with_visits(queries: DataFrame, hashing: Hashing, sample: np.ndarray, k: int) -> DataFrame:
    """Rows (level, region, id, v, codes): the cells that each query visits, by region."""
    kind = queries.schema["v"].dataType.simpleString()

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), QUERY_BLOCK):
                part = batch.slice(row, QUERY_BLOCK)
                for level, query, region, code in plan_visits(hashing, _unit(part.column(1)), sample, k):
                    query, region, code = np.unique(np.stack((query, region, code.view(np.int64))), axis=1)
                    first = np.flatnonzero(np.append(True, (query[1:] != query[:-1]) | (region[1:] != region[:-1])))
                    asked = part.take(pa.array(query[first]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(first), level)), pa.array(region[first]), asked.column(0), asked.column(1), _lists(code, first)],
                        ["level", "region", "id", "v", "codes"])

    return queries.select("id", "v").mapInArrow(visit, f"level long, region long, id long, v {kind}, codes array<bigint>")


def with_cells(vectors: DataFrame, hashing: Hashing, levels: list[int]) -> DataFrame:
    """Rows (region, code, v, ids): every vector's cell in each table at each level."""
    kind = vectors.schema["v"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unit(batch.column(0)) if len(batch) else None
            for level in levels if len(batch) else ():
                for table in range(TABLES):
                    cells = np.floor(hashing.places(x, table, level)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(regions(cells, table, level)), pa.array(cell_codes(cells).view(np.int64)),
                                                      *batch.columns], ["region", "code", "v", "ids"])

    return vectors.select("v", "ids").mapInArrow(place, f"region long, code long, v {kind}, ids array<bigint>")


class Block:
    """Vectors of a region, ordered by cell."""

    def __init__(self, rows: pa.Table) -> None:
        codes = np.array([c[0] for c in rows["codes"].to_pylist()], dtype=np.int64)
        order = np.argsort(codes, kind="stable")
        self.x, self.ids = _unit(rows["v"])[order], rows["ids"].combine_chunks().take(pa.array(order))
        self.cells, self.starts = np.unique(codes[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(codes))

    def search(self, asked: pa.Table, k: int) -> pa.RecordBatch:
        """The k + 1 nearest vectors in the cells that each query visits: as many
        different vectors hold the k nearest besides the query's own."""
        q, codes = _unit(asked["v"]), asked["codes"].combine_chunks()
        code, query = codes.flatten().to_numpy(), np.repeat(np.arange(len(q)), codes.value_lengths().to_numpy())
        at = np.minimum(np.searchsorted(self.cells, code), len(self.cells) - 1)
        hit = np.flatnonzero(self.cells[at] == code)
        hit = hit[np.argsort(at[hit], kind="stable")]
        cells, first = np.unique(at[hit], return_index=True)
        score = np.full((len(q), len(self.x)), -np.inf)
        for cell, visitors in zip(cells.tolist(), np.split(query[hit], first[1:])):
            own = slice(self.starts[cell], self.ends[cell])
            score[visitors, own] = q[visitors] @ self.x[own].T
        top = min(k + 1, len(self.x))
        best = np.argpartition(-score, top - 1, axis=1)[:, :top]
        query, column = np.repeat(np.arange(len(q)), top), best.ravel()
        met = score[query, column] > -np.inf
        query, column = query[met], column[met]
        exact = (q[query] * self.x[column]).sum(axis=1)
        return pa.RecordBatch.from_arrays([asked["id"].combine_chunks().take(pa.array(query)), pa.array(exact), self.ids.take(pa.array(column))],
                                          ["query_id", "score", "ids"])


def compare_in_regions(vectors: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, score, ids): the nearest that each query meets in each block.

    A crowded region is dealt into several blocks, and its queries go to all of them.
    Regions are few, whatever the number of vectors, so their sizes are broadcast."""
    sizes = F.broadcast(vectors.groupBy("region").agg(F.ceil(F.count("*") / VECTOR_BLOCK).alias("blocks")))
    visited = F.broadcast(visits.select("region").distinct())
    held = vectors.join(visited, "region", "left_semi").join(sizes, "region").select(
        "region", F.pmod(F.xxhash64("v"), "blocks").alias("block"), F.lit(False).alias("asks"), F.lit(None).cast("long").alias("id"), "v",
        F.array("code").alias("codes"), "ids")
    asked = visits.join(sizes, "region").select(
        "region", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"), "id", "v", "codes",
        F.lit(None).cast("array<bigint>").alias("ids"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, block = None, [], None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            keys = np.stack([rows[name].to_numpy().astype(np.int64) for name in ("region", "block", "asks")])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(rows)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if place != (place := tuple(keys[:2, start].tolist())):
                    parts, block = [], None
                if not keys[2, start]:
                    parts.append(rows.slice(start, end - start))
                    continue
                if parts:
                    block, parts = Block(pa.concat_tables(parts)), []
                for i in range(start, end if block else start, QUERY_BLOCK):
                    yield block.search(rows.slice(i, min(QUERY_BLOCK, end - i)), k)

    return held.unionByName(asked).repartition("region", "block").sortWithinPartitions("region", "block", "asks").mapInArrow(
        search, "query_id long, score double, ids array<bigint>")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): for each query row its k nearest other rows
    by cosine, ties to the smaller id.

    Equal vectors are compared once and stand for their k + 1 smallest ids, which is all
    that can be among the k nearest."""
    ship_package(vectors.sparkSession)
    rows = usable(vectors, key, vector)
    order = Window.partitionBy("v").orderBy("id")
    distinct = cut_lineage(rows.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
                           .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    sample = distinct.orderBy(F.xxhash64("v")).limit(SAMPLE).select("v").toArrow()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    unit, draw = _unit(sample.column(0)), np.random.default_rng(SEED)
    hashing = Hashing(draw.normal(size=(TABLES, unit.shape[1], DIRECTIONS)), draw.uniform(size=(TABLES, DIRECTIONS)))

    asking = vectors.where(is_query).select(F.col(key).alias("_q")).distinct()
    queries = rows.join(asking, F.col("id") == F.col("_q"), "left_semi").distinct()
    visits = cut_lineage(with_visits(queries, hashing, unit, k))
    levels = sorted(r.level for r in visits.select("level").distinct().collect())
    found = compare_in_regions(with_cells(distinct, hashing, levels), visits.drop("level"), k)
    # Several tables can find the same vector.
    pairs = found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("query_id != vec_id").groupBy(
        "query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every embedding whose id is divisible by 50."""
    return nearest(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 50 == 0)
