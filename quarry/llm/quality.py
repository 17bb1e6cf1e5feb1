"""Text-quality scores from document statistics by random Fourier features.

Statistics of a document's characters and words are standardised and mapped to
random cosines, whose inner products approximate a Gaussian kernel.  A ridge
regression on them needs only sums over the labelled rows (normal equations), which
partitions add up on their own.  Isotonic regression on rows the ridge has not seen
turns its output into a probability."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rolling import text_slices, word_units
from quarry.session import scratch_path, ship_package
from quarry.sources.tables import table_path

#: Random cosines, their seed, and the ridge penalty per labelled row.
COSINES, SEED, PENALTY = 256, 11, 1e-4
#: Steps of the calibration curve.
STEPS = 1000
_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (9, 11, 12, 13, 32),
            "break": (10,), "stop": (44, 46), "beyond": range(128, 256)}


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of statistics per document of a slice; an empty text has zeros."""
    n, size = len(bounds) - 1, np.diff(bounds)
    kind = np.full(256, len(_CLASSES), dtype=np.int64)
    for i, members in enumerate(_CLASSES.values()):
        kind[list(members)] = i
    owner = np.repeat(np.arange(n), size)
    shares = np.bincount(owner * 8 + kind[data], minlength=8 * n).reshape(n, 8) / np.maximum(size, 1)[:, None]
    units = word_units(data, bounds)
    count = np.diff(units.limits)
    words = np.maximum(count, 1)
    doc = np.repeat(np.arange(n), count)
    length = units.ends - units.starts
    mean = np.bincount(doc, length, minlength=n) / words
    spread = np.sqrt(np.maximum(np.bincount(doc, length.astype(float) ** 2, minlength=n) / words - mean ** 2, 0))
    again = np.concatenate(([False], (units.codes[1:] == units.codes[:-1]) & (doc[1:] == doc[:-1]))) if len(doc) else doc
    distinct = np.unique((doc.astype(np.uint64) << np.uint64(40)) | (units.codes >> np.uint64(24)))
    distinct = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=n)
    last = data[units.ends - 1] if len(doc) else data[:0]
    odd_end = np.bincount(doc, kind[last] == len(_CLASSES), minlength=n) / words
    single = np.bincount(doc, length == 1, minlength=n) / words
    return np.column_stack((shares, np.log1p(size), mean, spread, np.bincount(doc, again, minlength=n) / words,
                            distinct / words, distinct / np.sqrt(words), odd_end, single)).astype(np.float64)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, x): the statistics of each text, null counting as empty."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_slices(batch.column(1)):
                x = text_statistics(data, bounds)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), lists], ["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(rows: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``sums(x, y)`` over all rows.  Partitions add up their own rows, and
    each matrix row is then summed over partitions apart from the others, so no
    task and no driver step gets more than one matrix of a fixed size."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + sums(_matrix(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "v"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"i": table.column("i")[:1], "v": [_matrix(table.column("v").combine_chunks()).sum(axis=0).tolist()]})

    schema = "i long, v array<double>"
    parts = rows.select("x", F.col("y").cast("double")).mapInArrow(partial, schema).groupBy("i").applyInArrow(add, schema)
    return np.array([r["v"] for r in sorted(parts.collect())])


class QualityModel:
    """Standardisation, random cosines, ridge weights and calibration curve."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray) -> None:
        draw = np.random.default_rng(SEED)
        self.mean, self.scale = mean, scale
        # Width of the kernel: the square root of the number of statistics.
        self.directions = draw.normal(size=(len(mean), COSINES)) / np.sqrt(len(mean))
        self.phases = draw.uniform(0, 2 * np.pi, COSINES)
        self.weights, self.curve = np.zeros(COSINES + 1), np.full(STEPS + 1, 0.5)

    def cosines(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8) @ self.directions + self.phases
        return np.column_stack((np.cos(z) * np.sqrt(2 / COSINES), np.ones(len(x))))

    def steps(self, x: np.ndarray) -> np.ndarray:
        """Ridge output as a step of the calibration curve."""
        return np.rint(np.clip(self.cosines(x) @ self.weights, 0, 1) * STEPS).astype(np.int64)

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.curve[self.steps(x)]


def isotonic(count: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Non-decreasing rates that fit the counts best (pool adjacent violators).  Steps
    without rows lie between their neighbours."""
    pools: list[list[float]] = []
    for i in np.flatnonzero(count):
        pools.append([float(positive[i]), float(count[i]), int(i)])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            p, c, last = pools.pop()
            pools[-1] = [pools[-1][0] + p, pools[-1][1] + c, last]
    if not pools:
        return np.full(len(count), 0.5)
    ends = [p[2] for p in pools]
    rate = np.array([p[0] / p[1] for p in pools])[np.minimum(np.searchsorted(ends, np.arange(len(count))), len(pools) - 1)]
    filled = np.flatnonzero(count)
    return np.interp(np.arange(len(count)), filled, rate[filled])


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit on rows (x, y, calibrate): statistics, a 0/1 label, and whether the row is
    kept back for calibration.  Without labels every score is 0.5."""
    moments = _summed(rows, lambda x, y: np.stack((x.sum(axis=0), (x ** 2).sum(axis=0), np.full(x.shape[1], len(x)))))
    if not len(moments):
        width = text_statistics(np.zeros(0, dtype=np.uint8), np.array([0, 0])).shape[1]
        return QualityModel(np.zeros(width), np.ones(width))
    mean = moments[0] / moments[2]
    model = QualityModel(mean, np.sqrt(np.maximum(moments[1] / moments[2] - mean ** 2, 1e-8)))

    def normal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.cosines(x)
        return np.column_stack((z.T @ z, z.T @ y))

    sums = _summed(rows.where(~F.col("calibrate")), normal)
    if len(sums):
        # The last cosine is the constant 1, so its square sums to the number of rows.
        ridge = sums[:, :-1] + np.eye(COSINES + 1) * PENALTY * sums[-1, -2]
        model.weights = np.linalg.solve(ridge, sums[:, -1])

    def tally(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        step = model.steps(x)
        return np.stack((np.bincount(step, minlength=STEPS + 1), np.bincount(step, y, minlength=STEPS + 1)))

    counts = _summed(rows.where("calibrate"), tally)
    if len(counts):
        model.curve = isotonic(*counts)
    return model


def fold(key: Column, folds: int = 5) -> Column:
    """A fold number from 0 on that depends on the key alone."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (doc_id, held_out, score): the probability of label 1 for every document.

    ``labels`` has doc_id and quality (0 or 1; other values are left out).  One fifth
    of the ids is held out and never learned from; another fifth calibrates.  Only
    the text enters a score.  Null and empty texts are scored as empty ones."""
    spark = docs.sparkSession
    path = scratch_path(spark, "text-statistics")  # texts are read once, for both fit and scores
    with_statistics(docs).write.parquet(path)
    statistics = spark.read.parquet(path)
    known = labels.where(F.col("quality").isin(0, 1) & (fold(F.col("doc_id")) != 0)).select(
        F.col("doc_id").alias("_id"), F.col("quality").alias("y"))
    rows = statistics.join(known, F.col("doc_id") == F.col("_id")).select("x", "y", (fold(F.col("doc_id")) == 1).alias("calibrate"))
    model = fit_quality(rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], ["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score")


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without those that score below ``least``; other columns stay.  Rows
    without an id stay."""
    low = score_documents(docs, labels).where(F.col("score") < least).select(F.col("doc_id").alias("_low")).distinct()
    return docs.join(low, F.col("doc_id") == F.col("_low"), "left_anti")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it reaches 0.3."""
    scored = score_documents(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "labels")))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
