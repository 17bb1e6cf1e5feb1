"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Fitting: every tree draws its own subsample of ``min(256, n)`` rows without
replacement.  One keyed draw per row tells how many trees take it, and only taken
rows are expanded, so the scan costs one hash a row and about ``sample_size`` rows per
tree are ever shuffled.  Trees then grow in parallel, one ``applyInPandas`` group per
tree, seeded by the tree id.

Scoring: the node table has at most 2 * sample_size - 1 rows per tree, so the
forest has a proven size bound; it is broadcast and every partition walks all
trees with vectorised NumPy in ``mapInPandas``.

Nothing depends on partitioning: samples follow the keys, trees follow their
seeds, and a row's score follows its feature values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.hashing import fast_uniform
from quarry.session import cut_lineage, shared_dir

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("size", T.LongType()), T.StructField("depth", T.IntegerType()),
    T.StructField("sample_size", T.LongType())])


def average_path(m: np.ndarray | float) -> np.ndarray:
    """c(m): average path length of an unsuccessful search in a binary search
    tree of m points; c(2) = 1 and c(m <= 1) = 0."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def default_tree_count(n_rows: int, n_features: int) -> int:
    """100 trees, or 4 per feature plus 2 per row below 500 rows."""
    return 100 if n_rows >= 500 else 4 * n_features + 2 * n_rows


def _grow(features: list[str], key: str, seed: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key, kind="mergesort")
        tree = int(pdf["tree"].iloc[0])
        x = pdf[features].to_numpy(dtype=np.float64)
        psi = len(x)
        max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
        rng = np.random.default_rng([seed, tree])
        rows = []
        stack = [(0, np.arange(psi), 0)]
        next_id = 1
        while stack:
            node, idx, depth = stack.pop()
            sub = x[idx]
            split = None
            if depth < max_depth and len(idx) > 1:
                lo, hi = sub.min(axis=0), sub.max(axis=0)
                varying = np.nonzero(hi > lo)[0]
                if varying.size:
                    f = int(varying[rng.integers(varying.size)])
                    thr = float(rng.uniform(lo[f], hi[f]))
                    go_left = sub[:, f] < thr
                    split = (f, thr, idx[go_left], idx[~go_left])
            if split is None:
                rows.append((tree, node, -1, 0.0, -1, -1, len(idx), depth, psi))
                continue
            f, thr, left_idx, right_idx = split
            left, right = next_id, next_id + 1
            next_id += 2
            rows.append((tree, node, f, thr, left, right, len(idx), depth, psi))
            stack.append((right, right_idx, depth + 1))
            stack.append((left, left_idx, depth + 1))
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])
    return grow


def trees_taken(draw: Column, trees: int, rate: float) -> Column:
    """How many of ``trees`` take a row, each with the chance ``rate``: the binomial
    quantile of a uniform draw."""
    if rate >= 1.0:
        return F.lit(trees)
    steps, chance, total = [], (1.0 - rate) ** trees, 0.0
    for k in range(trees):
        total += chance
        steps.append((draw >= total).cast("int"))
        chance *= (trees - k) / (k + 1) * rate / (1.0 - rate)
        if k > trees * rate and chance < 1e-17:
            break
    return sum(steps[1:], steps[0])


def draw_samples(rows: DataFrame, key: str, trees: int, rate: float, seed: int) -> DataFrame:
    """Each row once for every tree that takes it, with ``tree`` and a draw ``_u``."""
    taken = rows.withColumn("_k", trees_taken(fast_uniform(F.col(key), F.lit(seed)), trees, rate)).where("_k > 0")
    order = F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)),
                                     lambda t: F.struct(F.xxhash64(F.col(key), t, F.lit(seed)).alias("h"), t.alias("t"))))
    chosen = taken.withColumn("tree", F.explode(F.slice(order, F.lit(1), F.col("_k"))["t"]))
    return chosen.withColumn("_u", fast_uniform(F.col(key), F.col("tree"), F.lit(seed + 1))).drop("_k")


def fit_isolation_forest(df: DataFrame, features: list[str], key: str = "row_id",
                         n_trees: int | None = None, sample_size: int = 256, seed: int = 42) -> DataFrame:
    """The fitted forest as a node table (one row per node of every tree)."""
    shared_dir(df.sparkSession)
    n = df.count()
    if n == 0:
        return df.sparkSession.createDataFrame([], NODE_SCHEMA)
    trees = n_trees or default_tree_count(n, len(features))
    psi = min(sample_size, n)
    rows = df.select(F.col(key), *[F.col(f).cast("double") for f in features])
    rate = min(1.0, (psi + 10.0 * math.sqrt(psi) + 10.0) / n)
    while True:
        drawn = draw_samples(rows, key, trees, rate, seed)
        # Each tree keeps its psi smallest draws; ties in the draw break on the key.
        ranked = drawn.withColumn("_r", F.row_number().over(
            Window.partitionBy("tree").orderBy("_u", key)))
        # The sample is small (trees x psi rows); a reliable checkpoint both
        # reuses it for the size check and cuts its lineage.
        sample = cut_lineage(ranked.where(F.col("_r") <= psi).drop("_r"))
        full = sample.groupBy("tree").count().where(F.col("count") >= psi).count()
        if full == trees or rate >= 1.0:
            break
        rate = min(1.0, rate * 2)
    nodes = (sample.select("tree", key, *features)
                   .groupBy("tree").applyInPandas(_grow(features, key, seed), NODE_SCHEMA))
    # The node table is small (at most 2 * psi - 1 rows per tree) and is read by
    # every scoring job; keep it rather than growing the trees again.
    return cut_lineage(nodes)


def score_isolation_forest(df: DataFrame, forest: DataFrame, features: list[str],
                           out: str = "raw_score") -> DataFrame:
    """Add ``raw_score`` = 2 ^ (-mean path length / c(sample size)), in (0, 1];
    higher is more anomalous."""
    nodes = forest.orderBy("tree", "node").toPandas()
    spark = df.sparkSession
    if nodes.empty:
        return df.withColumn(out, F.lit(None).cast("double"))
    n_trees = int(nodes["tree"].max()) + 1
    width = int(nodes["node"].max()) + 1
    arrays = {}
    for name, fill, dtype in (("feature", -1, np.int32), ("threshold", 0.0, np.float64),
                              ("left", -1, np.int32), ("right", -1, np.int32),
                              ("size", 0, np.int64), ("depth", 0, np.int32)):
        a = np.full((n_trees, width), fill, dtype=dtype)
        a[nodes["tree"].to_numpy(), nodes["node"].to_numpy()] = nodes[name].to_numpy()
        arrays[name] = a
    psi = float(nodes["sample_size"].iloc[0])
    leaf_len = arrays["depth"] + average_path(arrays["size"].astype(np.float64))
    model = spark.sparkContext.broadcast({"feature": arrays["feature"], "threshold": arrays["threshold"],
                                          "left": arrays["left"], "right": arrays["right"],
                                          "leaf_len": leaf_len, "norm": float(average_path(psi))})
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])

    def score(batches):
        m = model.value
        feat, thr, left, right, leaf = m["feature"], m["threshold"], m["left"], m["right"], m["leaf_len"]
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=np.float64)
            total = np.zeros(len(pdf))
            for t in range(feat.shape[0]):
                node = np.zeros(len(pdf), dtype=np.int64)
                active = feat[t, node] >= 0
                while active.any():
                    f = feat[t, node[active]]
                    go_left = x[np.nonzero(active)[0], f] < thr[t, node[active]]
                    node[active] = np.where(go_left, left[t, node[active]], right[t, node[active]])
                    active = feat[t, node] >= 0
                total += leaf[t, node]
            mean = total / feat.shape[0]
            norm = m["norm"] if m["norm"] > 0 else 1.0
            yield pdf.assign(**{out: np.power(2.0, -mean / norm)})

    return df.mapInPandas(score, schema)
