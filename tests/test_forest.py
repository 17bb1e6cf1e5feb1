"""Isolation forest and PCA invariants."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import logon as lg
from quarry.operators.forest import (average_path, default_tree_count, draw_samples, fit_isolation_forest,
                                     score_isolation_forest)
from quarry.operators.projection import principal_components, project
from quarry.plans import logon as plans

from .conftest import SF_MID


def test_average_path_constants():
    assert list(average_path(np.array([1.0, 2.0]))) == [0.0, 1.0]
    assert abs(average_path(np.array([256.0]))[0] - 10.244770920116851) < 1e-9
    assert default_tree_count(100, 6) == 224 and default_tree_count(500, 6) == 100


def test_planted_outliers_rank_first_and_scores_are_stable(spark):
    rng = np.random.default_rng(0)
    rows = [(i, *map(float, rng.normal(0, 1, 3))) for i in range(600)]
    rows += [(1000 + i, 9.0 + i, 9.0, -9.0) for i in range(3)]          # planted outliers
    rows += [(2000, 0.5, 0.5, 0.5), (2001, 0.5, 0.5, 0.5)]               # identical rows
    df = spark.createDataFrame(rows, "row_id long, a double, b double, c double")
    feats = ["a", "b", "c"]
    forest = fit_isolation_forest(df, feats, n_trees=50)
    assert forest.groupBy("tree").count().count() == 50
    scored = score_isolation_forest(df, forest, feats)
    top = [r["row_id"] for r in scored.orderBy(F.desc("raw_score")).limit(3).collect()]
    assert sorted(top) == [1000, 1001, 1002]
    s = {r["row_id"]: r["raw_score"] for r in scored.collect()}
    assert s[2000] == s[2001] and all(0 < v <= 1 for v in s.values())
    again = score_isolation_forest(df.repartition(5), fit_isolation_forest(df.repartition(7), feats, n_trees=50), feats)
    assert {r["row_id"]: r["raw_score"] for r in again.collect()} == s


def test_pca_matches_numpy(spark):
    scaled = plans.scaled_features(spark, SF_MID)
    cols = [f"{c}_scaled" for c in lg.FEATURES]
    values, comps = principal_components(scaled, cols, 3)
    x = np.array(scaled.select(*cols).collect(), dtype=float)
    w, v = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(w)[::-1][:3]
    for got, want in zip(comps, v[:, order].T):
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-8
        assert got[np.argmax(np.abs(got))] > 0
    assert np.allclose(comps @ comps.T, np.eye(3), atol=1e-10)
    pcs = project(scaled, cols, comps).select("pc1").collect()
    assert len(pcs) == scaled.count()


def test_hunt_flags_at_most_one_percent(spark):
    daily = spark.read.parquet(f"{SF_MID}/logon_daily.parquet")
    result = plans.hunt(daily)
    n_all = daily.count()
    # Rows strictly above the interpolated 99th percentile: at most
    # n - 1 - floor(0.99 (n - 1)), which can exceed 1% of n by under one row.
    assert 0 < result.n_outliers <= n_all - 1 - int(np.floor(0.99 * (n_all - 1)))
    out = result.scored
    assert out.columns == ["row_id", "DstDomain", "DstUser", "Date", *lg.FEATURES, "raw_score", "score",
                           "anomaly", "labels", "pc1", "pc2", "pc3"]
    flagged_min = out.where("anomaly = -1").agg(F.min("score")).first()[0]
    others_max = out.where("anomaly = 1").agg(F.max("score")).first()[0]
    assert flagged_min > others_max
    assert out.where("anomaly = 1 AND labels <> 'non-anomalous'").count() == 0


def test_each_tree_takes_its_share_of_the_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "row_id")
    taken = draw_samples(rows, "row_id", trees=50, rate=0.02, seed=1).groupBy("tree", "row_id").count()
    assert taken.where("count > 1").count() == 0
    sizes = [r["count"] for r in taken.groupBy("tree").count().collect()]
    assert len(sizes) == 50 and 300 < min(sizes) and max(sizes) < 500 and abs(sum(sizes) - 20_000) < 700
    assert draw_samples(rows.limit(30), "row_id", trees=50, rate=1.0, seed=1).count() == 1500
