"""Quality scores: held-out accuracy, calibration and odd inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.quality import drop_low_quality, isotonic, quality_scores, score_documents, text_statistics
from tests.conftest import SF_MID


def test_held_out_accuracy(spark):
    scores = quality_scores(spark, SF_MID)
    labels = spark.read.parquet(f"{SF_MID}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("quality", "predicted", "score").toPandas()
    assert (rows.quality == rows.predicted).mean() >= 0.95
    assert rows.score.between(0, 1).all()
    assert scores.where(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)).count() == 0


def test_isotonic_pools_violations_and_fills_gaps():
    curve = isotonic(np.array([2, 0, 2, 2, 0, 4]), np.array([1, 0, 2, 0, 0, 4]))
    assert np.allclose(curve, [0.5, 0.5, 0.5, 0.5, 0.75, 1.0])


def test_statistics_of_an_empty_text_are_zero():
    rows = text_statistics(np.frombuffer(b"AB cd cd", dtype=np.uint8), np.array([0, 0, 8]))
    assert not rows[0].any() and rows[1].any() and np.isfinite(rows).all()


def test_missing_labels_and_texts(spark, docs, no_docs):
    none = spark.createDataFrame([(1, None), (2, 7)], "doc_id long, quality int")
    assert {r.score for r in score_documents(docs, none).collect()} == {0.5}
    assert score_documents(no_docs, none).count() == 0
    assert drop_low_quality(docs, none).count() == docs.count()
