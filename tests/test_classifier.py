"""Word vectors, sequences and the spam classifier."""

from __future__ import annotations

import numpy as np
import pytest
from quarry.operators import messages as msg


def test_label_report_counts_by_hand(spark):
    rows = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (0, 0)], "code int, told int")
    labels = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "label string, code int")
    got = {r["label"]: tuple(r)[1:] for r in msg.label_report(rows, labels, "code", "told").collect()}
    assert got == {"a": (0, 1.0, 2 / 3, 0.8, 3), "b": (1, 2 / 3, 1.0, 0.8, 2), "c": (2, 0.0, 0.0, 0.0, 0)}
