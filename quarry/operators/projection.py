"""Principal-component projection of a few numeric columns.

The covariance matrix needs one aggregate pass (k(k+1)/2 ``covar_pop``
aggregates); only that k x k matrix reaches the driver, where it is
diagonalised.  Projection is then a plain column expression per component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def principal_components(df: DataFrame, cols: list[str], k: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, components): the k unit eigenvectors of the covariance
    matrix with the largest eigenvalues, descending, each signed so that its
    entry of largest absolute value is positive."""
    d = len(cols)
    aggs = [F.covar_pop(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}")
            for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else float(v)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = vectors[:, order].T.copy()
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    return values[order], comps


def project(df: DataFrame, cols: list[str], components: np.ndarray, prefix: str = "pc") -> DataFrame:
    """Add pc1..pck as dot products of the row's columns with each component."""
    out = df
    for n, comp in enumerate(components, start=1):
        expr = F.lit(0.0)
        for c, w in zip(cols, comp):
            expr = expr + F.col(c) * F.lit(float(w))
        out = out.withColumn(f"{prefix}{n}", expr)
    return out
