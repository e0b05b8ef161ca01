"""Multivariate outliers by Mahalanobis distance.

Mean vector and sample covariance of k numeric columns come from one aggregation (k + k(k+1)/2
aggregates); the k x k matrix is inverted on the driver (its size depends on k, not on the
data); the squared distance is then a plain column expression, and rows above the
``1 - contamination`` quantile of that distance are flagged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions.numbers import clean_double
from sieve.operators.metrics import one_row


def mahalanobis_outliers(df: DataFrame, key: str, columns: list[str], contamination: float = 0.02, min_rows: int = 10) -> DataFrame:
    """Rows complete in ``columns`` with their squared Mahalanobis distance and an outlier flag
    (distance above the ``1 - contamination`` quantile)."""
    complete = df.select(key, *[clean_double(c).alias(c) for c in columns]).dropna(subset=columns)
    k = len(columns)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    stats = complete.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"mu{i}") for i, c in enumerate(columns)],
        *[F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs],
    ).first()
    if stats["n"] < max(min_rows, k + 1):
        return complete.select(key, *columns, F.lit(None).cast("double").alias("mahalanobis_sq"), F.lit(False).alias("is_outlier")).limit(0)
    mu = [stats[f"mu{i}"] for i in range(k)]
    cov = np.zeros((k, k))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = stats[f"c{i}_{j}"]
    inv = np.linalg.pinv(cov)
    centred = [F.col(c) - F.lit(mu[i]) for i, c in enumerate(columns)]
    d2 = sum((F.lit(float(inv[i, j])) * centred[i] * centred[j] for i in range(k) for j in range(k)), F.lit(0.0))
    scored = complete.withColumn("mahalanobis_sq", d2)
    cutoff = one_row(scored.agg(F.percentile_approx("mahalanobis_sq", 1 - contamination, 100000).alias("q")))["q"]
    return scored.withColumn("is_outlier", F.col("mahalanobis_sq") > F.lit(cutoff))
