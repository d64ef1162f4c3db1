"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

FEATURE_COLUMNS = {
    "recency_z": "recency_days",
    "frequency_z": "frequency",
    "monetary_z": "monetary",
}
MAX_ITERATIONS = 500


def cluster_buyers(buyers: DataFrame, num_clusters: int, seed: int = 1) -> DataFrame:
    """Cluster buyers with k-means on their log-transformed, standardised RFM metrics."""
    features = _standardise_features(buyers).withColumn(
        "features", array_to_vector(array(*FEATURE_COLUMNS))
    )
    if buyers.isEmpty():
        return features.drop("features").withColumn("segment", lit(0))
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=0.005,
        predictionCol="segment",
    ).fit(features)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The segments did not settle in {MAX_ITERATIONS} iterations"
        )
    return model.transform(features).drop("features")


def _standardise_features(buyers: DataFrame) -> DataFrame:
    """Compute z-scores of the log metrics. The log transform keeps outlier accounts from forming singleton clusters.

    Constant metrics map to 0, as do non-finite values, which would otherwise corrupt the mean and standard deviation.
    """
    log_metrics = buyers.select(
        "user_id",
        *[
            _log_transform(col(raw)).alias(name)
            for name, raw in FEATURE_COLUMNS.items()
        ],
    )
    stats = log_metrics.agg(
        *[
            array(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
            for name in FEATURE_COLUMNS
        ]
    )
    return log_metrics.withColumns(
        {
            name: zeroifnull((col(name) - mean) / stddev) if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats.first(), strict=True)
        }
    )


def _log_transform(metric: Column) -> Column:
    return when(metric < math.inf, log1p(greatest(metric, lit(0))))
