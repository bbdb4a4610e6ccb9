"""Clustering of currencies by return behaviour: pegged, stable, trending or volatile."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.binding import array_literal
from tickloom.market.bars import MIN_HOURS, hourly_returns
from tickloom.scratch import store

logger = logging.getLogger(__name__)

_FEATURE_COLUMNS = ["mean_return", "return_stddev", "flat_share"]


def behaviour_profiles(ticks: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Compute the mean, standard deviation and fraction of zeros of each currency's returns.

    Currencies with fewer than `min_hours` returns are dropped.
    """
    return (
        hourly_returns(ticks)
        .groupBy("currency")
        .agg(
            F.count("*").alias("hours"),
            F.avg("log_return").alias("mean_return"),
            F.stddev_samp("log_return").alias("return_stddev"),
            F.avg((F.col("log_return") == 0).cast("double")).alias("flat_share"),
        )
        .where(F.col("hours") >= min_hours)
        .drop("hours")
    )


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 4,
    max_iterations: int = 100,
    max_attempts: int = 10,
) -> DataFrame:
    """Add `cluster_id` from k-means on standardized profiles, numbered by ascending volatility.

    Each fit runs for at most `max_iterations`. If a cluster is empty, the fit is retried with a new
    seed, up to `max_attempts` fits in total. Reaching either limit logs a warning.
    """
    materialized = store(
        profiles,
        **{f"mean_{name}": F.avg(name) for name in _FEATURE_COLUMNS},
        **{f"spread_{name}": F.stddev_pop(name) for name in _FEATURE_COLUMNS},
    )
    k = (
        materialized.frame.select(*_FEATURE_COLUMNS)
        .distinct()
        .limit(num_clusters)
        .count()
    )
    if k < 2:
        return materialized.frame.withColumn("cluster_id", F.lit(0))

    scaled = (
        (F.col(name) - materialized.metrics[f"mean_{name}"])
        / (materialized.metrics[f"spread_{name}"] or 1.0)
        for name in _FEATURE_COLUMNS
    )
    points = materialized.frame.withColumn(
        "features", array_to_vector(F.array(*scaled))
    )
    model = _fit_kmeans(points, k, max_iterations, max_attempts)
    volatilities = [
        centre[_FEATURE_COLUMNS.index("return_stddev")]
        for centre in model.clusterCenters()
    ]
    ranks = array_literal(np.argsort(np.argsort(volatilities)).tolist(), "int")
    cluster_id = ranks[F.col("prediction")].alias("cluster_id")
    return model.transform(points).select(*profiles.columns, cluster_id)


def _fit_kmeans(
    points: DataFrame, k: int, max_iterations: int, max_attempts: int
) -> KMeansModel:
    for seed in range(max_attempts):
        model = KMeans(k=k, seed=seed, maxIter=max_iterations, tol=0.0).fit(points)
        if all(model.summary.clusterSizes):
            break
    else:
        logger.warning("a cluster is still empty after %d starts", max_attempts)
    if model.summary.numIter == max_iterations:
        logger.warning("k-means was stopped after %d iterations", max_iterations)
    return model
