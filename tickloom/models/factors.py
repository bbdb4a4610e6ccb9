"""Principal component analysis (PCA) of hourly currency returns."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix, SingularValueDecomposition
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.binding import array_literal, evaluate_once
from tickloom.market.bars import MIN_HOURS, hourly_returns
from tickloom.operators.lookup import join_lookup
from tickloom.scratch import cached, materialize, store
from tickloom.sources.files import empty_frame

# If it exceeds this limit, the eigensolver fails rather than returning an approximate result.
_MAX_RESTARTS = 300

# Eigenvalues below this fraction of the largest are numerically zero.
_RANK_TOLERANCE = 1e-10


def extract_factors(
    ticks: DataFrame, num_factors: int = 3, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Compute the leading eigenvectors of the return correlation matrix.

    Returns (factor_no, currency, loading, explained_share).

    If each row of Z holds one currency's centred, L2-normalized returns, the correlation matrix
    is Z Z^T. It is never materialized, since its size is quadratic in the number of currencies.
    Z^T Z has the same non-zero eigenvalues but only one row per hour, and Z maps its eigenvectors
    to the loadings.
    """
    currency_window = Window.partitionBy("currency")
    has_variance = F.min("log_return").over(currency_window) < F.max("log_return").over(
        currency_window
    )
    is_eligible = has_variance & (F.count("*").over(currency_window) >= min_hours)
    returns = materialize(
        hourly_returns(ticks).withColumn("is_used", is_eligible).where("is_used")
    )
    # This unpartitioned window only processes one row per distinct hour.
    hour_index = F.row_number().over(Window.orderBy("hour_start"))
    hours = store(
        returns.select("hour_start").distinct().withColumn("place", hour_index)
    )
    if not hours.row_count:
        schema = (
            "factor_no int, currency string, loading double, explained_share double"
        )
        return empty_frame(ticks.sparkSession, schema)

    normalized = store(
        _normalize_returns(join_lookup(returns, hours, ["hour_start"]), hours.row_count)
    )
    k = min(num_factors, normalized.row_count)
    eigenvalues, eigenvectors = _decompose(normalized.frame, k)
    loadings = [
        _dot("unit", vector) for vector in (eigenvectors / np.sqrt(eigenvalues)).T
    ]
    loadings_df = normalized.frame.select(
        "currency", F.array(*loadings).alias("loadings")
    )
    loadings_df = materialize(_pad_factors(loadings_df, len(eigenvalues), k))

    dominant_loadings = (
        F.max_by(F.col("loadings")[i], F.abs(F.col("loadings")[i])) for i in range(k)
    )
    signs = array_literal(
        np.sign(loadings_df.agg(*dominant_loadings).first()), "double"
    )
    variance_ratios = array_literal(
        np.pad(eigenvalues, (0, k - len(eigenvalues))) / normalized.row_count, "double"
    )
    index = F.col("index")
    return loadings_df.select(
        "currency", F.posexplode("loadings").alias("index", "loading")
    ).select(
        (index + 1).alias("factor_no"),
        "currency",
        (F.col("loading") * signs[index]).alias("loading"),
        variance_ratios[index].alias("explained_share"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _dot(column: str, vector: np.ndarray) -> Column:
    return _array_sum(
        F.zip_with(column, array_literal(vector, "double"), lambda a, b: a * b)
    )


def _zeros(count: Column) -> Column:
    return F.array_repeat(F.lit(0.0), count)


def _normalize_returns(returns: DataFrame, hour_count: int) -> DataFrame:
    """Build a centred, L2-normalized return vector (`unit`) for each currency.

    Elements are ordered by the hour index `place`. Missing hours are zero-filled before centring.
    """
    hour_index = F.col("place")
    log_return = F.col("log_return")
    mean = F.col("mean")
    gap_size = (
        hour_index
        - F.lag(hour_index, 1, 0).over(
            Window.partitionBy("currency").orderBy(hour_index)
        )
        - 1
    )
    chunks = F.sort_array(F.collect_list(F.struct(hour_index, "piece")))["piece"]
    return (
        returns.withColumn("piece", F.array_append(_zeros(gap_size), log_return))
        .groupBy("currency")
        .agg(
            F.concat(F.flatten(chunks), _zeros(hour_count - F.max(hour_index))).alias(
                "row"
            ),
            (F.sum(log_return) / hour_count).alias("mean"),
        )
        .withColumn("row", F.transform("row", lambda value: value - mean))
        .withColumn(
            "length",
            evaluate_once(
                F.sqrt(_array_sum(F.transform("row", lambda value: value * value)))
            ),
        )
        .select(
            "currency",
            F.transform("row", lambda value: value / F.col("length")).alias("unit"),
        )
    )


def _decompose(rows: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` leading non-zero eigenvalues of Z^T Z and their eigenvectors as columns."""
    vectors = rows.select(array_to_vector(F.col("unit")).alias("unit"))
    with cached(MLUtils.convertVectorColumnsFromML(vectors)) as unit_rows:
        # Force distributed mode; for a short history, Spark would otherwise collect the Gram
        # matrix on the driver.
        matrix = RowMatrix(unit_rows)._java_matrix_wrapper
        java_svd = matrix.call(
            "computeSVD", k, False, 1e-9, _MAX_RESTARTS, 1e-10, "dist-eigs"
        )
    decomposition = SingularValueDecomposition(java_svd)
    eigenvalues = decomposition.s.toArray() ** 2
    eigenvectors = decomposition.V.toArray()
    non_zero = eigenvalues > _RANK_TOLERANCE * eigenvalues[0]
    return eigenvalues[non_zero], eigenvectors[:, non_zero]


def _pad_factors(loadings_df: DataFrame, rank: int, k: int) -> DataFrame:
    """Pad `loadings` to `k` factors when the first `rank` already explain all the variance.

    Any unit vectors orthogonal to the existing factors are valid, and they can be constructed
    with non-zero entries for only `k` currencies.
    """
    if rank == k:
        return loadings_df
    codes, loadings = zip(*loadings_df.orderBy("currency").limit(k).collect())
    null_basis = np.linalg.svd(np.array(loadings))[0][:, rank:]
    padding_cases = (
        F.when(F.col("currency") == code, array_literal(entries, "double"))
        for code, entries in zip(codes, null_basis)
    )
    padding = F.coalesce(*padding_cases, _zeros(F.lit(k - rank)))
    return loadings_df.withColumn("loadings", F.concat("loadings", padding))
