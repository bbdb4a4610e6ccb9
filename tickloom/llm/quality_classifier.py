"""Quality classifier using kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations
are aggregated per partition, so the amount of data collected to the driver depends only on the
settings. They are accumulated separately for each fold, which gives every labelled text an
out-of-fold score. The model is calibrated by isotonic regression on those scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tickloom.llm.text_statistics import STATISTICS, compute_text_statistics
from tickloom.llm.workspace import workspace
from tickloom.operators.lookup import fits_broadcast, join_lookup
from tickloom.scratch import store

# Ridge targets are 0 and 1. For calibration, scores are rounded to a grid that extends beyond both.
_SCORE_RANGE, _SCORE_STEPS = (-1.0, 2.0), 256

# Prevents a statistic with near-zero variance in the labelled texts from dominating the kernel.
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class FourierFeatureMap:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scales: np.ndarray, feature_count: int, seed: int
    ) -> FourierFeatureMap:
        """Sample a random feature map for the kernel exp(-|(x - y) / scales|^2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(centre), feature_count)) / scales[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies + self.phases
        return np.sqrt(2 / len(self.phases)) * np.cos(angles)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, small enough (a few dozen kilobytes) to serialize in task closures."""

    features: FourierFeatureMap
    weights: np.ndarray
    base_rate: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string."""

        def predict_probability(texts: pa.Array) -> pa.Array:
            raw_scores = (
                self.features(compute_text_statistics(texts)) @ self.weights
                + self.base_rate
            )
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities)
            )

        return F.arrow_udf(predict_probability, DoubleType())(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    feature_count: int = 256,
    bandwidth: float = 6.0,
    reg_param: float = 0.3,
    num_folds: int = 4,
    seed: int = 0,
) -> QualityModel:
    """Train on all (doc_id, text) rows that have a (doc_id, quality) label; 1 means high quality.

    `bandwidth` is the kernel width in standard deviations of the statistics.

    Labels with a null id or quality are dropped, and multiple labels for one id are averaged.
    Duplicate documents count once per occurrence. If no documents are labelled, there are no
    negative examples and every text scores 1. Other columns are ignored.
    """
    statistic_columns = [F.col("statistics")[n] for n in range(len(STATISTICS))]
    with workspace(docs.sparkSession):
        fold = F.pmod(F.xxhash64("doc_id"), F.lit(num_folds)).alias("fold")
        examples = store(
            _compute_labelled_statistics(docs, labels).select(
                "statistics", fold, "label"
            ),
            base_rate=F.avg("label"),
            centre=F.array(*map(F.avg, statistic_columns)),
            deviation=F.array(*map(F.stddev_pop, statistic_columns)),
        )
        if not examples.row_count:
            ones = np.ones(len(STATISTICS))
            placeholder_map = FourierFeatureMap.draw(ones, ones, 1, seed)
            return QualityModel(
                placeholder_map, np.zeros(1), 1.0, np.ones(1), np.ones(1)
            )

        base_rate = examples.metrics["base_rate"]
        centre = np.array(examples.metrics["centre"])
        scales = bandwidth * np.maximum(examples.metrics["deviation"], _MIN_STDDEV)
        feature_map = FourierFeatureMap.draw(centre, scales, feature_count, seed)
        fold_equations = _build_normal_equations(
            examples.frame, feature_map, base_rate, num_folds
        )
        total_equations = fold_equations.sum(axis=0)
        out_of_fold_weights = np.array(
            [
                _solve_ridge(total_equations - held_out, reg_param)
                for held_out in fold_equations
            ]
        )
        calibration = _fit_calibration(
            examples.frame, feature_map, out_of_fold_weights, base_rate
        )
    return QualityModel(
        feature_map, _solve_ridge(total_equations, reg_param), base_rate, *calibration
    )


def isotonic_fit(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to sums / counts with the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_sums, pooled_counts, widths = np.transpose(pools)
    return np.repeat(pooled_sums / pooled_counts, widths.astype(int))


def _compute_labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute text statistics for labelled documents without shuffling the text.

    If the labels are too large to broadcast, statistics are computed for all documents before the
    join.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return _to_lists(compute_text_statistics(texts))

    statistics = F.arrow_udf(compute_statistics, ArrayType(DoubleType()))("text").alias(
        "statistics"
    )
    label = F.avg((F.col("quality") > 0).cast("int")).alias("label")
    doc_labels = store(
        labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(label)
    )
    if fits_broadcast(doc_labels):
        labelled_docs = join_lookup(
            docs.select("doc_id", "text"), doc_labels, ["doc_id"]
        )
        return labelled_docs.select("doc_id", statistics, "label")
    return join_lookup(docs.select("doc_id", statistics), doc_labels, ["doc_id"])


def _build_normal_equations(
    examples: DataFrame,
    feature_map: FourierFeatureMap,
    base_rate: float,
    num_folds: int,
) -> np.ndarray:
    """Return the matrix [Z'Z | Z'y] per fold, for features Z and labels y minus the base rate."""
    feature_count = len(feature_map.phases)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_folds, feature_count, feature_count + 1))
        for batch in batches:
            features = feature_map(_to_matrix(batch["statistics"]))
            fold_ids = batch["fold"].to_numpy()
            augmented = np.column_stack(
                [features, batch["label"].to_numpy() - base_rate]
            )
            for fold in range(num_folds):
                sums[fold] += features[fold_ids == fold].T @ augmented[fold_ids == fold]
        matrix_rows = sums.reshape(-1, feature_count + 1)
        yield pa.record_batch(
            {"line": np.arange(len(matrix_rows)), "sums": _to_lists(matrix_rows)}
        )

    partial_sums = examples.mapInArrow(
        aggregate_partition, "line long, sums array<double>"
    )
    matrix_rows = (
        partial_sums.groupBy("line")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    return np.array([sums.toArray() for _, sums in sorted(matrix_rows)]).reshape(
        num_folds, feature_count, -1
    )


def _solve_ridge(equations: np.ndarray, reg_param: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + reg_param * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    examples: DataFrame,
    feature_map: FourierFeatureMap,
    out_of_fold_weights: np.ndarray,
    base_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending ridge scores and their calibrated probabilities.

    `out_of_fold_weights[n]` holds the weights fitted without fold n.
    """

    def compute_score_bins(statistics: pa.Array, fold_ids: pa.Array) -> pa.Array:
        centred_scores = (
            feature_map(_to_matrix(statistics))
            * out_of_fold_weights[fold_ids.to_numpy()]
        ).sum(axis=1)
        return pa.array(
            np.round(np.clip(centred_scores + base_rate, *_SCORE_RANGE) * _SCORE_STEPS)
        )

    binned = examples.withColumn(
        "step", F.arrow_udf(compute_score_bins, DoubleType())("statistics", "fold")
    )
    histogram = binned.groupBy("step").agg(F.sum("label"), F.count("*")).collect()
    bins, sums, counts = np.transpose(sorted(histogram))
    return bins / _SCORE_STEPS, isotonic_fit(sums, counts)


def _to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
