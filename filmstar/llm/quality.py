"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel, which makes the model
linear. Each partition computes partial sums of the normal equations, so all labelled rows are used
and only a fixed-size matrix is collected. The sums are kept per fold so that every row gets an
out-of-fold score, and isotonic regression calibrates those scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.llm.text_statistics import TextStatistics, text_statistics
from filmstar.llm.vectors import as_matrix
from filmstar.operators.skew import skew_join
from filmstar.runtime import materialize, materialize_measured
from filmstar.sizing import coalesce_for_row_count

_N_STATISTICS = len(TextStatistics._fields)
_FOLDS = 4
_SCORE_BINS = 500

# Lower bound on the scale, so standardization does not amplify noise in near-constant ratios.
_MIN_SCALE = 0.05


def score_quality(
    documents: DataFrame, labels: DataFrame, n_features: int = 256, ridge: float = 0.05
) -> DataFrame:
    """Return (doc_id, score) for each (doc_id, text) row; the score is the probability of label 1.

    ``labels`` holds (doc_id, quality) for any subset of the documents. Null and unmatched labels
    are ignored, and multiple labels for a document are averaged. With no labels, every score is
    0.5. A score depends only on the text, and null text is treated as empty. Duplicate rows are
    each scored and each used for training. Other columns are ignored.
    """
    statistics = materialize(text_statistics(documents))
    model = fit_quality_model(statistics, labels, n_features, ridge)

    @F.arrow_udf("double")
    def predict_probability(rows: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(rows))

    return statistics.select("doc_id", predict_probability("statistics").alias("score"))


class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel over standardized statistics."""

    def __init__(self, spreads: np.ndarray, size: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.size = size
        self.bandwidths = np.maximum(spreads, _MIN_SCALE) * np.sqrt(len(spreads))
        self._frequencies = (
            rng.standard_normal((len(spreads), size)) / self.bandwidths[:, None]
        )
        self._phases = rng.uniform(0, 2 * np.pi, size)

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Return one feature row per text, with a trailing column of ones for the intercept."""
        angles = (
            as_matrix(statistics, len(self.bandwidths)) @ self._frequencies
            + self._phases
        )
        return np.column_stack(
            [np.sqrt(2 / self.size) * np.cos(angles), np.ones(len(angles))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, and the points of the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    curve: np.ndarray

    def probabilities(self, statistics: pa.Array) -> np.ndarray:
        """Return calibrated scores for an array of ``TextStatistics``."""
        return np.interp(self.features.of(statistics) @ self.weights, *self.curve)


def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, n_features: int, ridge: float
) -> QualityModel:
    """Fit the model on all labelled rows of the ``text_statistics`` output."""
    is_positive = (F.col("quality") == 1).cast("double")
    mean_labels = (
        labels.groupBy("doc_id").agg(F.avg(is_positive).alias("label")).dropna()
    )
    stddevs = (
        F.expr(f"nvl(stddev_pop(statistics[{i}]), 0)") for i in range(_N_STATISTICS)
    )
    train_df, metrics = materialize_measured(
        skew_join(statistics, mean_labels, "doc_id").selectExpr(
            "statistics", "label", f"pmod(hash(doc_id, 'fold'), {_FOLDS}) AS fold"
        ),
        n_rows=F.count("*"),
        spreads=F.array(*stddevs),
    )
    train_df = coalesce_for_row_count(train_df, metrics["n_rows"])
    features = FourierFeatures(np.array(metrics["spreads"]), n_features)
    equations = _build_normal_equations(train_df, features)
    total = equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total - held_out, ridge) for held_out in equations]
    )
    curve = _fit_calibration_curve(train_df, features, out_of_fold_weights)
    return QualityModel(features, _solve_ridge(total, ridge), curve)


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Pool adjacent violators (PAVA) and return each pool's mean score and positive rate.

    The arguments are per-bin sums, ordered by bin score.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    sums = np.array(pools).T
    return sums[:2] / sums[2]


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return each fold's feature Gram matrix, with the right-hand side as its last column."""
    shape = (_FOLDS, features.size + 1, features.size + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for fold in range(_FOLDS):
                fold_rows = batch.filter(batch["fold"].to_numpy() == fold)
                design = features.of(fold_rows["statistics"])
                sums[fold] += design.T @ np.column_stack(
                    [design, fold_rows["label"].to_numpy()]
                )
        cells = np.flatnonzero(np.triu(sums))
        yield pa.record_batch({"cell": cells, "value": sums.ravel()[cells]})

    partial_sums = train_df.mapInArrow(sum_partition, "cell bigint, value double")
    cells, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    equations = np.zeros(shape)
    equations.ravel()[cells.to_numpy()] = values.to_numpy()
    equations[:, :, :-1] += np.triu(equations[:, :, :-1], 1).transpose(0, 2, 1)
    return equations


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    """Solve for the ridge weights, leaving the intercept almost unpenalized."""
    penalties = np.append(np.full(len(equations) - 1, ridge), 1e-6)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _fit_calibration_curve(
    train_df: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> np.ndarray:
    @F.arrow_udf("double")
    def score_out_of_fold(rows: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (features.of(rows) * out_of_fold_weights[folds.to_numpy()]).sum(axis=1)
        return pa.array(np.clip(scores, -1, 2))

    bins = (
        train_df.withColumn("score", score_out_of_fold("statistics", "fold"))
        .groupBy(F.floor(F.col("score") * _SCORE_BINS))
        .agg(F.sum("score"), F.sum("label"), F.count("*"))
        .collect()
    )
    if not bins:
        return np.array([[0.0], [0.5]])
    _, scores, positives, counts = np.array(sorted(map(tuple, bins))).T
    return fit_isotonic_curve(scores, positives, counts)
