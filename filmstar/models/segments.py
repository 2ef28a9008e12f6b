"""Cluster similar films into segments, as an alternative to the fixed bands.

Uses k-means, initialised by k-means|| (Bahmani et al., "Scalable K-Means++", 2012) over all films.
MLlib's initialisation depends on how the input is partitioned; here sampling uses a hash of each
point, so the same films always give the same segments.
"""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from filmstar.functions.arithmetic import variance_or_null
from filmstar.functions.bands import is_valid_rating
from filmstar.plans.film_grain import film_ratings, films
from filmstar.runtime import materialize

_FEATURES = ("duration", "avg_rating", "ln(total_votes)", "year(date_published)")
_SCALED_COLUMNS = [f"x{i}" for i in range(len(_FEATURES))]

_SAMPLING_ROUNDS = 3
_SAMPLES_PER_SEGMENT = 2
_INIT_TRIALS = 20
_INIT_ITERATIONS = 20

# K-means has converged when at most this fraction of films would be reassigned to another segment.
_CONVERGENCE_THRESHOLD = 0.02

# Round means so that floating-point summation order across tasks cannot change a film's segment.
_ROUNDING_DIGITS = 10


def movie_segments(
    movies: DataFrame, ratings: DataFrame, n_segments: int = 8
) -> DataFrame:
    """Return each rated film's segment and its distance to the segment mean.

    The features are duration, rating, log votes and release year, each scaled to mean 0 and
    standard deviation 1. Fewer than ``n_segments`` segments are returned only if there are fewer
    distinct points.
    """
    points = _standardise_features(
        films(movies, "date_published", "duration")
        .filter("duration >= 0")
        .join(
            film_ratings(ratings).filter(is_valid_rating()).filter("total_votes > 0"),
            "movie_id",
        )
    )
    candidates = _sample_candidate_centres(points, n_segments)
    if not len(candidates):
        return points.selectExpr("movie_id", "0L AS segment", "0D AS distance")
    seeds, weights, _ = _segment_means(points, candidates)
    centres = _initialise_centres(seeds, weights, n_segments)
    means, sizes, _ = _segment_means(points, centres)
    while True:
        if not sizes.all() and (
            farthest := _sample_by_distance(points, means[sizes > 0], 1)
        ):
            means[sizes.argmin()] = farthest[0]
        next_means, next_sizes, reassigned_fraction = _segment_means(
            points, means, centres
        )
        if reassigned_fraction <= _CONVERGENCE_THRESHOLD and (
            sizes.all() or not farthest
        ):
            break
        centres = means
        means = next_means
        sizes = next_sizes
    return points.selectExpr(
        "*", f"{_nearest_centre_sql(centres)} AS segment"
    ).selectExpr(
        "movie_id",
        "segment",
        f"sqrt({_squared_distances_sql(means)}[int(segment)]) AS distance",
    )


def _standardise_features(df: DataFrame) -> DataFrame:
    raw_features = materialize(
        df.selectExpr(
            "movie_id",
            *(f"double({f}) AS {x}" for f, x in zip(_FEATURES, _SCALED_COLUMNS)),
        )
    )
    stats = raw_features.select(
        *(F.array(F.avg(x), F.sqrt(variance_or_null(x))) for x in _SCALED_COLUMNS)
    ).first()
    scaled_exprs = []
    for column, column_stats in zip(_SCALED_COLUMNS, stats):
        mean, stddev = (round(value or 0.0, _ROUNDING_DIGITS) for value in column_stats)
        scaled_exprs.append(f"({column} - {mean}D) / {stddev}D" if stddev else "0D")
    return raw_features.selectExpr("movie_id", *scaled_exprs).toDF(
        "movie_id", *_SCALED_COLUMNS
    )


def _sample_candidate_centres(points: DataFrame, n_segments: int) -> np.ndarray:
    """Sample candidate centres in rounds, favouring points far from all earlier candidates."""
    point_counts = materialize(points.groupBy(*_SCALED_COLUMNS).count())
    candidates = np.empty((0, len(_SCALED_COLUMNS)))
    for round_index in count():
        # Taking the smallest exponential keys gives a weighted sample without replacement.
        key_sql = f"-ln((shiftrightunsigned(xxhash64({round_index}, *), 12) + 1) / {2**52 + 1}) / count"
        sampled = _sample_by_distance(
            point_counts, candidates, _SAMPLES_PER_SEGMENT * n_segments, key_sql
        )
        candidates = np.vstack([candidates, *sampled])
        if not sampled or round_index + 1 == _SAMPLING_ROUNDS:
            return candidates


def _sample_by_distance(
    points: DataFrame, centres: np.ndarray, size: int, key_sql: str = "1"
) -> list[Row]:
    """Return the points with the smallest ``key_sql`` / squared distance to the nearest centre."""
    distance_sql = (
        f"array_min({_squared_distances_sql(centres)})" if len(centres) else "1"
    )
    eligible = points.selectExpr(
        *_SCALED_COLUMNS, f"{key_sql} AS key", f"{distance_sql} AS gap"
    ).filter("gap > 1e-18")
    return (
        eligible.orderBy(F.expr("key / gap"), *_SCALED_COLUMNS)
        .select(*_SCALED_COLUMNS)
        .take(size)
    )


def _segment_means(
    points: DataFrame, centres: np.ndarray, prev_centres: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return segment means, sizes and the fraction of films reassigned since ``prev_centres``."""
    prev_segment_sql = (
        "NULL" if prev_centres is None else _nearest_centre_sql(prev_centres)
    )
    segments = (
        points.selectExpr(
            "*",
            f"{_nearest_centre_sql(centres)} AS segment",
            f"{prev_segment_sql} AS earlier",
        )
        .groupBy("segment")
        .agg(
            F.expr("count(*) AS n_films"),
            F.expr("count_if(segment != earlier) AS n_moved"),
            F.array(*map(F.avg, _SCALED_COLUMNS)).alias("mean"),
        )
        .collect()
    )
    means = centres.copy()
    sizes = np.zeros(len(centres))
    for row in segments:
        means[row.segment] = np.round(row.mean, _ROUNDING_DIGITS)
        sizes[row.segment] = row.n_films
    return means, sizes, sum(row.n_moved for row in segments) / sizes.sum()


def _squared_distances_sql(centres: np.ndarray) -> str:
    sums = (
        " + ".join(
            f"pow({column} - {float(value)}D, 2)"
            for column, value in zip(_SCALED_COLUMNS, centre)
        )
        for centre in centres
    )
    return f"array({', '.join(sums)})"


def _nearest_centre_sql(centres: np.ndarray) -> str:
    distances = _squared_distances_sql(centres)
    return f"array_position({distances}, array_min({distances})) - 1"


def _initialise_centres(
    seeds: np.ndarray, weights: np.ndarray, n_segments: int
) -> np.ndarray:
    """Return the lowest-cost centres of several k-means++ runs on seeds weighted by film count."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((seeds[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def run_trial() -> np.ndarray:
        centres, sampling_weights = seeds[:0], weights
        while len(centres) < n_segments and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(seeds, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_INIT_ITERATIONS):
            nearest = squared_distances(centres).argmin(axis=1)
            for segment in np.unique(nearest[weights > 0]):
                centres[segment] = np.average(
                    seeds, axis=0, weights=weights * (nearest == segment)
                )
        return centres

    trials = [run_trial() for _ in range(_INIT_TRIALS)]
    return min(
        trials, key=lambda centres: squared_distances(centres).min(axis=1) @ weights
    )
