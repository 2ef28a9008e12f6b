"""Reports that use fixed-size sketches to avoid the full shuffle of an exact aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.functions.temporal import calendar_year, decade
from filmstar.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    fits_sketch,
)
from filmstar.operators.skew import skew_join
from filmstar.plans.film_grain import credits, films

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_REGISTER_BITS = 14

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# With N counters per possible heavy hitter, at most 1/N of the counters can reach the
# frequency threshold.
_COUNTERS_PER_HEAVY_HITTER = 32


def people_per_genre_year(
    movies: DataFrame,
    genres: DataFrame,
    role_mapping: DataFrame,
    director_mapping: DataFrame,
) -> DataFrame:
    """Estimate the number of distinct people per genre and year; null marks a subtotal.

    Distinct counts are not additive, so totals are computed by merging the HyperLogLog sketches
    of the individual (genre, year) groups.
    """
    years = movies.select(
        "movie_id", calendar_year("date_published").alias("year")
    ).distinct()
    hashed_credits = credits(role_mapping, director_mapping).select(
        "movie_id", F.xxhash64("name_id").alias("who")
    )
    return (
        skew_join(hashed_credits, years.join(genres.distinct(), "movie_id"), "movie_id")
        .groupBy("genre", "year")
        .agg(F.hll_sketch_agg("who", _HLL_REGISTER_BITS).alias("sketch"))
        .cube("genre", "year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_people"))
    )


def income_quantiles(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of reported income per genre and decade.

    Falls back to exact quantiles, using a second pass, if any income is too large for the sketch.
    """
    income_col = "worldwide_gross_income"
    genre_films = (
        films(movies, "date_published", income_col)
        .join(genres.distinct(), "movie_id")
        .withColumn("decade", decade("date_published"))
    )
    quantile_fn = (
        approximate_quantiles if fits_sketch(movies, income_col) else exact_quantiles
    )
    quantiles = quantile_fn(genre_films, ["genre", "decade"], income_col, _QUANTILES)
    return quantiles.withColumnRenamed("n_values", "n_movies")


def find_heavy_hitters(role_mapping: DataFrame, k: int = 1_000) -> DataFrame:
    """Find ids in at least ``1/k`` of cast rows, such as prolific actors and placeholders.

    The first pass counts rows in a fixed number of hash buckets. An id can only be frequent if
    its bucket is, so the second pass computes exact counts only for ids in those buckets. Other
    ids are never shuffled (Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    n_counters = k * _COUNTERS_PER_HEAVY_HITTER
    ids = role_mapping.selectExpr(
        "name_id", f"pmod(xxhash64(name_id), {n_counters}) AS counter"
    )
    total_rows = role_mapping.count()
    is_frequent = f"count * {k} >= {total_rows}"
    # Safe to broadcast: at most `k` counters can reach the threshold.
    frequent_counters = F.broadcast(ids.groupBy("counter").count().filter(is_frequent))
    return (
        ids.join(frequent_counters, "counter", "semi")
        .groupBy("name_id")
        .count()
        .filter(is_frequent)
        .selectExpr("name_id", "count AS n_rows", f"{total_rows}L AS total_rows")
    )
