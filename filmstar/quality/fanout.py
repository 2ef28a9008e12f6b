"""Audit join fan-out and its effect on dashboard metrics without materializing the star schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.analytics.genres import films_by_genre
from filmstar.functions.arithmetic import rounded_mean
from filmstar.operators.skew import HotKeys
from filmstar.plans.dashboard import genre_income_rating
from filmstar.plans.star import DerivedStar
from filmstar.sources.tables import Catalogue

_STATUS = """
    CASE WHEN time_rows = 0 THEN 'no_movie'
         WHEN rating_rows = 0 THEN 'no_rating'
         WHEN n_genres = 0 THEN 'no_genre'
         WHEN n_directors = 0 THEN 'no_director'
         WHEN n_versions = 0 THEN 'no_person'
         WHEN person_rows = 0 THEN 'no_role'
         ELSE 'ok' END"""


def fact_fanout_audit(catalogue: Catalogue) -> DataFrame:
    """Return the four fan-out factors and first missing input for each movie in movies or ratings.

    ``fact_rows`` sums to the fact table's row count, so its size can be checked before a build.
    """
    movies, persons, ratings, genres, director_mapping, role_mapping = catalogue
    # Safe to broadcast: at most one row per calendar day.
    date_counts = F.broadcast(
        movies.groupBy("date_published").agg(F.count("*").alias("time_rows"))
    )
    person_counts = _sum_by_key(
        "name_id",
        persons.distinct().selectExpr("name_id", "1 AS n_versions"),
        role_mapping.drop("movie_id")
        .distinct()
        .selectExpr("name_id", "1 AS n_categories"),
    )
    directors = HotKeys.find(director_mapping, "name_id").join(
        director_mapping.distinct(), person_counts, "left"
    )
    fanout_factors = _sum_by_key(
        "movie_id",
        ratings.selectExpr("movie_id", "1 AS rating_rows"),
        genres.distinct().selectExpr("movie_id", "1 AS n_genres"),
        movies.distinct()
        .join(date_counts, "date_published")
        .select("movie_id", "time_rows"),
        directors.selectExpr(
            "movie_id",
            "1 AS n_directors",
            "n_versions",
            "n_versions * n_categories AS person_rows",
        ),
    )
    return fanout_factors.filter("time_rows > 0 OR rating_rows > 0").selectExpr(
        "movie_id",
        "rating_rows",
        "n_genres",
        "person_rows",
        "time_rows",
        "rating_rows * n_genres * person_rows * time_rows AS fact_rows",
        f"{_STATUS} AS status",
    )


def weighting_bias(catalogue: Catalogue) -> DataFrame:
    """Compare the dashboard's mean income and rating per genre with unweighted per-movie means.

    The dashboard means are null for a genre with no movies in the fact table.
    """
    unweighted_means = (
        films_by_genre(catalogue.movies, catalogue.ratings, catalogue.genres)
        .groupBy("genre")
        .agg(
            rounded_mean("income").alias("income"),
            rounded_mean("avg_rating").alias("rating"),
        )
    )
    dashboard_means = genre_income_rating(DerivedStar(catalogue))
    return unweighted_means.join(dashboard_means, "genre", "left").selectExpr(
        "genre",
        "avg_income AS charted_income",
        "income AS per_film_income",
        "avg_income - income AS income_bias",
        "avg_rating AS charted_rating",
        "rating AS per_film_rating",
        "avg_rating - rating AS rating_bias",
    )


def _sum_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum each column by ``key`` (0 if absent), with one shuffle and no joins."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    sums = [
        F.expr(f"coalesce(sum({col}), 0) AS {col}")
        for col in unioned.columns
        if col != key
    ]
    return unioned.groupBy(key).agg(*sums)
