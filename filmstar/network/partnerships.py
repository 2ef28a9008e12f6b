"""Directors and performers who work together repeatedly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.functions.arithmetic import rounded_ratio
from filmstar.operators.ranking import greatest_per_key
from filmstar.operators.skew import HotKeys
from filmstar.plans.film_grain import film_ratings

_PAIR_KEY = ["director_id", "performer_id"]

_MANY_DIRECTORS_THRESHOLD = 100


def director_performer_partnerships(
    director_mapping: DataFrame, role_mapping: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return pairs sharing two or more films, with mean ratings for those and the director's other films."""
    director_films = (
        HotKeys.find(director_mapping, "movie_id")
        .join(director_mapping.distinct(), film_ratings(ratings), "left")
        .selectExpr("movie_id", "name_id AS director_id", "avg_rating")
    )
    director_totals = director_films.groupBy("director_id").agg(
        F.expr("sum(avg_rating) AS sum_in_all"), F.expr("count(avg_rating) AS n_in_all")
    )
    hot_directors = HotKeys.find(director_mapping, "name_id").named("director_id")
    many_director_films = HotKeys.with_at_least(
        _MANY_DIRECTORS_THRESHOLD, director_mapping, "movie_id"
    )
    pair_totals = (
        _joint_films(director_films, role_mapping, hot_directors, many_director_films)
        .filter("director_id != performer_id")
        .groupBy(*_PAIR_KEY)
        .agg(
            F.expr("count(*) AS n_movies"),
            F.expr("coalesce(sum(avg_rating), 0) AS sum_together"),
            F.expr("count(avg_rating) AS n_together"),
        )
        .filter("n_movies >= 2")
    )
    avg_rating_apart = rounded_ratio(
        F.expr("sum_in_all - sum_together"), F.expr("n_in_all - n_together")
    )
    return hot_directors.join(pair_totals, director_totals).select(
        *_PAIR_KEY,
        "n_movies",
        rounded_ratio("sum_together", "n_together").alias("avg_rating_together"),
        avg_rating_apart.alias("avg_rating_apart"),
    )


def _joint_films(
    director_films: DataFrame,
    role_mapping: DataFrame,
    hot_directors: HotKeys,
    many_director_films: HotKeys,
) -> DataFrame:
    """Return one row per pair and shared film. Pairs that share only one film may be omitted.

    A pair with multiple shared films is still found if any one film is excluded. So among films
    with very many directors, each director's film with the largest cast is excluded from pair
    generation and only checked against the pairs found through their other films.
    """
    cast = role_mapping.selectExpr("movie_id", "name_id AS performer_id").distinct()
    hot_films = HotKeys.find(role_mapping, "movie_id")
    if not many_director_films:
        return hot_films.join(cast, director_films)
    # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
    cast_sizes = F.broadcast(
        role_mapping.filter(many_director_films.is_hot).groupBy("movie_id").count()
    )
    deferred_films = greatest_per_key(
        director_films.join(cast_sizes, "movie_id"),
        ["director_id"],
        ["count", "movie_id"],
    ).drop("count")
    expanded_pairs = hot_films.join(
        cast, director_films.join(deferred_films, ["movie_id", "director_id"], "anti")
    )
    deferred_pairs = hot_directors.join(
        expanded_pairs.select(*_PAIR_KEY).distinct(), deferred_films
    ).join(cast, ["movie_id", "performer_id"], "semi")
    return expanded_pairs.unionByName(deferred_pairs)
