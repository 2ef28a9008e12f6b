"""Connected components and shortest-path distances for people linked by shared films."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.operators.components import connected_components
from filmstar.operators.skew import HotKeys, skew_join
from filmstar.runtime import materialize, materialize_measured
from filmstar.sizing import coalesce_for_row_count

# Without hot keys, the number of BFS steps between checkpoints doubles up to this limit.
_MAX_UNCHECKED_STEPS = 8

_TOP_FILM_CANDIDATES = 10


def collaboration_components(credits: DataFrame) -> DataFrame:
    """Return each person's component id (its minimum person id) and its person and film counts.

    Each person in a film is linked to the film's minimum person id (``lead``), not to every other.
    """
    edges = credits.select("movie_id", "name_id")
    representatives = materialize(
        edges.groupBy("movie_id").agg(F.min("name_id").alias("lead"))
    )
    components = connected_components(
        skew_join(edges, representatives, "movie_id").select("name_id", "lead")
    )
    members = materialize(
        edges.selectExpr("name_id", "0 AS films_led")
        .union(representatives.selectExpr("lead", "1"))
        .groupBy("name_id")
        .agg(F.sum("films_led").alias("films_led"))
        .join(components, F.expr("name_id = node"), "left")
        .selectExpr(
            "name_id", "coalesce(component, name_id) AS component_id", "films_led"
        )
    )
    return (
        HotKeys.find(members, "component_id")
        .with_totals(members, n_people=F.count("*"), n_movies=F.sum("films_led"))
        .drop("films_led")
    )


def most_voted_film(credits: DataFrame, ratings: DataFrame) -> str | None:
    """Return the id of the most-voted film that has credits, breaking ties by smallest id."""
    by_votes = [F.desc("total_votes"), "movie_id"]
    top_film_ids = [
        row.movie_id for row in ratings.orderBy(*by_votes).take(_TOP_FILM_CANDIDATES)
    ]
    # One of the top films almost always has credits; fall back to all films only if none does.
    for film_filter in (F.col("movie_id").isin(top_film_ids), F.lit(True)):
        credited_films = credits.filter(film_filter).select("movie_id").distinct()
        top_film = (
            ratings.filter(film_filter)
            .join(credited_films, "movie_id", "semi")
            .orderBy(*by_votes)
            .first()
        )
        if top_film is not None:
            return top_film.movie_id
    return None


def degrees_of_separation(credits: DataFrame, start_film: str | None) -> DataFrame:
    """Compute each person's distance, in shared-film hops, from those credited in ``start_film``.

    ``via_movie_id`` is the smallest film id shared with someone one hop closer. Both columns are
    null for unreachable people. The breadth-first search has no depth limit; credits of visited
    people are pruned as it runs, which keeps the long tail of iterations cheap.
    """
    is_start = F.col("movie_id") == F.lit(start_film)
    state = credits.select(
        "movie_id", "name_id", F.when(is_start, F.expr("0L")).alias("level")
    )
    visited_dfs, checkpoint_interval = [], 2
    while True:
        hot_people = HotKeys.find(state, "name_id")
        hot_films = HotKeys.find(state, "movie_id")
        for _ in range(1 if hot_people or hot_films else checkpoint_interval):
            state = _bfs_step(state, hot_people, hot_films)
        state, metrics = materialize_measured(
            state,
            frontier=F.expr("count_if(distance IS NULL AND level IS NOT NULL)"),
            remaining=F.expr("count_if(distance IS NULL)"),
        )
        if not metrics["frontier"]:
            break
        visited_dfs.append(state.filter("distance IS NOT NULL"))
        state = coalesce_for_row_count(
            state.filter("distance IS NULL"), metrics["remaining"]
        )
        checkpoint_interval = min(2 * checkpoint_interval, _MAX_UNCHECKED_STEPS)
    return (
        reduce(DataFrame.unionByName, visited_dfs, state)
        .selectExpr(
            "name_id", "distance", "IF(distance > 0, movie_id, NULL) AS via_movie_id"
        )
        .distinct()
    )


def _bfs_step(state: DataFrame, hot_people: HotKeys, hot_films: HotKeys) -> DataFrame:
    """Visit the people in films that have a ``level`` and assign their other films the next level.

    For each visited person, keep only the credit through which they were reached.
    """
    with_distances = hot_people.with_totals(
        state.drop("distance"),
        distance=F.min("level"),
        via=F.expr("min(IF(level IS NULL, NULL, movie_id))"),
    )
    return (
        hot_films.with_totals(with_distances, nearest=F.min("distance"))
        .filter("distance IS NULL OR movie_id = via")
        .selectExpr(
            "movie_id", "name_id", "coalesce(level, nearest + 1) AS level", "distance"
        )
    )
