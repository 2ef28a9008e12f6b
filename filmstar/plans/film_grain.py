"""The catalogue deduplicated to one row per film, and a star schema at that grain.

Loads do not enforce primary keys, so a film may have conflicting rows and ratings. These functions
define the deduplication rules shared by every job that needs one row per film.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.functions.bands import movie_band_columns, rating_score
from filmstar.operators.ranking import greatest_per_key
from filmstar.plans.star import build_date_dimension
from filmstar.runtime import run_concurrently
from filmstar.schemas import MOVIE_ATTRIBUTES, RATING_MEASURES
from filmstar.sources.versioned import VersionedTables
from filmstar.sources.warehouse import Warehouse

FACT_FILM = "fact_film"
DIM_FILM = "dim_film"
DIM_FILM_DATE = "dim_film_date"
GENRE_BRIDGE = "bridge_film_genre"
DIRECTOR_BRIDGE = "bridge_film_director"
FILM_STAR_TABLES = (DIM_FILM, DIM_FILM_DATE, GENRE_BRIDGE, DIRECTOR_BRIDGE, FACT_FILM)


def films(movies: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate films, keeping the first row by ``MOVIE_ATTRIBUTES`` descending, nulls last.

    If ``attributes`` are given, return only those and ``movie_id``. Columns after the last
    requested one cannot affect the result and are not read.
    """
    attributes = attributes or tuple(MOVIE_ATTRIBUTES)
    order_by = MOVIE_ATTRIBUTES[: 1 + max(map(MOVIE_ATTRIBUTES.index, attributes))]
    return greatest_per_key(movies, ["movie_id"], order_by).select(
        "movie_id", *attributes
    )


def film_ratings(ratings: DataFrame) -> DataFrame:
    """Return each film's rating with the most votes, breaking ties by highest mean, then median."""
    return greatest_per_key(
        ratings, ["movie_id"], ["total_votes", "avg_rating", "median_rating"]
    )


def credits(role_mapping: DataFrame, director_mapping: DataFrame) -> DataFrame:
    """Union acting and directing credits, keeping duplicates. A null category means directing."""
    return role_mapping.unionByName(director_mapping, allowMissingColumns=True)


def person_names(persons: DataFrame) -> DataFrame:
    """Return the lexicographically greatest name for each person."""
    return persons.groupBy("name_id").agg(F.max("name").alias("name"))


def with_sorted_list(
    df: DataFrame, mapping_df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add a sorted array of each film's distinct ``value_col`` values from ``mapping_df``."""
    arrays_df = mapping_df.groupBy("movie_id").agg(
        F.sort_array(F.collect_set(value_col)).alias(output_col)
    )
    return df.join(arrays_df, "movie_id", "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def with_genres(df: DataFrame, genres: DataFrame) -> DataFrame:
    """Add a ``genres`` array to each film, empty if the film has no genres."""
    return with_sorted_list(df, genres, "genre", "genres")


def film_star_tables(warehouse: Warehouse) -> VersionedTables:
    """Return the five film-grain star schema tables, which are always published together."""
    return VersionedTables(warehouse, "film_star_version", FILM_STAR_TABLES)


def publish_film_star(
    warehouse: Warehouse,
    movies: DataFrame,
    ratings: DataFrame,
    genres: DataFrame,
    director_mapping: DataFrame,
) -> None:
    """Publish a star schema whose fact table and film dimension are unique on ``movie_id``.

    Genres and directors are stored in bridge tables, so dimension joins never fan out measures
    and directors need no acting role. Publishing is atomic: readers see a complete version even
    if a run is interrupted.
    """
    star = film_star_tables(warehouse)
    version = uuid4().hex
    tables = {
        DIM_FILM: films(movies).withColumns(movie_band_columns()),
        DIM_FILM_DATE: build_date_dimension(movies),
        GENRE_BRIDGE: genres.select("movie_id", "genre").distinct(),
        DIRECTOR_BRIDGE: director_mapping.distinct(),
    }
    writes = [partial(star.write, name, version, df) for name, df in tables.items()]
    run_concurrently(warehouse.spark, writes)
    # One row per calendar day, so small enough to broadcast.
    date_ids_df = star.read(DIM_FILM_DATE, version).selectExpr(
        "date AS date_published", "dim_date_id"
    )
    fact_df = (
        film_ratings(ratings)
        .join(star.read(DIM_FILM, version), "movie_id")
        .join(F.broadcast(date_ids_df), "date_published")
        .select(
            "movie_id",
            "dim_date_id",
            *RATING_MEASURES,
            rating_score().alias("rating_score")
        )
    )
    star.write(FACT_FILM, version, fact_df)
    star.publish(version)


def rated_films(warehouse: Warehouse) -> DataFrame:
    """Return the published film-grain fact table with each film's genres and director ids."""
    star = film_star_tables(warehouse).read_published()
    fact_df = with_genres(star[FACT_FILM], star[GENRE_BRIDGE])
    return with_sorted_list(fact_df, star[DIRECTOR_BRIDGE], "name_id", "director_ids")
