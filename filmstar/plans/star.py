"""Build the star schema: four dimensions and a ratings fact table.

Three dimensions are not unique on their join key. A movie has one row per genre, a director has
one row per role category, and a date has one time id per movie published on it. The fact table
holds every combination, so it grows quadratically with the number of movies per date, and the
dashboard's metrics are weighted by this fan-out.

The fan-out never happens in a join. Each dimension is aggregated to row counts, the counts are
multiplied into a ``weight``, and rows are expanded only when the fact table is written.
"""

from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstar.functions.arithmetic import decimal_sum
from filmstar.functions.bands import age_category, movie_band_columns, rating_score
from filmstar.functions.temporal import date_dimension_columns, time_dimension_columns
from filmstar.operators.expansion import repeat_rows
from filmstar.operators.ordered import number_rows
from filmstar.operators.skew import HotKeys
from filmstar.runtime import materialize, materialize_measured
from filmstar.schemas import PERSONS, RATING_MEASURES
from filmstar.sources.tables import Catalogue
from filmstar.sources.versioned import VersionedTables
from filmstar.sources.warehouse import Warehouse

DIMENSIONS = ("dim_movie", "dim_person", "dim_date", "dim_time")
FACT = "fact_movie"
STAR_TABLES = (*DIMENSIONS, FACT)


def star_tables(warehouse: Warehouse) -> VersionedTables:
    """Return the warehouse's five versioned star tables, which are always published together."""
    return VersionedTables(warehouse, "star_version", STAR_TABLES)


def build_movie_dimension(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Build one row per distinct movie row and genre, with bands. Drop movies without a genre."""
    return (
        movies.distinct()
        .join(genres.distinct(), "movie_id")
        .selectExpr(
            "movie_id AS dim_movie_id",
            "title",
            "yearr",
            "duration",
            "country",
            "worldwide_gross_income",
            "languages",
            "production_company",
            "date_published",
            "genre",
        )
        .withColumns(movie_band_columns())
    )


def build_person_dimension(
    persons: DataFrame,
    role_mapping: DataFrame,
    director_mapping: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Build one row per distinct person row, role category and directed movie, with an age band.

    People without a role are dropped, including directors. ``starred_movie_id`` is the directed
    movie, or null for non-directors. Ages are computed as of ``as_of``, which defaults to today.
    """
    categories = role_mapping.select("name_id", "category").distinct()
    persons_with_roles = persons.distinct().join(categories, "name_id")
    return (
        with_directed_films(persons_with_roles, director_mapping)
        .select(*PERSONS.columns, "category", "starred_movie_id")
        .withColumnRenamed("name_id", "dim_person_id")
        .withColumn("age_category", age_category("date_of_birth", as_of))
    )


def with_directed_films(persons: DataFrame, director_mapping: DataFrame) -> DataFrame:
    """Left join each person to their directed movies as ``starred_movie_id``, handling key skew."""
    directed = director_mapping.selectExpr(
        "name_id", "movie_id AS starred_movie_id"
    ).distinct()
    hot_keys = HotKeys.find(director_mapping, "name_id")
    if not hot_keys:
        return persons.join(directed, "name_id", "left")
    is_hot = hot_keys.is_hot
    non_skewed = persons.filter(~is_hot).join(
        directed.filter(~is_hot), "name_id", "left"
    )
    return non_skewed.unionByName(
        hot_keys.join(directed.filter(is_hot), persons.filter(is_hot))
    )


def build_publication_calendar(movies: DataFrame) -> DataFrame:
    """Assign each publication date a date id and a range of time ids, one per movie row.

    Columns: date, dim_date_id, first_time_id, n_time_ids. With at most one row per calendar day,
    the result is small enough to number in a single task and to broadcast.
    """
    date_window = Window.orderBy("date")
    return (
        movies.groupBy(F.col("date_published").alias("date"))
        .agg(F.count("*").alias("n_time_ids"))
        .withColumns(
            {
                "dim_date_id": F.row_number().over(date_window).cast("bigint"),
                "first_time_id": F.sum("n_time_ids").over(date_window)
                - F.expr("n_time_ids - 1"),
            }
        )
    )


def calendar_from_dimensions(dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Rebuild the publication calendar from the date and time dimensions, reusing their ids."""
    time_id_ranges = dim_time.groupBy(F.col("timestamp").alias("date")).agg(
        F.min("dim_time_id").alias("first_time_id"), F.count("*").alias("n_time_ids")
    )
    return dim_date.select("date", "dim_date_id").join(time_id_ranges, "date")


def build_date_dimension(movies: DataFrame) -> DataFrame:
    """Build one row per publication date, with calendar attributes and ids in date order."""
    dates = build_publication_calendar(movies).select("dim_date_id", "date")
    return dates.withColumns(date_dimension_columns("date"))


def build_time_dimension(movies: DataFrame) -> DataFrame:
    """Build one row per movie row, with consecutive ids in date order. Treat dates as midnight."""
    return (
        repeat_rows(
            build_publication_calendar(movies).drop("dim_date_id"), "n_time_ids"
        )
        .selectExpr("first_time_id + copy AS dim_time_id", "date AS timestamp")
        .withColumns(time_dimension_columns("timestamp"))
    )


def build_clock_dimension(
    events: DataFrame, timestamp_col: str, event_id_col: str
) -> DataFrame:
    """Build a time dimension with one row per event, numbered in ``timestamp_col`` order.

    Rows with the same timestamp are otherwise identical, so ties can be broken arbitrarily. Salting
    by event id and input partition spreads a hot timestamp across tasks.
    """
    salt_expr = f"hash({event_id_col}, spark_partition_id()) AS scatter"
    salted_timestamps = events.selectExpr(f"{timestamp_col} AS timestamp", salt_expr)
    return (
        number_rows(salted_timestamps, ["timestamp", "scatter"], "dim_time_id")
        .select("dim_time_id", "timestamp")
        .withColumns(time_dimension_columns("timestamp"))
    )


def build_fact_links(
    dim_movie: DataFrame,
    dim_person: DataFrame,
    calendar: DataFrame,
    hot_movie_keys: HotKeys,
) -> DataFrame:
    """Return the dimension keys to join to each movie's ratings, with their fan-out counts.

    The grain is one row per movie, director and publication date. Each row represents ``copies``
    identical fact rows for each of the date's time ids. ``hot_movie_keys`` identifies movies with
    enough directors to skew the join.
    """
    movie_counts = (
        dim_movie.groupBy(F.col("dim_movie_id").alias("movie_id"), "date_published")
        .agg(F.count("*").alias("film_rows"))
        .join(F.broadcast(calendar), F.expr("date_published = date"))
    )
    director_counts = (
        _filter_directors(dim_person)
        .groupBy(F.col("starred_movie_id").alias("movie_id"), "dim_person_id")
        .agg(F.count("*").alias("person_rows"))
    )
    return (
        hot_movie_keys.named("movie_id")
        .join(director_counts, movie_counts)
        .selectExpr(
            "movie_id",
            "dim_person_id AS person_id",
            "dim_date_id AS dim_dateId",
            "first_time_id",
            "n_time_ids",
            "film_rows * person_rows AS copies",
        )
    )


def weighted_fact(
    ratings: DataFrame, links: DataFrame, hot_movie_keys: HotKeys
) -> DataFrame:
    """Build the fact table with a ``weight`` instead of repeated rows, so it scales linearly.

    Each row also includes its time id range as first_time_id and n_time_ids.
    """
    rating_counts = ratings.groupBy("movie_id", *RATING_MEASURES).agg(
        F.count("*").alias("repeats")
    )
    return (
        hot_movie_keys.named("movie_id")
        .join(links, rating_counts)
        .withColumn("rating_score", rating_score())
        .selectExpr(
            "movie_id AS fact_movie_id",
            "person_id",
            "dim_dateId",
            *RATING_MEASURES,
            "rating_score",
            "repeats * copies * n_time_ids AS weight",
            "first_time_id",
            "n_time_ids",
        )
    )


class FactRows:
    """Fact rows that combine each rating with its movie's rows in the four stored dimensions.

    ``compact`` has the fact table's columns plus a ``weight``, with one row per time id range.
    """

    def __init__(
        self,
        ratings: DataFrame,
        dim_movie: DataFrame,
        dim_person: DataFrame,
        dim_date: DataFrame,
        dim_time: DataFrame,
    ):
        hot_keys = HotKeys.find(_filter_directors(dim_person), "starred_movie_id")
        links = build_fact_links(
            dim_movie,
            dim_person,
            calendar_from_dimensions(dim_date, dim_time),
            hot_keys,
        )
        self._weighted, metrics = materialize_measured(
            weighted_fact(ratings, links, hot_keys), n_rows=decimal_sum("weight")
        )
        self.n_rows = int(metrics["n_rows"] or 0)
        self.compact = self._weighted.selectExpr(
            *self._columns("first_time_id"), "weight"
        )

    def expanded(self) -> DataFrame:
        """Expand the weighted rows into the full fact table, scaling parallelism to its size."""
        expanded_rows = repeat_rows(self._weighted, "weight", n_copies=self.n_rows)
        return expanded_rows.selectExpr(
            *self._columns("first_time_id + copy % n_time_ids")
        )

    @staticmethod
    def _columns(time_id_expr: str) -> list[str]:
        keys = [
            "person_id",
            "dim_dateId",
            f"{time_id_expr} dim_timeId",
            "fact_movie_id dim_movie_id",
        ]
        return ["fact_movie_id", *RATING_MEASURES, *keys, "rating_score"]


def _filter_directors(dim_person: DataFrame) -> DataFrame:
    return dim_person.filter("starred_movie_id IS NOT NULL")


class DerivedStar:
    """A star schema derived lazily from a catalogue, for reports that need no stored tables."""

    def __init__(self, catalogue: Catalogue, as_of: date | None = None):
        self.catalogue = catalogue
        self.as_of = as_of

    @cached_property
    def dim_movie(self) -> DataFrame:
        """See ``build_movie_dimension``."""
        # Spark infers this filter for date joins. Applying it here lets all uses share one shuffle.
        dated_movies = self.catalogue.movies.filter("date_published IS NOT NULL")
        return build_movie_dimension(dated_movies, self.catalogue.genres)

    @cached_property
    def dim_person(self) -> DataFrame:
        """See ``build_person_dimension``."""
        catalogue = self.catalogue
        return build_person_dimension(
            catalogue.persons,
            catalogue.role_mapping,
            catalogue.director_mapping,
            self.as_of,
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        """See ``build_date_dimension``."""
        return build_date_dimension(self.catalogue.movies)

    @cached_property
    def dim_time(self) -> DataFrame:
        """See ``build_time_dimension``."""
        return build_time_dimension(self.catalogue.movies)

    @cached_property
    def links(self) -> DataFrame:
        """See ``build_fact_links``."""
        calendar = build_publication_calendar(self.catalogue.movies)
        return build_fact_links(
            self.dim_movie, self.dim_person, calendar, self._crowded_films
        )

    @cached_property
    def weighted_fact(self) -> DataFrame:
        """See ``weighted_fact``."""
        return weighted_fact(self.catalogue.ratings, self.links, self._crowded_films)

    @cached_property
    def _crowded_films(self) -> HotKeys:
        return HotKeys.find(self.catalogue.director_mapping, "movie_id")


class StoredStar:
    """A snapshot of the warehouse's five star tables at the currently published version."""

    def __init__(self, warehouse: Warehouse):
        self.tables = star_tables(warehouse).read_published()
        self.dim_movie, self.dim_person, self.dim_date = map(
            self.tables.get, DIMENSIONS[:3]
        )

    @cached_property
    def weighted_fact(self) -> DataFrame:
        """Pre-aggregate and materialize the fact table so the reports share a single scan."""
        grouped_fact = self.tables[FACT].groupBy(
            "fact_movie_id", "person_id", "avg_rating"
        )
        return materialize(grouped_fact.agg(F.count("*").alias("weight")))


class Star(Protocol):
    """The star schema interface that the reports read from."""

    dim_movie: DataFrame
    dim_person: DataFrame
    dim_date: DataFrame
    weighted_fact: DataFrame
