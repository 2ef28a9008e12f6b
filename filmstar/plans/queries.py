"""Staging, star schema and dashboard queries over a directory of Parquet tables.

Queries that write tables use a new database in shared scratch space.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstar.plans import film_grain, star
from filmstar.plans.corrections import CorrectableStaging
from filmstar.plans.reconciliation import diff_stars
from filmstar.plans.references import ReferenceCheckedStaging
from filmstar.plans.staging import StrictStaging, TolerantStaging, filter_table_lines
from filmstar.runtime import run_concurrently, new_scratch_path
from filmstar.schemas import (
    CATALOGUE_DATE,
    DIRECTOR_MAPPING,
    GENRES,
    MOVIES,
    PERSONS,
    RATINGS,
    ROLE_MAPPING,
    SourceTable,
)
from filmstar.sources.stage import write_stage
from filmstar.sources.tables import read_catalogue, read_table, read_tables
from filmstar.sources.warehouse import Warehouse

MID_YEAR = date(2025, 7, 1)


def create_stage(
    spark: SparkSession, data_dir: str, table: SourceTable | None = None
) -> str:
    """Write ``stage_lines``, optionally filtered to one table, to files in a new stage directory."""
    lines_df = read_table(spark, data_dir, "stage_lines")
    if table is not None:
        lines_df = filter_table_lines(lines_df, table)
    stage_dir = new_scratch_path(spark)
    write_stage(lines_df, stage_dir)
    return stage_dir


def catalogue_star(spark: SparkSession, data_dir: str) -> star.DerivedStar:
    """Return the lazily evaluated star schema for the existing catalogue."""
    return star.DerivedStar(read_catalogue(spark, data_dir), CATALOGUE_DATE)


def _load(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    staging = StrictStaging(Warehouse.scratch(spark), [table])
    staging.reset()
    staging.copy_from(create_stage(spark, data_dir, table))
    return staging.rows(table)


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered film files, also parsing the strings NULL and null as nulls."""
    return _load(spark, data_dir, MOVIES)


def load_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered person files; an invalid line aborts the load of its file."""
    return _load(spark, data_dir, PERSONS)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered rating files, rounding ratings to one decimal place."""
    return _load(spark, data_dir, RATINGS)


def load_director_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered director mapping files; an invalid line aborts the load of its file."""
    return _load(spark, data_dir, DIRECTOR_MAPPING)


def load_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered genre files, whose field order is the reverse of the table's."""
    return _load(spark, data_dir, GENRES)


def load_role_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered cast files; an invalid line aborts the load of its file."""
    return _load(spark, data_dir, ROLE_MAPPING)


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all valid lines and return the quarantined lines with their rejection reasons."""
    staging = TolerantStaging(Warehouse.scratch(spark))
    staging.reset()
    staging.load(read_table(spark, data_dir, "stage_lines"))
    return staging.quarantined()


def dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie dimension: one row per film and genre, with duration and income bands."""
    dim_df = star.build_movie_dimension(
        *read_tables(spark, data_dir, "movies", "genres")
    )
    return Warehouse.scratch(spark).replace("dim_movie", dim_df)


def dim_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the person dimension at the grain of person, role category and directed film."""
    tables = read_tables(spark, data_dir, "persons", "role_mapping", "director_mapping")
    dim_df = star.build_person_dimension(*tables, as_of=CATALOGUE_DATE)
    return Warehouse.scratch(spark).replace("dim_person", dim_df)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension: every publication date with its calendar attributes."""
    dim_df = star.build_date_dimension(read_table(spark, data_dir, "movies"))
    return Warehouse.scratch(spark).replace("dim_date", dim_df)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension: one numbered row per source film row."""
    dim_df = star.build_time_dimension(read_table(spark, data_dir, "movies"))
    return Warehouse.scratch(spark).replace("dim_time", dim_df)


def clock_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all rating updates in timestamp order and add 12-hour clock attributes."""
    updates_df = read_table(spark, data_dir, "rating_updates")
    return star.build_clock_dimension(updates_df, "rated_at", "update_id")


def film_grain_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the film-grain star schema and return each rated film with genres and directors."""
    warehouse = Warehouse.scratch(spark)
    tables = read_tables(
        spark, data_dir, "movies", "ratings", "genres", "director_mapping"
    )
    film_grain.publish_film_star(warehouse, *tables)
    return film_grain.rated_films(warehouse)
