"""Ingestion steps that load delivered files into warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstar.plans.queries import MID_YEAR, create_stage
from filmstar.plans.refresh import table_sizes
from filmstar.plans.staging import (
    LOAD_LOG,
    StrictStaging,
    find_invalid_lines,
    filter_table_lines,
)
from filmstar.plans.star import build_movie_dimension
from filmstar.runtime import run_concurrently
from filmstar.schemas import GENRES, MOVIES, PERSONS, RATINGS, FileFormat, SourceTable
from filmstar.sources.delimited import split_lines
from filmstar.sources.stage import FILE_KEY, read_stage
from filmstar.sources.tables import read_catalogue, read_table
from filmstar.sources.warehouse import BATCH_COLUMN, Warehouse


def publish_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the six source tables into a named database and return the sizes of the copies."""
    warehouse = Warehouse.scratch(spark)
    tables = read_catalogue(spark, data_dir)._asdict()
    stored_dfs = run_concurrently(
        spark, [partial(warehouse.replace, *item) for item in tables.items()]
    )
    return table_sizes(dict(zip(tables, stored_dfs)))


def typed_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the genre staging table with its declared schema and load it from the catalogue."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create(GENRES.staging_name, GENRES.schema)
    warehouse.append(GENRES.staging_name, read_table(spark, data_dir, GENRES.name))
    return warehouse.table(GENRES.staging_name)


def stage_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their line and character counts."""
    return (
        read_stage(spark, create_stage(spark, data_dir))
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("n_lines"), F.sum(F.length("line")).alias("n_characters")
        )
    )


def csv_quoted_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the person files into unquoted string fields, without applying null tokens."""
    return _text_fields(spark, data_dir, PERSONS, FileFormat(null_tokens=()))


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movie files into string fields, converting their null tokens to null."""
    return _text_fields(spark, data_dir, MOVIES, MOVIES.file_format)


def csv_format_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the person files, overriding their format to treat 'NULL' as a null token."""
    return _text_fields(
        spark, data_dir, PERSONS, PERSONS.file_format.with_null_tokens("NULL")
    )


def copy_into(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files into staging in half-year increments, and return the load log."""
    lines = read_stage(spark, create_stage(spark, data_dir, RATINGS))
    staging = StrictStaging(Warehouse.scratch(spark), [RATINGS])
    staging.reset()
    staging.load(lines.filter(F.col("delivery") < MID_YEAR))
    staging.load(lines)
    return staging.warehouse.table(LOAD_LOG).drop(BATCH_COLUMN)


def load_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines by file name and reject reason."""
    invalid_lines = find_invalid_lines(read_table(spark, data_dir, "stage_lines"))
    return invalid_lines.groupBy("file_name", "reason").agg(
        F.count("*").alias("n_lines")
    )


def ctas_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stored ratings table by replacing it with its own distinct rows."""
    warehouse = Warehouse.scratch(spark)
    stored_ratings = warehouse.replace(
        RATINGS.name, read_table(spark, data_dir, RATINGS.name)
    )
    return warehouse.replace(RATINGS.name, stored_ratings.distinct())


def drop_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movie dimension from staged lines, and read it after dropping the staging tables."""
    staging = StrictStaging(Warehouse.scratch(spark), [MOVIES, GENRES])
    staging.reset()
    staging.load(read_table(spark, data_dir, "stage_lines"))
    dim_movie = build_movie_dimension(staging.rows(MOVIES), staging.rows(GENRES))
    staging.warehouse.replace("dim_movie", dim_movie)
    staging.drop()
    return staging.warehouse.table("dim_movie")


def _text_fields(
    spark: SparkSession, data_dir: str, table: SourceTable, file_format: FileFormat
) -> DataFrame:
    lines = filter_table_lines(read_table(spark, data_dir, "stage_lines"), table)
    column_names = [field.name for field in table.fields]
    return split_lines(lines.select("line_id", "line"), column_names, file_format).drop(
        "line"
    )
