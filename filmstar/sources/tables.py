"""Read catalogue tables and feeds, stored as ``NAME.parquet`` files or directories under one root."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from filmstar.schemas import FEED_SCHEMAS, SOURCE_TABLES

_SCHEMAS = {table.name: table.schema for table in SOURCE_TABLES} | FEED_SCHEMAS


class Catalogue(NamedTuple):
    """The six source tables. They may contain duplicates, and declared keys are not enforced."""

    movies: DataFrame
    persons: DataFrame
    ratings: DataFrame
    genres: DataFrame
    director_mapping: DataFrame
    role_mapping: DataFrame

    def table(self, name: str) -> DataFrame:
        """Return a source table by name."""
        return getattr(self, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table or feed with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables or feeds, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    """Read all six source tables."""
    return Catalogue(*read_tables(spark, data_dir, *Catalogue._fields))
