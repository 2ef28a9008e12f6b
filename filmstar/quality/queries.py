"""Entry points for running the data quality checks on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from filmstar.quality import duplicates, fanout, keys, merging, profile, rules
from filmstar.schemas import CATALOGUE_DATE
from filmstar.sources.tables import read_catalogue, read_table, read_tables
from filmstar.sources.warehouse import Warehouse


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that violate a declared primary key."""
    return keys.primary_key_audit(read_catalogue(spark, data_dir))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned film and person foreign keys."""
    return keys.foreign_key_audit(read_catalogue(spark, data_dir))


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many fact rows each film produces, or why it produces none."""
    return fanout.fact_fanout_audit(read_catalogue(spark, data_dir))


def catalogue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: null count, distinct count, range and max text length."""
    return profile.catalogue_profile(read_catalogue(spark, data_dir))


def catalogue_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the films and people with invalid or inconsistent values."""
    table_names = ("movies", "persons", "ratings", "role_mapping", "director_mapping")
    return rules.rule_violations(
        *read_tables(spark, data_dir, *table_names), as_of=CATALOGUE_DATE
    )


def known_for_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each person's known-for list against the catalogue and their credits."""
    table_names = ("persons", "movies", "role_mapping", "director_mapping")
    return rules.known_for_check(*read_tables(spark, data_dir, *table_names))


def duplicate_movie_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate films: same release date and duration, title edit distance at most 2."""
    return duplicates.duplicate_movie_pairs(read_table(spark, data_dir, "movies"))


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate person ids by birth date and fuzzy name match."""
    return duplicates.duplicate_person_clusters(read_table(spark, data_dir, "persons"))


def deduplicated_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate films and people and return the deduplicated rows."""
    warehouse = Warehouse.scratch(spark)
    merging.merge_duplicates(warehouse, read_catalogue(spark, data_dir))
    return merging.read_merged_rows(warehouse)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a company, genre or role category across chart groups."""
    tables = read_tables(spark, data_dir, "movies", "genres", "role_mapping")
    return duplicates.label_variants(*tables)


def dashboard_weighting_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out in the star schema biases the dashboard's genre averages."""
    return fanout.weighting_bias(read_catalogue(spark, data_dir))
