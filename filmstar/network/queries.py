"""Entry points for the credit graph jobs, which read a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from filmstar.network import (
    costars,
    influence,
    partnerships,
    propagation,
    reach,
    similarity,
)
from filmstar.plans.film_grain import credits
from filmstar.sources.tables import read_table, read_tables


def _credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits(*read_tables(spark, data_dir, "role_mapping", "director_mapping"))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of people linked by shared films to identify isolated groups."""
    return reach.collaboration_components(_credits(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's distance, in shared-film hops, from the most-voted film's people."""
    credits_df = _credits(spark, data_dir)
    start_film = reach.most_voted_film(
        credits_df, read_table(spark, data_dir, "ratings")
    )
    return reach.degrees_of_separation(credits_df, start_film)


def person_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each person's influence using PageRank over the credit graph."""
    return influence.person_influence(_credits(spark, data_dir))


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of people who mostly work with each other."""
    return propagation.collaboration_communities(_credits(spark, data_dir))


def closest_costars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each performer's co-star count and most frequent co-star."""
    return costars.closest_costars(read_table(spark, data_dir, "role_mapping"))


def similar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of films with nearly the same cast."""
    return similarity.similar_casts(read_table(spark, data_dir, "role_mapping"))


def director_performer_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated partnerships and compare their ratings with the director's other films."""
    tables = read_tables(spark, data_dir, "director_mapping", "role_mapping", "ratings")
    return partnerships.director_performer_partnerships(*tables)
