"""Detect duplicate movies, people and labels recorded under different ids or spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.functions.text import normalise_text
from filmstar.operators.components import connected_components
from filmstar.operators.edit_distance import find_similar_pairs, find_one_edit_links
from filmstar.operators.skew import HotKeys
from filmstar.runtime import materialize


def duplicate_movie_pairs(movies: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return movie id pairs with the same date and duration and titles within ``max_edits``."""
    pairs = find_similar_pairs(_film_entries(movies), max_edits)
    return pairs.toDF("movie_id_a", "movie_id_b", "distance")


def retired_film_ids(movies: DataFrame, max_edits: int = 2) -> DataFrame:
    """Map each non-canonical movie id to the minimum id among its transitive duplicates.

    Exact duplicates are linked directly to their minimum id to avoid comparing them pairwise.
    """
    records = _film_entries(movies)
    hot_keys = HotKeys.find(records, "block", "text")
    records = materialize(hot_keys.with_totals(records, least=F.min("id")))
    similar_pairs = find_similar_pairs(
        records.filter("id = least").drop("least"), max_edits
    )
    return connected_components(
        records.select("id", "least").union(similar_pairs.drop("distance"))
    )


def retired_person_ids(persons: DataFrame) -> DataFrame:
    """Map each non-canonical person id to the minimum id in its cluster."""
    records = persons.filter("date_of_birth IS NOT NULL").select(
        F.col("name_id").alias("id"),
        F.col("date_of_birth").alias("block"),
        normalise_text("name").alias("text"),
    )
    return connected_components(find_one_edit_links(records))


def duplicate_person_clusters(persons: DataFrame) -> DataFrame:
    """Assign every person id to a cluster of ids that refer to the same person.

    Ids match when their birth dates are equal and their names are at most one edit apart. Clusters
    are the connected components of these matches. People with the same name but a different or
    null birth date do not match.
    """
    id_mapping = retired_person_ids(persons).toDF("name_id", "cluster_id")
    members = (
        persons.select("name_id")
        .distinct()
        .join(id_mapping, "name_id", "left")
        .selectExpr("name_id", "coalesce(cluster_id, name_id) AS cluster_id")
    )
    return HotKeys.find(id_mapping, "cluster_id").with_totals(
        members, cluster_size=F.count("*")
    )


def label_variants(
    movies: DataFrame, genres: DataFrame, role_mapping: DataFrame
) -> DataFrame:
    """Find case and whitespace variants of company, genre and role category labels.

    The star schema compares strings exactly, so each ``variant`` forms its own group in the charts
    and, for genres and categories, fans out fact rows. ``usual`` is the most frequent spelling,
    with ties going to the one that sorts first.
    """
    variant_counts = materialize(
        movies.selectExpr(
            "'production_company' AS column_name", "production_company AS variant"
        )
        .union(genres.selectExpr("'genre'", "genre"))
        .union(role_mapping.selectExpr("'category'", "category"))
        .filter("variant IS NOT NULL")
        .groupBy("column_name", "variant")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("label", normalise_text("variant"))
    )
    return (
        HotKeys.find(variant_counts, "column_name", "label")
        .with_totals(
            variant_counts,
            usual=F.expr("min_by(variant, (-n_rows, variant))"),
            n_usual=F.max("n_rows"),
        )
        .filter("variant != usual")
        .drop("label")
    )


def _film_entries(movies: DataFrame) -> DataFrame:
    return movies.select(
        F.col("movie_id").alias("id"),
        F.struct("date_published", "duration").alias("block"),
        normalise_text("title").alias("text"),
    )
