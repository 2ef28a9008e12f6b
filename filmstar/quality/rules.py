"""Checks for values that load successfully but are inconsistent or fit no star schema band."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstar.functions.bands import is_valid_rating
from filmstar.functions.temporal import resolve_run_date
from filmstar.functions.text import split_comma_list
from filmstar.operators.skew import HotKeys, skew_join
from filmstar.plans.film_grain import credits


def rule_violations(
    movies: DataFrame,
    persons: DataFrame,
    ratings: DataFrame,
    role_mapping: DataFrame,
    director_mapping: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Count the rows that violate each rule, per film or person.

    Null values never violate a rule. A single row may violate several rules.
    """
    release_dates_df = movies.groupBy("movie_id").agg(
        F.min("date_published").alias("released")
    )
    debut_dates_df = (
        skew_join(
            credits(role_mapping, director_mapping).drop("category"),
            release_dates_df,
            "movie_id",
        )
        .groupBy("name_id")
        .agg(F.min("released").alias("debut"))
    )
    birth_dates_df = persons.select("name_id", "date_of_birth").filter(
        "date_of_birth IS NOT NULL"
    )
    film_rules = {
        "negative_duration": F.expr("duration < 0"),
        "negative_income": F.expr("worldwide_gross_income < 0"),
        "year_mismatch": F.expr("yearr != year(date_published)"),
    }
    rating_rules = {
        "rating_out_of_range": ~is_valid_rating("avg_rating")
        | ~is_valid_rating("median_rating"),
        "no_votes": F.expr("total_votes < 1"),
    }
    person_rules = {
        "born_in_future": F.col("date_of_birth") > resolve_run_date(as_of),
        "born_after_film": F.expr("date_of_birth > debut"),
    }
    return (
        _find_violations(movies, "movie_id", film_rules)
        .union(_find_violations(ratings, "movie_id", rating_rules))
        .union(
            _find_violations(
                skew_join(birth_dates_df, debut_dates_df, "name_id", "left"),
                "name_id",
                person_rules,
            )
        )
        .groupBy("rule", "entity_id")
        .agg(F.count("*").alias("n_rows"))
    )


def known_for_check(
    persons: DataFrame,
    movies: DataFrame,
    role_mapping: DataFrame,
    director_mapping: DataFrame,
) -> DataFrame:
    """Check whether each film on a person's known-for list exists and credits that person."""
    known_for_df = persons.select(
        "name_id", F.explode(split_comma_list("known_for_movies")).alias("movie_id")
    )

    def tag_source(df: DataFrame, source: str) -> DataFrame:
        return df.selectExpr("name_id", "movie_id", f"'{source}' AS source")

    credit_flags_df = (
        tag_source(known_for_df, "list")
        .union(tag_source(role_mapping, "role"))
        .union(tag_source(director_mapping, "director"))
        .groupBy("name_id", "movie_id")
        .agg(
            F.expr("bool_or(source = 'list') AS is_listed"),
            F.expr("bool_or(source = 'role') AS performs"),
            F.expr("bool_or(source = 'director') AS directs"),
        )
        .filter("is_listed")
    )
    movie_ids_df = movies.selectExpr("movie_id", "true AS in_catalogue").distinct()
    return (
        HotKeys.find_in_exploded(known_for_df, "movie_id")
        .join(credit_flags_df, movie_ids_df, "left")
        .fillna(False, ["in_catalogue"])
        .select("name_id", "movie_id", "in_catalogue", "performs", "directs")
    )


def _find_violations(
    df: DataFrame, id_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    violated_rules = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    violations_df = df.select(
        F.explode(violated_rules).alias("rule"), F.col(id_col).alias("entity_id")
    )
    return violations_df.filter("rule IS NOT NULL")
