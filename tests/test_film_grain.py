"""Test that the film-grain star schema (one fact row per film) is replaced atomically."""

import pytest
from pyspark.sql import SparkSession

from filmstar.plans.film_grain import (
    DIM_FILM_DATE,
    FACT_FILM,
    publish_film_star,
    rated_films,
)
from filmstar.sources.warehouse import Warehouse
from tests.support import collect_rows, stopping_before


def publish_films_for_years(warehouse: Warehouse, *years: int) -> None:
    """Publish one rated film per year, using the year as its ``movie_id``."""
    films_df = warehouse.spark.sql(
        "SELECT explode(:years) AS yearr", {"years": list(years)}
    )
    films_df = films_df.selectExpr("string(yearr) AS movie_id", "yearr")
    attributes = (
        "'t' title",
        "make_date(yearr, 1, 1) date_published",
        "90L duration",
        "'' country",
    )
    attributes += "1L worldwide_gross_income", "'' languages", "'' production_company"
    publish_film_star(
        warehouse,
        movies=films_df.selectExpr("*", *attributes),
        ratings=films_df.selectExpr(
            "movie_id", "7.0 avg_rating", "1 total_votes", "7 median_rating"
        ),
        genres=films_df.selectExpr("movie_id", "'Drama' AS genre"),
        director_mapping=films_df.selectExpr("movie_id", "'ann' AS name_id"),
    )


def test_date_keys_stay_consistent_when_publish_is_interrupted(warehouse):
    def get_years_by_movie_id() -> dict[str, int]:
        joined_df = warehouse.table(FACT_FILM).join(
            warehouse.table(DIM_FILM_DATE), "dim_date_id"
        )
        return dict(collect_rows(joined_df.select("movie_id", "year")))

    publish_films_for_years(warehouse, 2020)
    # Adding an earlier film reassigns the first date surrogate key.
    old = {"2020": 2020}
    new = {"1950": 1950, "2020": 2020}
    for sql_fragment, expected in [("ALTER VIEW", old), ("__versions` DROP", new)]:
        with stopping_before(
            SparkSession, "sql", lambda statement, *_: sql_fragment in statement
        ):
            publish_films_for_years(warehouse, 1950, 2020)
        assert get_years_by_movie_id() == expected
    assert rated_films(warehouse).count() == 2


def test_reading_unpublished_star_schema_raises(warehouse):
    with pytest.raises(ValueError, match="has not published"):
        rated_films(warehouse)
