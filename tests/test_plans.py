"""Test physical plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest

from filmstar.analytics import queries as analytics
from filmstar.plans import queries as plans
from filmstar.plans.film_grain import films
from filmstar.plans.star import DerivedStar
from filmstar.quality import queries as quality
from filmstar.sources.tables import Catalogue, read_table
from tests.support import get_data_dir


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        quality.fact_fanout_audit,
        quality.catalogue_profile,
        quality.duplicate_movie_pairs,
        analytics.genre_pairs,
        analytics.person_careers,
        analytics.approx_busiest_people,
    ],
)
def test_plan_has_no_cross_join_or_python_udf(cluster, capsys, query):
    plan = get_query_plan(query(cluster, get_data_dir("sf0.001")), capsys)
    assert "Scan parquet" in plan
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_films_prunes_columns_and_deduplicates_before_shuffle(spark, capsys):
    plan = get_query_plan(
        films(read_table(spark, get_data_dir("sf0.001"), "movies"), "duration"), capsys
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "production_company" not in plan


def build_single_date_star(
    spark, n_films: int, director_expr: str, rating_expr: str
) -> DerivedStar:
    """Build a star schema in which all films share one release date.

    ``director_expr`` and ``rating_expr`` are SQL expressions over the film index, ``id``.
    """
    ids = spark.range(n_films).selectExpr("string(id) AS movie_id", "id")
    credits = ids.selectExpr("movie_id", f"{director_expr} AS name_id")
    person_exprs = (
        "name_id AS name",
        "1L height",
        "date(NULL) date_of_birth",
        "'' known_for_movies",
    )
    film_exprs = "'t' title, 1L yearr, DATE '2020-01-01' date_published, 90L duration, '' country"
    film_exprs += (
        ", 4000000000L worldwide_gross_income, '' languages, '' production_company"
    )
    catalogue = Catalogue(
        movies=ids.selectExpr("movie_id", *film_exprs.split(", ")),
        persons=credits.select("name_id")
        .distinct()
        .selectExpr("name_id", *person_exprs),
        ratings=ids.selectExpr(
            "movie_id",
            f"{rating_expr} avg_rating",
            "1L total_votes",
            "7.0 median_rating",
        ),
        genres=ids.selectExpr("movie_id", "'Drama' AS genre"),
        director_mapping=credits,
        role_mapping=credits.selectExpr("*", "'actor' AS category"),
    )
    return DerivedStar(catalogue, date(2025, 1, 1))
