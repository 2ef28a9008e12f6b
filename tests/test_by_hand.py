"""Test queries on small synthetic inputs against hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from filmstar.registry import all_queries
from tests.support import assert_same_rows, collect_rows, write_tables

PUBLISHED_DATE = date(2020, 5, 1)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables: list[tuple]) -> list[tuple]:
        result_df = all_queries()[name](spark, write_tables(tmp_path, **tables))
        return collect_rows(result_df.select(*columns or "*"))

    return run_query


def values(
    title="Alpha", duration=90, income=None, company=None, published=PUBLISHED_DATE
) -> tuple:
    return title, 2020, published, duration, None, income, None, company


def person(name_id: str, name: str = "Ann", born: date | None = None) -> tuple:
    return name_id, name, None, born, None


def rating(avg_rating: str | None, votes: int = 1) -> tuple:
    return avg_rating and Decimal(avg_rating), votes, Decimal(5)


def day(month: int, day_of_month: int = 1) -> date:
    return date(2025, month, day_of_month)


def at(
    month: int, day_of_month: int = 1, hour: int = 0, arrives: int | None = None
) -> tuple:
    """Return (event time, arrival time), equal unless ``arrives`` overrides the arrival month."""
    return datetime(2025, month, day_of_month, hour), datetime(
        2025, arrives or month, day_of_month, hour
    )


def test_primary_key_audit(answer):
    actual = answer(
        "primary_key_audit",
        movies=[
            ("m1", *values()),
            ("m1", *values()),
            ("m1", *values("Beta")),
            ("M1", *values()),
        ],
        persons=[person("p1"), person("p1")],
        genres=[("m1", "Drama"), ("m2", "Drama"), ("m1", "drama")],
        role_mapping=[
            ("m1", "p1", "actor"),
            ("m1", "p1", "voice"),
            ("m1", "p2", "actor"),
        ],
    )
    assert sorted(actual) == [
        ("genres", "Drama", None, 2, 2),
        ("movies", "m1", None, 3, 2),
        ("persons", "p1", None, 2, 1),
        ("role_mapping", "m1", "p1", 2, 2),
    ]


def test_foreign_key_audit(answer):
    actual = answer(
        "foreign_key_audit",
        movies=[("m1", *values()), ("m1", *values())],
        persons=[person("p1")],
        ratings=[("unchecked", *rating("5.0"))],
        genres=[("m1", "Drama"), ("m1 ", "Drama")],
        role_mapping=[
            ("m9", "p9", "actor"),
            ("m9", "p9", "actor"),
            ("m9", "p1", "actor"),
        ],
    )
    assert sorted(actual) == [
        ("genres", "movie_id", "m1 ", 1),
        ("role_mapping", "movie_id", "m9", 3),
        ("role_mapping", "name_id", "p9", 2),
    ]


def test_left_join_lists_every_person_row_with_each_directed_film(answer):
    actual = answer(
        "join_left",
        persons=[
            person("p1"),
            person("p1", born=PUBLISHED_DATE),
            *2 * [person("p2", "Bo")],
        ],
        director_mapping=[("m1", "p1"), ("m1", "p1"), ("m2", "p1"), ("m3", "p9")],
    )
    assert_same_rows(
        actual, 2 * [("p1", "Ann", "m1"), ("p1", "Ann", "m2"), ("p2", "Bo", None)]
    )


def test_band_change_is_reattributed_to_late_arriving_update(answer):
    actual = answer(
        "stream_rating_band_changes",
        *("update_id", "old_score", "new_score"),
        rating_updates=[
            (1, "m1", *rating("2.5"), *at(1)),
            (2, "m1", *rating("7.6"), *at(3)),
            (3, "m1", *rating(None), *at(4)),
            (4, "m2", *rating("5.0"), *at(5)),
            (5, "m1", *rating("10.1"), *at(6)),
            (6, "m1", *rating("10.0"), *at(2, arrives=12)),
        ],
    )
    assert sorted(actual) == [(5, "great", "unknown"), (6, "bad", "great")]


def test_label_variants(answer):
    companies = ["Acme", "Acme", " acme", None, "Bolt"]
    actual = answer(
        "label_variants",
        *("column_name", "variant", "n_rows", "usual", "n_usual"),
        movies=[("m1", *values(company=company)) for company in companies],
        genres=[("m1", "Film Noir"), ("m2", "Film  Noir"), ("m3", "Acme")],
    )
    assert sorted(actual) == [
        ("genre", "Film Noir", 1, "Film  Noir", 1),
        ("production_company", " acme", 1, "Acme", 2),
    ]


def test_dashboard_double_counts_film_with_two_genres(answer):
    actual = answer(
        "dashboard_weighting_bias",
        movies=[
            ("m1", *values(income=100)),
            ("m2", *values(income=400, published=day(1))),
        ],
        persons=[person("p1")],
        ratings=[("m1", *rating("2.0")), ("m2", *rating("8.0"))],
        genres=[("m1", "Drama"), ("m1", "War"), ("m2", "Drama")],
        director_mapping=[("m1", "p1"), ("m2", "p1")],
        role_mapping=[("m1", "p1", "actor")],
    )
    assert sorted(actual) == [
        ("Drama", 200, 250, -50, 4, 5, -1),
        ("War", 100, 100, 0, 2, 2, 0),
    ]


def test_merges_transitive_duplicates_into_one_film(answer):
    titles = {"m1": "Alpha", "m2": "alphabe", "m3": "Alphabets"}
    actual = answer(
        "deduplicated_catalogue",
        *("table_name", "movie_id", "name_id", "label", "total_votes", "n_source_rows"),
        movies=[(movie_id, *values(title)) for movie_id, title in titles.items()],
        persons=[
            person("p1", "Ann", PUBLISHED_DATE),
            person("p2", "Anna", PUBLISHED_DATE),
        ],
        ratings=[("m1", *rating("9.0", 1)), ("m3", *rating("2.0", 7))],
        director_mapping=[("m2", "p1"), ("m3", "p2"), ("m9", "p2")],
    )
    assert sorted(actual) == [
        ("director_mapping", "m1", "p1", None, None, 2),
        ("director_mapping", "m9", "p1", None, None, 1),
        ("movies", "m1", None, "Alpha", None, 3),
        ("persons", None, "p1", "Ann", None, 2),
        ("ratings", "m1", None, None, 7, 2),
    ]
