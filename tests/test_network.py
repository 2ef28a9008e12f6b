"""Test network jobs on cases the supplied data lacks: large casts, long paths, no start film."""

from decimal import Decimal
from random import Random

import pytest

from filmstar.network import sql
from filmstar.network.costars import closest_costars
from filmstar.network.queries import director_performer_partnerships
from filmstar.network.reach import degrees_of_separation, most_voted_film
from filmstar.network.similarity import similar_casts
from filmstar.schemas import RATINGS
from filmstar.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    write_tables,
)

CREDITS_SCHEMA = "movie_id string, name_id string"


@pytest.fixture(scope="module")
def sequels_folder(tmp_path_factory) -> str:
    """Write casts of varying sizes, each with sequels that add and remove a few cast members."""
    rng, roles = Random(0), []
    for film, size in enumerate([1, 2, 3, 3, 4, 5, 6, 8, 10, 15, 25, 40]):
        cast = rng.sample(range(90), size)
        for sequel in range(5):
            roles += [(f"m{film}-{sequel}", f"p{person}", "actor") for person in cast]
            retained_cast = rng.sample(cast, len(cast) - rng.randint(0, len(cast) // 4))
            cast = retained_cast + rng.sample(range(90), rng.randint(0, 1 + size // 5))
    return write_tables(tmp_path_factory.mktemp("sequels"), role_mapping=roles)


@pytest.mark.parametrize(
    "session, crowd_size", [("spark", 0), ("cluster", 6), ("spark", 24)]
)
@pytest.mark.parametrize(
    "job, expected",
    [(closest_costars, sql.CLOSEST_COSTARS), (similar_casts, sql.SIMILAR_CASTS)],
    ids=["costars", "casts"],
)
def test_large_cast_threshold_does_not_affect_results(
    request, sequels_folder, session, crowd_size, job, expected
):
    roles = read_table(request.getfixturevalue(session), sequels_folder, "role_mapping")
    assert_matches_sql(job(roles, crowd_size=crowd_size), sequels_folder, expected)


def test_closest_costars_handles_overlapping_large_casts(spark, tmp_path):
    rng, sizes = Random(0), [60] * 25 + [4] * 80
    casts = enumerate(rng.sample(range(300), size) for size in sizes)
    roles = [
        (f"m{film}", f"p{person}", "actor") for film, cast in casts for person in cast
    ]
    data_dir = write_tables(tmp_path, role_mapping=roles)
    result_df = closest_costars(
        read_table(spark, data_dir, "role_mapping"), crowd_size=10
    )
    assert_matches_sql(result_df, data_dir, sql.CLOSEST_COSTARS)


def test_closest_costars_avoids_self_join_on_very_large_cast(spark):
    large_cast = spark.range(100_000).selectExpr("'epic'", "format_string('p%06d', id)")
    roles = create_df(
        spark, [("duet", "p000007"), ("duet", "p000009")], CREDITS_SCHEMA
    ).union(large_cast)
    summary_df = (
        closest_costars(roles)
        .groupBy("n_costars", "top_costar_id", "shared_movies")
        .count()
    )
    assert_same_rows(
        collect_rows(summary_df),
        [
            (99_999, "p000000", 1, 99_997),
            (99_999, "p000001", 1, 1),
            (99_999, "p000007", 2, 1),
            (99_999, "p000009", 2, 1),
        ],
    )


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_partnerships_handle_films_with_many_directors(request, tmp_path, session):
    rng = Random(0)
    sizes = {"omnibus": (150, 60), "sequel": (110, 20)} | {
        f"m{n}": (2, 4) for n in range(60)
    }
    tables = {"director_mapping": [], "role_mapping": [], "ratings": []}
    for film, (n_directors, n_performers) in sizes.items():
        directors, cast = (
            rng.sample(range(160), n) for n in (n_directors, n_performers)
        )
        tables["director_mapping"] += [(film, f"p{person}") for person in directors]
        tables["role_mapping"] += [(film, f"p{person}", "actor") for person in cast]
        tables["ratings"].append(
            (film, Decimal(rng.randint(0, 100)) / 10, 1, Decimal(5))
        )
    data_dir = write_tables(tmp_path, **tables)
    partnerships = director_performer_partnerships(
        request.getfixturevalue(session), data_dir
    )
    assert_matches_sql(partnerships, data_dir, sql.DIRECTOR_PERFORMER_PARTNERSHIPS)


def test_degrees_of_separation_traverses_entire_chain(spark):
    chain = [(f"m{i}", f"p{i + offset}") for i in range(25) for offset in (0, 1)]
    result_df = degrees_of_separation(
        create_df(spark, [*chain, ("p3", "m3")], CREDITS_SCHEMA), "m0"
    )
    indirect_rows = [(f"p{i + 1}", i, f"m{i}") for i in range(1, 25)]
    expected = [("p0", 0, None), ("p1", 0, None), *indirect_rows, ("m3", None, None)]
    assert_same_rows(collect_rows(result_df), expected)


def test_start_film_requires_at_least_one_credit(spark):
    rows = [(f"m{votes}", Decimal(5), votes, Decimal(5)) for votes in range(30)]
    ratings = create_df(spark, rows, RATINGS.schema)
    assert (
        most_voted_film(
            create_df(spark, [("m1", "p"), ("m2", "p")], CREDITS_SCHEMA), ratings
        )
        == "m2"
    )
    unrated_credits = create_df(spark, [("other", "p")], CREDITS_SCHEMA)
    assert most_voted_film(unrated_credits, ratings) is None
    assert collect_rows(degrees_of_separation(unrated_credits, None)) == [
        ("p", None, None)
    ]
