"""Test graph propagation queries for correctness and shuffle volume."""

from random import Random

import pytest

from filmstar.network import queries, sql
from filmstar.sizing import HOT_KEY_ROWS_SETTING
from tests.support import assert_matches_sql, measure_shuffle_bytes, write_tables

QUERY_CASES = [
    pytest.param(queries.person_influence, sql.PERSON_INFLUENCE, id="influence"),
    pytest.param(
        queries.collaboration_communities, sql.COLLABORATION_COMMUNITIES, id="labels"
    ),
]


@pytest.mark.parametrize("query, statement", QUERY_CASES)
def test_iterations_do_not_reshuffle_credits(spark, tmp_path, query, statement):
    rng, session = Random(0), spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    casts = enumerate(rng.sample(range(2_000), 20) for _ in range(2_000))
    roles = [
        (f"m{film}", f"p{person}", "actor") for film, cast in casts for person in cast
    ]
    data_dir = write_tables(tmp_path, role_mapping=roles)
    session.conf.set(HOT_KEY_ROWS_SETTING, "2000")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    shuffle_bytes = measure_shuffle_bytes(
        session,
        lambda: assert_matches_sql(query(session, data_dir), data_dir, statement),
    )
    assert shuffle_bytes < 90 * len(roles)


@pytest.mark.parametrize("query, statement", QUERY_CASES)
def test_skewed_film_and_person_keys_do_not_affect_results(
    cluster, tmp_path, query, statement
):
    rng = Random(0)
    pairs = [(rng.randrange(150), rng.randrange(200)) for _ in range(400)]
    pairs += [(0, person) for person in range(150)] * 2 + [
        (film, 0) for film in range(130)
    ]
    data_dir = write_tables(
        tmp_path, director_mapping=[(f"m{m}", f"p{p}") for m, p in pairs]
    )
    assert_matches_sql(query(cluster, data_dir), data_dir, statement)
