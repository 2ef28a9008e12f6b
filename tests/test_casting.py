"""Test the casting recommender when many performers are tied in rank."""

from collections import Counter

from filmstar.models.casting import casting_recommendations
from tests.support import collect_rows, measure_shuffle_bytes


def test_tied_performers_do_not_cause_join_explosion(spark):
    """Keep the shuffle small for 1,000 same-country films with distinct directors and performers."""
    ids_df = spark.range(1_000).selectExpr("format_string('%03d', id) AS movie_id")
    directors_df = ids_df.selectExpr("*", "'d' || movie_id AS name_id")
    roles_df = ids_df.selectExpr("*", "'p' || movie_id AS name_id")
    movie_exprs = "'t' title, 1L yearr, DATE '2020-01-01' date_published, 90L duration, 'Atlantis' country"
    movies_df = ids_df.selectExpr("*", *movie_exprs.split(", "))
    rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rows.extend(
            collect_rows(casting_recommendations(directors_df, roles_df, movies_df))
        ),
    )
    assert Counter(row[2] for row in rows) == {f"p{n:03}": 999 for n in range(10)} | {
        "p010": 10
    }
    assert shuffle_bytes < 2_000_000
