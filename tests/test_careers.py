"""Test that career aggregation keeps partition sizes bounded."""

from datetime import date

from pyspark.sql import functions as F

from filmstar import sizing
from filmstar.analytics import queries, sql
from tests.support import assert_matches_sql, collect_rows, write_tables


def test_partition_size_stays_bounded_as_credits_grow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "_ROWS_PER_PARTITION", 500)
    folder = write_tables(
        tmp_path,
        movies=[
            (f"m{n}", "t", 2000, date(2000 + n, 1, 1), 90, "", 1, "", "")
            for n in range(7)
        ],
        genres=[(f"m{n}", f"g{n % 3}") for n in range(6)],
        role_mapping=[(f"m{n % 7}", f"p{n // 4}", "actor") for n in range(4_000)],
    )
    careers_df = queries.person_careers(spark, folder)
    partition_totals_df = careers_df.groupBy(F.spark_partition_id()).sum("n_movies")
    assert max(n_credits for _, n_credits in collect_rows(partition_totals_df)) < 750
    assert_matches_sql(careers_df, folder, sql.PERSON_CAREERS)
