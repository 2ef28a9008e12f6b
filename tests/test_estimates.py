"""Test sketch-based estimates and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean, pstdev

import pytest

from filmstar.analytics import genres, queries
from filmstar.plans.sql import ONE_ROW_PER_FILM
from filmstar.sources.tables import read_tables
from tests.support import assert_same_rows, get_data_dir, collect_rows, run_sql


@pytest.fixture(params=["supplied", "awkward", "empty"])
def tables(request, spark, cluster, awkward_folder, empty_folder):
    return {
        "supplied": (spark, get_data_dir("sf0.01")),
        "awkward": (cluster, awkward_folder),
        "empty": (spark, empty_folder),
    }[request.param]


def test_approx_people_per_genre_year_is_within_tolerance(tables):
    session, folder = tables
    _, exact = run_sql(
        folder,
        """SELECT genre, year(date_published) AS year, count(DISTINCT name_id)
           FROM (SELECT movie_id, name_id FROM role_mapping UNION SELECT * FROM director_mapping)
           JOIN movies USING (movie_id) JOIN genres USING (movie_id)
           GROUP BY CUBE (genre, year) HAVING count(*) > 0""",
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(queries.approx_people_per_genre_year(*tables))
    }
    assert estimates.keys() == {row[:2] for row in exact}
    assert all(
        abs(estimates[genre, year] - n) <= max(2, 0.05 * n) for genre, year, n in exact
    )


def test_approx_income_quantiles_are_within_rank_tolerance(tables):
    _, exact = run_sql(
        tables[1],
        f"""WITH {ONE_ROW_PER_FILM}
            SELECT genre, year(date_published) // 10 * 10, list_sort(list(worldwide_gross_income))
            FROM films JOIN film_genres USING (movie_id)
            WHERE worldwide_gross_income IS NOT NULL GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_income_quantiles(*tables))
    }
    assert estimates.keys() == {row[:2] for row in exact}
    for genre, decade, incomes in exact:
        n, *quantiles = estimates[genre, decade]
        assert n == len(incomes) and quantiles == sorted(quantiles)
        for probability, income in zip((0.25, 0.5, 0.75, 0.99), quantiles):
            min_rank = bisect_left(incomes, income) + 1
            max_rank = bisect_right(incomes, income)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def test_stratified_sample_is_representative_and_deterministic(tables):
    session, folder = tables
    _, population = run_sql(
        folder,
        f"""WITH {ONE_ROW_PER_FILM}
            SELECT genre, movie_id, duration, avg_rating, count(*) OVER (PARTITION BY genre)
            FROM films JOIN film_ratings USING (movie_id) JOIN film_genres USING (movie_id)""",
    )
    sample = collect_rows(queries.duration_rating_sample(session, folder))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)

    population_ratings = defaultdict(list)
    sample_ratings = defaultdict(list)
    for ratings, rows in ((population_ratings, population), (sample_ratings, sample)):
        for genre, _, _, rating, _ in rows:
            ratings[genre].append(float(rating))
    for genre, ratings in population_ratings.items():
        assert len(sample_ratings[genre]) == min(100, len(ratings))
        assert abs(fmean(sample_ratings[genre]) - fmean(ratings)) <= pstdev(ratings) / 2

    source_dfs = read_tables(session, folder, "movies", "ratings", "genres")
    repartitioned_dfs = [df.repartition(5) for df in source_dfs]
    assert_same_rows(
        collect_rows(genres.sample_duration_rating(*repartitioned_dfs)), sample
    )
