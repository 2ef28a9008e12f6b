"""Test models against holdout data, brute-force references and empty training sets."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmstar.models import casting, queries
from filmstar.models.predictions import GenreModel, IncomeBandModel, RatingModel
from filmstar.models.regression import income_rating_regression, fit_least_squares
from filmstar.models.segments import movie_segments
from filmstar.plans.sql import ONE_ROW_PER_FILM
from filmstar.schemas import MOVIES
from filmstar.sources.tables import read_catalogue, read_tables
from tests.awkward_catalogue import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_data_dir,
    create_df,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def supplied() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture
def box_office(tmp_path) -> str:
    """Combine several edge-case catalogues so that enough valid films remain to fit a model."""
    tables = {"movies": [], "ratings": [], "genres": []}
    for seed in range(12):
        edge_case_tables = generate_edge_case_tables(seed)
        for name, rows in tables.items():
            rows += [
                (f"{seed}/{movie_id}", *values)
                for movie_id, *values in edge_case_tables[name]
            ]
    return write_tables(tmp_path, **tables)


def select(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, f"WITH {ONE_ROW_PER_FILM} {statement}")[1]


def build_models(catalogue, **options) -> list:
    movies, _, ratings, genres, director_mapping, _ = catalogue
    return [
        RatingModel(movies, ratings, genres, director_mapping, **options),
        IncomeBandModel(movies, ratings, genres, **options),
        GenreModel(movies, genres, **options),
    ]


def test_rating_prediction_beats_training_mean_baseline(spark, supplied):
    rows = collect_rows(queries.rating_prediction(spark, supplied))
    holdout_ids = select(
        supplied, "SELECT movie_id FROM films WHERE year(date_published) >= 2015"
    )
    assert_same_rows([row[:1] for row in rows], holdout_ids)
    [(train_mean,)] = select(
        supplied,
        """SELECT avg(avg_rating) FROM films JOIN film_ratings USING (movie_id)
           WHERE year(date_published) < 2015 AND avg_rating BETWEEN 0 AND 10""",
    )
    predicted, actual = np.array(
        [row[1:] for row in rows if row[2] is not None], float
    ).T
    assert np.linalg.norm(predicted - actual) <= 0.85 * np.linalg.norm(
        train_mean - actual
    )


def test_income_band_prediction_beats_majority_class_baseline(spark, supplied):
    rows = collect_rows(queries.income_band_prediction(spark, supplied))
    unseen_filter = (
        "year(date_published) >= 2015 OR coalesce(worldwide_gross_income, -1) < 0"
    )
    expected = select(supplied, f"SELECT movie_id FROM films WHERE {unseen_filter}")
    assert_same_rows([row[:1] for row in rows], expected)
    labelled = [(band, predicted) for _, band, predicted in rows if band != "unknown"]
    majority_count = max(Counter(band for band, _ in labelled).values())
    assert sum(
        band == predicted for band, predicted in labelled
    ) >= majority_count + 0.15 * len(labelled)


def test_genre_prediction_beats_majority_class_baseline(spark, supplied):
    rows = collect_rows(queries.genre_prediction(spark, supplied))
    unseen_filter = (
        "year(date_published) >= 2015 OR movie_id NOT IN (SELECT movie_id FROM genres)"
    )
    expected = select(supplied, f"SELECT movie_id FROM films WHERE {unseen_filter}")
    assert_same_rows([row[:1] for row in rows], expected)
    labelled = [(predicted, genres) for _, predicted, genres in rows if genres]
    majority_count = max(
        Counter(genre for _, genres in labelled for genre in genres).values()
    )
    assert sum(
        predicted in genres for predicted, genres in labelled
    ) >= majority_count + 0.25 * len(labelled)


def test_models_have_no_target_leakage(spark, awkward_folder):
    catalogue = read_catalogue(spark, awkward_folder)
    holdout_ids = select(
        awkward_folder, "SELECT movie_id FROM films WHERE year(date_published) >= 2015"
    )
    is_holdout = F.col("movie_id").isin([movie_id for movie_id, in holdout_ids])
    income_col = "worldwide_gross_income"
    altered_income = F.expr(
        f"IF(year(date_published) < 2015, {income_col}, {income_col} div 2)"
    )
    altered_catalogues = [
        catalogue._replace(ratings=catalogue.ratings.filter(~is_holdout)),
        catalogue._replace(
            movies=catalogue.movies.withColumn(income_col, altered_income)
        ),
        catalogue._replace(genres=catalogue.genres.filter(~is_holdout)),
    ]
    for i, model in enumerate(build_models(catalogue)):
        example_dfs = model.examples, build_models(altered_catalogues[i])[i].examples
        assert_same_rows(
            *(collect_rows(df.filter("is_training")) for df in example_dfs)
        )
        assert_same_rows(
            *(collect_rows(df.select("movie_id", "tokens")) for df in example_dfs)
        )


@pytest.mark.parametrize(
    "cutoff", [date(2015, 1, 1), date(1, 1, 1)], ids=["odd films", "no films"]
)
def test_predictions_are_valid_for_edge_cases(
    cluster, awkward_folder, tmp_path, cutoff
):
    predictions = []
    for i, model in enumerate(
        build_models(read_catalogue(cluster, awkward_folder), cutoff=cutoff)
    ):
        model.train(str(tmp_path / str(i)))
        predictions.append(collect_rows(model.predict(str(tmp_path / str(i)))))
    ratings, incomes, genres = predictions
    assert all(predictions)
    assert all(0 <= rating <= 10 for _, rating, _ in ratings)
    assert {band for _, _, band in incomes} <= {"poor", "good", "great"}
    valid_genres = (
        {None} if cutoff.year == 1 else {"Drama", "drama", "Drama ", "Comedy", ""}
    )
    assert {genre for _, genre, _ in genres} <= valid_genres


@pytest.mark.parametrize("tables, min_films", [("supplied", 30), ("box_office", 12)])
def test_regression_matches_numpy(request, spark, tables, min_films):
    data_dir = request.getfixturevalue(tables)
    groups = select(
        data_dir,
        f"""SELECT genre, list([ln(worldwide_gross_income), 1, avg_rating, ln(total_votes),
                                duration, year(date_published) - 2000])
            FROM films JOIN film_ratings USING (movie_id) JOIN film_genres USING (movie_id)
            WHERE worldwide_gross_income > 0 AND total_votes > 0 AND duration >= 0
              AND avg_rating BETWEEN 0 AND 10
            GROUP BY genre HAVING count(*) >= {min_films}""",
    )
    expected = []
    for genre, points in groups:
        y = np.array(points)[:, 0]
        x = np.array(points)[:, 1:]
        coefficients, (residual,), *_ = np.linalg.lstsq(x, y)
        expected.append(
            (genre, len(y), *coefficients, 1 - residual / (len(y) * y.var()))
        )
    assert expected
    sources = read_tables(spark, data_dir, "movies", "ratings", "genres")
    assert_same_rows(
        collect_rows(income_rating_regression(*sources, min_films)), expected
    )


def test_predictions_are_invariant_to_spark_config_and_duplicate_rows(
    spark, cluster, tmp_path
):
    def train_and_predict(catalogue, prefix: str) -> list[list[tuple]]:
        predictions = []
        for i, model in enumerate(build_models(catalogue)):
            model.train(str(tmp_path / f"{prefix}{i}"))
            predictions.append(
                collect_rows(model.predict(str(tmp_path / f"{prefix}{i}")))
            )
        return predictions

    baseline, variant = (
        read_catalogue(session, get_data_dir("sf0.001")) for session in (spark, cluster)
    )
    credits = variant.director_mapping
    variant = variant._replace(
        director_mapping=credits.union(credits.filter("name_id LIKE '%1'"))
    )
    for expected, actual in zip(
        train_and_predict(baseline, "plain"), train_and_predict(variant, "split")
    ):
        assert_same_rows(actual, expected)

    director_features = (
        spark.read.parquet(str(tmp_path / "plain0"))
        .filter("kind = 'director'")
        .select("value")
    )
    expected_directors = select(
        get_data_dir("sf0.001"),
        """SELECT DISTINCT name_id FROM films JOIN film_ratings USING (movie_id)
           JOIN film_directors USING (movie_id)
           WHERE year(date_published) < 2015 AND avg_rating BETWEEN 0 AND 10""",
    )
    assert_same_rows(collect_rows(director_features), expected_directors)


def test_rare_outliers_among_identical_films_form_separate_segments(spark):
    def get_segment_sizes(n_partitions: int) -> list[tuple]:
        ids = spark.range(200_020, numPartitions=n_partitions)
        film_exprs = (
            "string(id) movie_id",
            "'t' title",
            "1L yearr",
            "DATE '2020-01-01' date_published",
        )
        movies = ids.selectExpr(
            *film_exprs, "IF(id < 20, 100 + 10 * id, 90) AS duration"
        )
        ratings = ids.selectExpr(
            film_exprs[0], "7.0 avg_rating", "9L total_votes", "7.0 median_rating"
        )
        by_segment = movie_segments(movies, ratings).groupBy("segment")
        return sorted(
            collect_rows(
                by_segment.agg(F.count("*"), F.sum(F.expr("bigint(movie_id)")))
            )
        )

    sizes = get_segment_sizes(2)
    assert [segment for segment, *_ in sizes] == list(
        range(8)
    ) and sizes == get_segment_sizes(7)


def test_least_squares_returns_null_for_degenerate_fits(spark):
    rows = [("collinear", n, 0.1 * n + 0.7, n * n) for n in range(9)]
    rows += [("constant", 0.1, n, n * n) for n in range(9)]
    rows += [("flat target", n, n * n, 0.3) for n in range(9)]
    points = create_df(
        spark, rows, "key string, a double, b double, y double"
    ).repartition(3)
    assert_same_rows(
        collect_rows(fit_least_squares(points, "key", "y", {"b_a": "a", "b_b": "b"})),
        [
            ("collinear", 9, None, None, None, None),
            ("constant", 9, None, None, None, None),
            ("flat target", 9, 0.3, 0.0, 0.0, None),
        ],
    )


@pytest.mark.parametrize("tables", ["supplied", "awkward_folder"])
def test_segments_are_compact_converged_and_deterministic(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows = sorted(collect_rows(queries.movie_segments(spark, data_dir)))
    raw_features = select(
        data_dir,
        """SELECT movie_id, duration, avg_rating, ln(total_votes), year(date_published)
           FROM films JOIN film_ratings USING (movie_id)
           WHERE duration >= 0 AND total_votes > 0 AND avg_rating BETWEEN 0 AND 10 ORDER BY 1""",
    )
    assert [row[0] for row in rows] == [row[0] for row in raw_features]
    points = np.array([row[1:] for row in raw_features], float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row[1] for row in rows])
    actual_distances = np.array([row[2] for row in rows])
    assert set(segments) == set(range(8))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        distances[np.arange(len(rows)), segments], actual_distances, atol=1e-7
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95 and (
        actual_distances**2
    ).mean() <= 2

    repartitioned = [
        table.repartition(5)
        for table in read_tables(spark, data_dir, "movies", "ratings")
    ]
    assert_same_rows(collect_rows(movie_segments(*repartitioned)), rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.movie_segments,
        queries.income_rating_regression,
        queries.casting_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert collect_rows(query(spark, empty_folder)) == []


def compute_expected_recommendations(data_dir: str) -> list[tuple]:
    releases = {}
    films = select(
        data_dir, "SELECT movie_id, year(date_published), country FROM films"
    )
    for movie_id, year, countries in films:
        items = [item.strip(" ") for item in (countries or "").split(",")]
        releases[movie_id] = year // 5, list(dict.fromkeys(filter(None, items)))
    casts = defaultdict(set)
    films_by_director = defaultdict(set)
    for movie_id, name_id in select(
        data_dir, "SELECT movie_id, name_id FROM role_mapping"
    ):
        casts[movie_id].add(name_id)
    for movie_id, name_id in select(data_dir, "SELECT * FROM film_directors"):
        films_by_director[name_id].add(movie_id)

    def get_cohort(director: str) -> tuple:
        director_releases = [
            releases[film] for film in films_by_director[director] if film in releases
        ]
        counts = Counter(
            country for _, countries in director_releases for country in countries
        )
        primary_counts = Counter(
            countries[0] for _, countries in director_releases if countries
        )
        home_country = max(
            counts,
            key=lambda name: (counts[name], primary_counts[name], name),
            default=None,
        )
        return home_country, max(
            (period for period, _ in director_releases), default=None
        )

    cohorts = {director: get_cohort(director) for director in films_by_director}
    weights = {
        film: dict.fromkeys(countries, 0.0625)
        for film, (_, countries) in releases.items()
    }
    for director, (home_country, _) in cohorts.items():
        for film in (
            films_by_director[director] & releases.keys() if home_country else ()
        ):
            weights[film][home_country] = 1
    film_counts = Counter(person for cast in casts.values() for person in cast)
    rows = []
    for director, (home_country, period) in cohorts.items():
        base_scores, costars = Counter(), defaultdict(set)
        for film, (release_period, _) in releases.items():
            if home_country in weights[film] and period - release_period in (0, 1):
                for person in casts[film]:
                    base_scores[person] += weights[film][home_country] * (
                        1 if release_period == period else 0.75
                    )
                    costars[person] |= casts[film]
        castings = [
            person for film in films_by_director[director] for person in casts[film]
        ]
        affinity = {
            p: sum(map(costars[p].__contains__, castings)) / (len(castings) or 1)
            for p in base_scores
        }
        ranked = sorted(
            (0, -base_scores[p] * (1 + affinity[p]), p) for p in base_scores
        )
        ranked += sorted(
            (1, -float(n), p) for p, n in film_counts.items() if p not in base_scores
        )
        candidates = [
            (
                p,
                (
                    "industry"
                    if is_fallback
                    else "collaborators" if affinity[p] else "peers"
                ),
                -score,
            )
            for is_fallback, score, p in ranked
            if p != director and p not in castings
        ]
        rows += [
            (director, rank, *candidate)
            for rank, candidate in enumerate(candidates[:10], start=1)
        ]
    return rows


def test_recommendations_match_brute_force_ranking(
    cluster, awkward_folder, monkeypatch
):
    monkeypatch.setattr(casting, "_PAGE", 12)
    actual = collect_rows(queries.casting_recommendations(cluster, awkward_folder))
    assert_same_rows(actual, compute_expected_recommendations(awkward_folder))


def test_recommendations_avoid_director_cast_join_explosion(spark):
    """Joining directors to cast members for these three films would produce 300 million rows."""
    credit_exprs = (
        "string(id % 3) AS movie_id",
        "format_string('%s%06d', '{}', id) AS name_id",
    )
    director_mapping = spark.range(9_000).selectExpr(
        credit_exprs[0], credit_exprs[1].format("d")
    )
    roles = spark.range(100_000).selectExpr(
        credit_exprs[0], credit_exprs[1].format("p")
    )
    recommendations = casting.casting_recommendations(
        director_mapping, roles, create_df(spark, [], MOVIES.schema)
    )
    film_index = F.expr("int(substring(director_id, 2)) % 3")
    assert sorted(
        collect_rows(recommendations.groupBy(film_index, "performer_id").count())
    ) == [
        (film_index, f"p{n:06}", 3_000)
        for film_index in range(3)
        for n in range(15)
        if n % 3 != film_index
    ]


def test_recommendations_beat_popularity_baseline_on_holdout(spark, supplied):
    movies, _, _, _, director_mapping, roles = read_catalogue(spark, supplied)
    holdout_movies = movies.filter("year(date_published) >= 2015")
    train_credits = [
        table.join(holdout_movies, "movie_id", "anti")
        for table in (director_mapping, roles)
    ]
    recommendations = collect_rows(
        casting.casting_recommendations(*train_credits, movies)
    )
    pairs = select(
        supplied,
        """SELECT d.name_id, r.name_id, bool_and(
                      movie_id IN (SELECT movie_id FROM movies WHERE year(date_published) >= 2015))
           FROM director_mapping d JOIN role_mapping r USING (movie_id) GROUP BY 1, 2""",
    )
    holdout_pairs = {
        (director, performer) for director, performer, is_new in pairs if is_new
    }
    train_pairs = {
        (director, performer) for director, performer, is_new in pairs if not is_new
    }
    recommended_pairs = {
        (director, performer) for director, _, performer, _, _ in recommendations
    }
    assert set(Counter(director for director, _ in recommended_pairs).values()) == {10}
    assert not recommended_pairs & train_pairs

    top_performers = [
        performer
        for performer, _ in Counter(sorted(p for _, p in train_pairs)).most_common(200)
    ]
    baseline_pairs = {
        (director, performer)
        for director in {director for director, _ in recommended_pairs}
        for performer in [
            p for p in top_performers if (director, p) not in train_pairs
        ][:10]
    }
    assert len(recommended_pairs & holdout_pairs) > 3 * len(
        baseline_pairs & holdout_pairs
    )
