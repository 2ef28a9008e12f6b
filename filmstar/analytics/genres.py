"""Genre-level reports. Each film is counted once per distinct genre."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstar.functions.arithmetic import rounded_mean, variance_or_null, decimal_sum
from filmstar.functions.bands import movie_band_columns, is_valid_rating, rating_score
from filmstar.functions.temporal import calendar_year
from filmstar.operators.quantiles import exact_quantiles
from filmstar.operators.ranking import top_per_group
from filmstar.plans.film_grain import film_ratings, films, with_genres
from filmstar.runtime import materialize

# Emit one row per genre, plus a null-genre row for the total across all genres.
_EXPLODE_GENRES_WITH_TOTAL = "explode(array_append(genres, NULL)) AS genre"


def films_by_genre(
    movies: DataFrame, ratings: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return one (genre, income, avg_rating) row per film and genre, including unrated films."""
    return (
        films(movies, "worldwide_gross_income")
        .join(film_ratings(ratings), "movie_id", "left")
        .join(genres.distinct(), "movie_id")
        .selectExpr("genre", "worldwide_gross_income AS income", "avg_rating")
    )


def income_and_rating(
    movies: DataFrame, ratings: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute film counts, mean and exact median income, and mean rating per genre."""
    genre_films = materialize(films_by_genre(movies, ratings, genres))
    means = genre_films.groupBy("genre").agg(
        F.count("*").alias("n_movies"),
        F.count("income").alias("n_with_income"),
        F.count("avg_rating").alias("n_rated"),
        rounded_mean("income").alias("avg_income"),
        rounded_mean("avg_rating").alias("avg_rating"),
    )
    medians = exact_quantiles(genre_films, ["genre"], "income", {"median_income": 0.5})
    return means.join(medians, "genre", "left").select(
        "genre",
        "n_movies",
        "n_with_income",
        "n_rated",
        "avg_income",
        "median_income",
        "avg_rating",
    )


def duration_rating_correlation(
    movies: DataFrame, ratings: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute the correlation and least-squares regression of rating on duration per genre.

    The null-genre row covers all films, including those without a genre.
    """
    valid_films = (
        films(movies, "duration")
        .filter("duration >= 0")
        .join(film_ratings(ratings).filter(is_valid_rating()), "movie_id")
    )
    # The aggregates ignore this all-null row, but it ensures an overall row for empty input.
    null_row = movies.sparkSession.sql("SELECT NULL, NULL, NULL")
    return (
        with_genres(valid_films, genres)
        .selectExpr(_EXPLODE_GENRES_WITH_TOTAL, "duration", "avg_rating")
        .union(null_row)
        .groupBy("genre")
        .agg(
            F.expr("count(duration) AS n_movies"),
            F.expr("avg(duration) AS mean_duration"),
            F.expr("avg(double(avg_rating)) AS mean_rating"),
            F.expr("covar_pop(duration, avg_rating) AS covariance"),
            variance_or_null("duration").alias("duration_var"),
            variance_or_null("avg_rating").alias("rating_var"),
        )
        .selectExpr(
            "genre",
            "n_movies",
            "covariance / sqrt(duration_var * rating_var) AS correlation",
            "covariance / duration_var AS slope",
            "mean_rating - mean_duration * covariance / duration_var AS intercept",
        )
    )


def sample_duration_rating(
    movies: DataFrame, ratings: DataFrame, genres: DataFrame, sample_size: int = 100
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rated films per genre to plot duration against rating.

    Films with the lowest hashes are selected, so the sample is deterministic.
    """
    population = materialize(
        films(movies, "duration")
        .join(film_ratings(ratings), "movie_id")
        .join(genres.distinct(), "movie_id")
        .select("genre", "movie_id", "duration", "avg_rating")
    )
    sample_hash = F.xxhash64("genre", "movie_id")
    sampled = top_per_group(
        population, ["genre"], [sample_hash, "movie_id"], sample_size
    )
    genre_counts = population.groupBy("genre").agg(F.count("*").alias("population"))
    return sampled.drop("position").join(genre_counts, "genre")


def yearly_output_trend(
    movies: DataFrame, genres: DataFrame, window_years: int = 5
) -> DataFrame:
    """Count films per genre and year, with year-over-year change, moving average and running total.

    Missing years between a genre's first and last release are filled with 0.
    """
    year_window = Window.partitionBy("genre").orderBy("year")
    counts = (
        films(movies, "date_published")
        .join(genres.distinct(), "movie_id")
        .groupBy("genre", calendar_year("date_published").alias("year"))
        .count()
    )
    gap_filled = (
        counts.withColumn(
            "until", F.coalesce(F.lead("year").over(year_window) - 1, "year")
        )
        .selectExpr(
            "genre", "count", "posexplode(sequence(year, until)) AS (years_on, year)"
        )
        .selectExpr("genre", "year", "IF(years_on = 0, count, 0) AS movie_count")
    )
    return gap_filled.withColumns(
        {
            "count_change": F.col("movie_count")
            - F.lag("movie_count").over(year_window),
            "moving_avg": F.avg("movie_count").over(
                year_window.rowsBetween(1 - window_years, 0)
            ),
            "running_total": F.sum("movie_count").over(year_window),
        }
    )


def score_band_cube(
    movies: DataFrame, ratings: DataFrame, genres: DataFrame
) -> DataFrame:
    """Build a cube of film count, income and votes by genre and the three score bands.

    A null dimension marks a subtotal. Films are pre-aggregated by genre set, so subtotals across
    genres count each film once and only the aggregated rows are expanded into the cube.
    """
    bands = ["duration_score", "income_score", "rating_score"]
    measures = ["n_movies", "total_income", "total_votes"]
    films_with_ratings = films(movies, "duration", "worldwide_gross_income").join(
        film_ratings(ratings), "movie_id", "left"
    )
    pre_aggregated = (
        with_genres(films_with_ratings, genres)
        .filter("size(genres) > 0")
        .withColumns(movie_band_columns() | {"rating_score": rating_score()})
        .groupBy("genres", *bands)
        .agg(
            F.count("*").alias("n_movies"),
            decimal_sum(F.zeroifnull("worldwide_gross_income")).alias("total_income"),
            decimal_sum(F.zeroifnull("total_votes")).alias("total_votes"),
        )
    )
    groupings = [
        ["genre", *cols]
        for n in range(len(bands) + 1)
        for cols in combinations(bands, n)
    ]
    return (
        pre_aggregated.selectExpr(_EXPLODE_GENRES_WITH_TOTAL, *bands, *measures)
        .groupingSets(groupings, "genre", *bands)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )


def genre_pairs(genres: DataFrame) -> DataFrame:
    """Compute the film count, lift and Jaccard similarity of each co-occurring genre pair.

    Films are pre-aggregated by genre set, so pairs are generated per distinct set rather than
    per film. There are few such sets, and their size is bounded by the number of genres.
    """
    genre_sets = materialize(
        genres.groupBy("movie_id")
        .agg(F.sort_array(F.collect_set("genre")).alias("genres"))
        .groupBy("genres")
        .count()
    )
    exploded = genre_sets.selectExpr("*", "posexplode(genres) AS (place, genre_a)")
    genre_counts = exploded.groupBy("genre_a").agg(F.expr("double(sum(count)) AS a"))
    n_films = genre_sets.agg(F.expr("double(sum(count))")).scalar()
    return (
        exploded.selectExpr(
            "*", "explode(slice(genres, place + 2, size(genres))) AS genre_b"
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("n_movies"))
        .join(genre_counts, "genre_a")
        .join(genre_counts.toDF("genre_b", "b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "n_movies",
            (F.expr("n_movies / (a * b)") * n_films).alias("lift"),
            F.expr("n_movies / (a + b - n_movies) AS jaccard"),
        )
    )
