"""Query entry points that run the deduplicated film and people reports on Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from filmstar.analytics import genres, people, releases, sketches
from filmstar.schemas import CATALOGUE_DATE
from filmstar.sources.tables import read_table, read_tables

_RATED_FILM_TABLES = ("movies", "ratings", "genres")
_CREDIT_TABLES = ("role_mapping", "director_mapping")


def genre_income_rating_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare income with rating per genre, counting every film once."""
    return genres.income_and_rating(*read_tables(spark, data_dir, *_RATED_FILM_TABLES))


def duration_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between duration and rating, per genre and overall."""
    return genres.duration_rating_correlation(
        *read_tables(spark, data_dir, *_RATED_FILM_TABLES)
    )


def duration_rating_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample up to 100 rated films per genre to plot duration against rating."""
    return genres.sample_duration_rating(
        *read_tables(spark, data_dir, *_RATED_FILM_TABLES)
    )


def yearly_output_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per genre and year, filling missing years with zero."""
    return genres.yearly_output_trend(*read_tables(spark, data_dir, "movies", "genres"))


def score_band_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of film count, income and votes by genre and the three score bands."""
    return genres.score_band_cube(*read_tables(spark, data_dir, *_RATED_FILM_TABLES))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and Jaccard similarity for co-occurring genre pairs."""
    return genres.genre_pairs(read_table(spark, data_dir, "genres"))


def top_films_per_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best-rated films of every genre and year with their directors."""
    tables = read_tables(
        spark, data_dir, *_RATED_FILM_TABLES, "director_mapping", "persons"
    )
    return releases.top_films_per_genre_year(*tables)


def studio_hit_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank production companies by income and list their three highest-grossing films."""
    return releases.studio_hit_films(read_table(spark, data_dir, "movies"))


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show releases, ratings and income by month and weekday, per decade."""
    return releases.release_calendar(*read_tables(spark, data_dir, "movies", "ratings"))


def country_language_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films and allocate their income by country and language."""
    return releases.country_language_output(read_table(spark, data_dir, "movies"))


def director_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all directors by the mean rating of their films."""
    tables = read_tables(spark, data_dir, "director_mapping", "ratings", "persons")
    return people.rank_directors(*tables)


def age_mix_by_genre_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age distribution per genre and role category."""
    tables = read_tables(spark, data_dir, "persons", "genres", *_CREDIT_TABLES)
    return people.age_mix_by_genre_role(*tables, as_of=CATALOGUE_DATE)


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each person's career: film counts, date range, longest gap and main genre."""
    return people.person_careers(
        *read_tables(spark, data_dir, "movies", "genres", *_CREDIT_TABLES)
    )


def approx_people_per_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people credited per genre and year, with totals."""
    tables = read_tables(spark, data_dir, "movies", "genres", *_CREDIT_TABLES)
    return sketches.people_per_genre_year(*tables)


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income quantiles per genre and decade."""
    return sketches.income_quantiles(*read_tables(spark, data_dir, "movies", "genres"))


def approx_busiest_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person ids that account for at least 0.1% of cast rows."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "role_mapping"))
