"""Filters, joins, aggregations and sorts used to build the star schema and its reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstar.functions.arithmetic import rounded_mean
from filmstar.functions.bands import is_valid_rating
from filmstar.functions.temporal import (
    date_dimension_columns,
    calendar_year,
    weekday_name,
)
from filmstar.operators.ordered import number_rows
from filmstar.operators.skew import skew_join
from filmstar.plans.film_grain import film_ratings, films
from filmstar.plans.queries import catalogue_star
from filmstar.plans.star import build_publication_calendar, with_directed_films
from filmstar.sources.tables import read_table, read_tables


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings with the column names used in the fact table."""
    return read_table(spark, data_dir, "ratings").withColumnRenamed(
        "movie_id", "fact_movie_id"
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to movie rows where both income and production company are non-null."""
    movies = read_table(spark, data_dir, "movies")
    return movies.dropna(subset=["worldwide_gross_income", "production_company"])


def predicate_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to ratings whose mean and median are both between 0 and 10."""
    ratings = read_table(spark, data_dir, "ratings")
    return ratings.filter(
        is_valid_rating("avg_rating") & is_valid_rating("median_rating")
    )


def predicate_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rating update's mean with its median; the result is null if either is null."""
    return read_table(spark, data_dir, "rating_updates").selectExpr(
        "update_id",
        "avg_rating < median_rating AS below_median",
        "avg_rating = median_rating AS at_median",
        "avg_rating > median_rating AS above_median",
    )


def case_searched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating updates by arrival delay: within an hour, within a day, or later."""
    delay = F.col("received_at") - F.col("rated_at")
    delay_band = (
        F.when(delay <= F.expr("INTERVAL 1 HOUR"), "within an hour")
        .when(delay <= F.expr("INTERVAL 1 DAY"), "within a day")
        .otherwise("later")
    )
    return (
        read_table(spark, data_dir, "rating_updates")
        .groupBy(delay_band.alias("arrival"))
        .count()
    )


def case_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movie rows by the date dimension's weekday name."""
    weekday = weekday_name("date_published").alias("day_of_week_name")
    return read_table(spark, data_dir, "movies").groupBy(weekday).count()


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join roles to persons, keeping the duplicates that the dimensions remove."""
    roles, persons = read_tables(spark, data_dir, "role_mapping", "persons")
    return skew_join(roles, persons.select("name_id", "name"), "name_id")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join persons to the movies they directed, with null for those who directed none."""
    persons, director_mapping = read_tables(
        spark, data_dir, "persons", "director_mapping"
    )
    return with_directed_films(persons.select("name_id", "name"), director_mapping)


def join_date_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the date dimension key for each movie row's publication date."""
    movies = read_table(spark, data_dir, "movies")
    # The calendar has one row per day, so it is small enough to broadcast.
    calendar = F.broadcast(build_publication_calendar(movies))
    return movies.join(calendar, F.expr("date_published = date")).select(
        "movie_id", "dim_date_id"
    )


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ratings to all four dimensions, using a weight instead of duplicate rows."""
    return catalogue_star(spark, data_dir).weighted_fact


def select_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each person's distinct role categories across all movies."""
    return (
        read_table(spark, data_dir, "role_mapping")
        .select("name_id", "category")
        .distinct()
    )


def group_by_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct publication months as (year, quarter, month)."""
    date_columns = date_dimension_columns("date_published")
    date_parts = [
        date_columns[name].alias(name) for name in ("year", "quarter", "month")
    ]
    return read_table(spark, data_dir, "movies").select(*date_parts).distinct()


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count role rows per category, which exposes inconsistent category spellings."""
    return read_table(spark, data_dir, "role_mapping").groupBy("category").count()


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean of non-null movie incomes per production company."""
    movies_by_company = read_table(spark, data_dir, "movies").groupBy(
        "production_company"
    )
    return movies_by_company.agg(
        rounded_mean("worldwide_gross_income").alias("avg_income")
    )


def group_multi_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and message count per movie in the rating feed."""
    updates_by_movie = read_table(spark, data_dir, "rating_updates").groupBy("movie_id")
    return updates_by_movie.agg(
        rounded_mean("avg_rating").alias("avg_rating"), F.count("*").alias("count")
    )


def row_number_over_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key and a range of time ids to each publication date."""
    calendar = build_publication_calendar(read_table(spark, data_dir, "movies"))
    return calendar.select("dim_date_id", "date", "first_time_id", "n_time_ids")


def row_number_over_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to all movies, ordered by publication date."""
    releases = films(read_table(spark, data_dir, "movies"), "date_published")
    return number_rows(releases, ["date_published", "movie_id"], "release_number")


def sort_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person rows per birth year, sorted by year ascending with nulls last."""
    year = calendar_year("date_of_birth").alias("birth_year")
    counts_by_year = read_table(spark, data_dir, "persons").groupBy(year).count()
    return counts_by_year.orderBy(F.asc_nulls_last("birth_year"))


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort companies by mean income descending with nulls first, as the dashboard sorts genres."""
    sort_order = [
        F.desc_nulls_first("avg_income"),
        F.asc_nulls_last("production_company"),
    ]
    return group_avg(spark, data_dir).orderBy(*sort_order)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten movies with the most votes."""
    ratings = film_ratings(read_table(spark, data_dir, "ratings"))
    return ratings.orderBy(F.desc("total_votes"), "movie_id").limit(10)
