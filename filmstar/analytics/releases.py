"""Release reports: top films by year and studio, and breakdowns by date, country and language."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstar.functions.arithmetic import rounded_mean, decimal_sum
from filmstar.functions.temporal import calendar_year, decade
from filmstar.functions.text import split_comma_list
from filmstar.operators.lookup import prefilter_by_keys
from filmstar.operators.ordered import rank_descending
from filmstar.operators.ranking import top_per_group
from filmstar.plans.film_grain import film_ratings, films, person_names
from filmstar.runtime import materialize


def top_films_per_genre_year(
    movies: DataFrame,
    ratings: DataFrame,
    genres: DataFrame,
    director_mapping: DataFrame,
    persons: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return the top-rated films per genre and year, with their directors' names."""
    candidates = (
        films(movies, "title", "date_published")
        .join(film_ratings(ratings), "movie_id")
        .join(genres.distinct(), "movie_id")
        .withColumn("year", calendar_year("date_published"))
    )
    order_by = [F.desc("avg_rating"), F.desc("total_votes"), "movie_id"]
    top_films = materialize(
        top_per_group(candidates, ["genre", "year"], order_by, limit)
    )
    # There are at most genres * years * limit top films, so prefilter the director lookup to them.
    directors = prefilter_by_keys(director_mapping, top_films, ["movie_id"]).distinct()
    return (
        top_films.join(
            directors.join(person_names(persons), "name_id"), "movie_id", "left"
        )
        .groupBy(
            "genre",
            "year",
            "position",
            "movie_id",
            "title",
            "avg_rating",
            "total_votes",
        )
        .agg(F.sort_array(F.collect_list("name")).alias("directors"))
    )


def studio_hit_films(movies: DataFrame, limit: int = 3) -> DataFrame:
    """Return each company's top-grossing films, their share of its income, and its income rank."""
    grossing_films = materialize(
        films(movies, "title", "worldwide_gross_income", "production_company").filter(
            "production_company IS NOT NULL AND worldwide_gross_income > 0"
        )
    )
    companies = grossing_films.groupBy("production_company").agg(
        decimal_sum("worldwide_gross_income").alias("company_income")
    )
    order_by = [F.desc("worldwide_gross_income"), "movie_id"]
    return (
        top_per_group(
            grossing_films, ["production_company"], order_by, limit, "film_rank"
        )
        .join(
            rank_descending(companies, "company_income", "company_rank"),
            "production_company",
        )
        .selectExpr(
            "production_company",
            "film_rank",
            "movie_id",
            "title",
            "worldwide_gross_income",
            "company_income",
            "worldwide_gross_income / double(company_income) AS share",
            "company_rank",
        )
    )


def release_calendar(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate film count, rating and income by release decade, month and weekday (Sunday = 1)."""
    release_stats = (
        films(movies, "date_published", "worldwide_gross_income")
        .join(film_ratings(ratings), "movie_id", "left")
        .groupBy(
            decade("date_published").alias("decade"),
            F.expr("bigint(month(date_published)) AS month"),
            F.expr("bigint(dayofweek(date_published)) AS day_of_week"),
        )
        .agg(
            F.count("*").alias("n_movies"),
            rounded_mean("avg_rating").alias("avg_rating"),
            rounded_mean("worldwide_gross_income").alias("avg_income"),
        )
    )
    share = F.col("n_movies") / F.sum("n_movies").over(Window.partitionBy("decade"))
    return release_stats.withColumn("share", share).select(
        "decade",
        "month",
        "day_of_week",
        "n_movies",
        "share",
        "avg_rating",
        "avg_income",
    )


def country_language_output(movies: DataFrame) -> DataFrame:
    """Count films per (country, language), allocating each film's income evenly across its pairs.

    A missing country or language is grouped under null.
    """

    def exploded_row_count(array_col: str) -> Column:
        return F.expr(f"greatest(size({array_col}), 1)")

    totals = (
        films(movies, "country", "worldwide_gross_income", "languages")
        .groupBy("country", "languages")
        .agg(
            F.count("*").alias("n_movies"),
            decimal_sum(F.zeroifnull("worldwide_gross_income"))
            .cast("double")
            .alias("income"),
        )
    )
    return (
        totals.withColumns(
            {name: split_comma_list(name) for name in ("country", "languages")}
        )
        .withColumn(
            "income",
            F.col("income")
            / (exploded_row_count("country") * exploded_row_count("languages")),
        )
        .withColumn("country", F.explode_outer("country"))
        .withColumn("language", F.explode_outer("languages"))
        .groupBy("country", "language")
        .agg(
            F.sum("n_movies").alias("n_movies"),
            F.sum("income").alias("allocated_income"),
        )
    )
