"""Reports on people, keyed by id so that people with the same name are not merged."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstar.functions.arithmetic import rounded_mean, decimal_sum
from filmstar.functions.bands import age_category
from filmstar.operators.ordered import number_rows
from filmstar.operators.skew import HotKeys, skew_join
from filmstar.plans.film_grain import (
    credits,
    film_ratings,
    films,
    person_names,
    with_genres,
)
from filmstar.sizing import bounded_partitions


def rank_directors(
    director_mapping: DataFrame, ratings: DataFrame, persons: DataFrame
) -> DataFrame:
    """Rank all directors of rated films by mean rating, breaking ties by film count, then id."""
    director_stats = (
        HotKeys.find(director_mapping, "movie_id")
        .join(director_mapping.distinct(), film_ratings(ratings))
        .groupBy("name_id")
        .agg(
            F.count("*").alias("movie_count"),
            decimal_sum("total_votes").alias("total_votes"),
            rounded_mean("avg_rating").alias("avg_rating"),
        )
        .join(person_names(persons), "name_id", "left")
        .selectExpr(
            "name_id",
            "name AS director_name",
            "movie_count",
            "total_votes",
            "avg_rating",
        )
    )
    order_by = [F.desc("avg_rating"), F.desc("movie_count"), "name_id"]
    return number_rows(director_stats, order_by, "position")


def age_mix_by_genre_role(
    persons: DataFrame,
    genres: DataFrame,
    role_mapping: DataFrame,
    director_mapping: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Count distinct people per genre, role category and age band.

    Directing credits use the category 'director'. Age is based on a person's earliest birth date.
    """
    all_credits = credits(role_mapping, director_mapping).fillna(
        "director", ["category"]
    )
    ages = (
        persons.groupBy("name_id")
        .agg(F.min("date_of_birth").alias("born"))
        .select("name_id", age_category("born", as_of).alias("age_category"))
    )
    # Deduplication limits skew: each person has at most one row per genre and category.
    genre_roles = (
        skew_join(all_credits, genres.distinct(), "movie_id")
        .drop("movie_id")
        .distinct()
    )
    counts = (
        genre_roles.join(ages, "name_id")
        .groupBy("genre", "category", "age_category")
        .agg(F.count("*").alias("n_people"))
    )
    total = F.sum("n_people").over(Window.partitionBy("genre", "category"))
    return counts.withColumn("share", F.col("n_people") / total)


def person_careers(
    movies: DataFrame,
    genres: DataFrame,
    role_mapping: DataFrame,
    director_mapping: DataFrame,
) -> DataFrame:
    """Summarise each person's catalogued films: counts, date range, longest gap and main genre."""
    all_credits = credits(role_mapping, director_mapping)
    # Derive the partition count from the row count. Adaptive query execution would use the
    # compressed size, which is a poor estimate of the memory needed for aggregation.
    n_partitions = bounded_partitions(all_credits.sparkSession, all_credits.count())
    hot_films = HotKeys.find(all_credits, "movie_id")
    hot_people = HotKeys.find(all_credits, "name_id")
    replicated_films = hot_films.replicate(
        with_genres(films(movies, "date_published"), genres)
    )

    def build_careers(cond: Column, *partition_cols: str) -> DataFrame:
        df = all_credits.filter(cond).selectExpr(
            "movie_id", "name_id", "category IS NULL AS directs"
        )
        salted = hot_films.spread(df).repartition(
            n_partitions, *hot_films.sharded_columns
        )
        enriched_credits = salted.join(replicated_films, hot_films.sharded_columns)
        return _aggregate_careers(
            enriched_credits.repartition(n_partitions, *partition_cols)
        )

    unskewed = build_careers(~hot_people.is_hot, "name_id")
    return (
        unskewed.union(build_careers(hot_people.is_hot, "name_id", "movie_id"))
        if hot_people
        else unskewed
    )


def _aggregate_careers(enriched_credits: DataFrame) -> DataFrame:
    """Aggregate credits enriched with release dates and genres into one row per person."""
    per_film = enriched_credits.groupBy(
        "name_id", "movie_id", "date_published", "genres"
    ).agg(
        F.expr("bool_or(NOT directs) AS performs"),
        F.expr("bool_or(directs) AS directs"),
    )
    # Pre-aggregate by release date and, separately, by genre. Each person then has at most one row
    # per date and one per genre, which keeps the window sort small even for hot keys.
    partial_counts = (
        per_film.selectExpr("*", "explode(array_append(genres, NULL)) AS genre")
        .groupBy(
            "name_id", "genre", F.expr("IF(genre IS NULL, date_published, NULL) AS day")
        )
        .agg(
            F.expr("count(*) AS n_movies"),
            F.expr("count_if(genre IS NULL AND performs) AS n_performed"),
            F.expr("count_if(genre IS NULL AND directs) AS n_directed"),
        )
    )
    previous_date = F.lag("day").over(Window.partitionBy("name_id").orderBy("day"))
    return (
        partial_counts.withColumn("pause", F.datediff("day", previous_date))
        .groupBy("name_id")
        .agg(
            F.expr("sum(IF(genre IS NULL, n_movies, 0)) AS n_movies"),
            F.expr("sum(n_performed) AS n_performed"),
            F.expr("sum(n_directed) AS n_directed"),
            F.expr("min(day) AS first_date"),
            F.expr("max(day) AS last_date"),
            F.expr("bigint(max(pause)) AS longest_gap_days"),
            F.expr(
                "min_by(genre, struct(genre IS NULL, -n_movies, genre)) AS main_genre"
            ),
        )
    )
