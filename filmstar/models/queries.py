"""Entry points that train and apply the models on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from filmstar.models import casting, regression, segments
from filmstar.models.predictions import (
    FilmModel,
    GenreModel,
    IncomeBandModel,
    RatingModel,
)
from filmstar.runtime import new_scratch_path
from filmstar.sources.tables import read_tables

_RATED_FILM_TABLES = ("movies", "ratings", "genres")


def _train_and_predict(spark: SparkSession, model: FilmModel) -> DataFrame:
    model_path = new_scratch_path(spark)
    model.train(model_path)
    return model.predict(model_path)


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on films published before 2015 and predict the ratings of later ones."""
    tables = read_tables(spark, data_dir, *_RATED_FILM_TABLES, "director_mapping")
    return _train_and_predict(spark, RatingModel(*tables))


def income_band_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the income band of films from 2015 onward and films with no reported income."""
    return _train_and_predict(
        spark, IncomeBandModel(*read_tables(spark, data_dir, *_RATED_FILM_TABLES))
    )


def genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for films from 2015 onward and films with no genre."""
    return _train_and_predict(
        spark, GenreModel(*read_tables(spark, data_dir, "movies", "genres"))
    )


def income_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log income on rating per genre, controlling for votes, duration and year."""
    return regression.income_rating_regression(
        *read_tables(spark, data_dir, *_RATED_FILM_TABLES)
    )


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rated films into eight segments by duration, rating, votes and release year."""
    return segments.movie_segments(*read_tables(spark, data_dir, "movies", "ratings"))


def casting_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each director ten performers they have not worked with yet."""
    tables = read_tables(spark, data_dir, "director_mapping", "role_mapping", "movies")
    return casting.casting_recommendations(*tables)
