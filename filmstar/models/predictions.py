"""Predict a film's rating, income band and genre, training on films published before a cutoff.

Features are categorical tokens such as ('country', 'Peru') or ('duration', '3'); see
``token_models`` for the algorithms. Models are fitted on the training set only, and scoring always
loads the saved model.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstar.functions.bands import UNKNOWN, income_score, is_valid_rating
from filmstar.functions.temporal import date_literal
from filmstar.functions.text import split_comma_list, distinct_words
from filmstar.models import token_models
from filmstar.operators.skew import skew_join
from filmstar.plans.film_grain import film_ratings, films, with_genres
from filmstar.runtime import materialize

TRAINING_CUTOFF = date(2015, 1, 1)

# Incomes are clipped to this range: outliers fall in the same band but would distort the fit.
_INCOME_RANGE = (10_000, 250_000_000)


class FilmModel(ABC):
    """Base model over ``examples``, which has one row per film with ``tokens`` and ``is_training``.

    Features with an unbounded number of values per film go in ``extra_tokens``, one row per token.
    """

    _fit = staticmethod(token_models.fit_regression)
    _apply = staticmethod(token_models.apply_regression)

    def __init__(self, examples: DataFrame, extra_tokens: DataFrame | None = None):
        self.examples = materialize(examples)
        all_tokens = F.concat("tokens", _token(token_models.BIAS_TOKEN, "''"))
        tokens = self.examples.select("movie_id", "is_training", F.inline(all_tokens))
        if extra_tokens is not None:
            splits = self.examples.select("movie_id", "is_training")
            tokens = tokens.unionByName(
                skew_join(extra_tokens, splits, "movie_id").distinct()
            )
        self._tokens = materialize(tokens)

    def train(self, model_path: str) -> None:
        """Fit on the training set and save the model to ``model_path``, which must not exist."""
        labels = self._labelled(self.examples.filter("is_training"))
        self._fit(self._tokens.filter("is_training"), labels).write.parquet(model_path)

    def predict(self, model_path: str) -> DataFrame:
        """Load a saved model and score the held-out films."""
        model = self.examples.sparkSession.read.parquet(model_path)
        predictions = self._apply(self._tokens.filter("NOT is_training"), model)
        return self._report(self.examples.join(predictions, "movie_id"))

    @abstractmethod
    def _labelled(self, training: DataFrame) -> DataFrame:
        """Return the training labels as (movie_id, label) rows."""

    @abstractmethod
    def _report(self, scored: DataFrame) -> DataFrame:
        """Build the output from the held-out examples and their nullable ``prediction``."""


class RatingModel(FilmModel):
    """Predicts the mean rating of films from ``cutoff`` onward using features known at release."""

    def __init__(
        self,
        movies: DataFrame,
        ratings: DataFrame,
        genres: DataFrame,
        director_mapping: DataFrame,
        cutoff: date = TRAINING_CUTOFF,
    ):
        labels = film_ratings(ratings).filter(is_valid_rating())
        super().__init__(
            with_genres(films(movies), genres)
            .join(labels, "movie_id", "left")
            .withColumn("is_training", _published_before(cutoff))
            .filter("avg_rating IS NOT NULL OR NOT is_training")
            .select(
                "movie_id",
                "is_training",
                "avg_rating",
                _release_tokens().alias("tokens"),
            ),
            director_mapping.selectExpr(
                "movie_id", "'director' AS kind", "name_id AS value"
            ),
        )

    def _labelled(self, training: DataFrame) -> DataFrame:
        return training.selectExpr("movie_id", "double(avg_rating) AS label")

    def _report(self, scored: DataFrame) -> DataFrame:
        return scored.selectExpr(
            "movie_id",
            "least(greatest(nvl(prediction, 5), 0), 10) AS predicted_rating",
            "avg_rating AS actual_rating",
        )


class IncomeBandModel(FilmModel):
    """Predicts the income band of films from ``cutoff`` onward and films with no reported income.

    The bands are ordinal, so the model regresses on log income and then bins the prediction.
    """

    def __init__(
        self,
        movies: DataFrame,
        ratings: DataFrame,
        genres: DataFrame,
        cutoff: date = TRAINING_CUTOFF,
    ):
        tokens = F.concat(
            _release_tokens(),
            _bucket_token("votes", "ln(total_votes)", low=0, high=16, step=0.5),
            _bucket_token("rating", "avg_rating", low=0, high=10, step=1),
        )
        is_training = _published_before(cutoff) & (F.col("income_score") != UNKNOWN)
        super().__init__(
            with_genres(films(movies), genres)
            .join(film_ratings(ratings), "movie_id", "left")
            .withColumn("income_score", income_score())
            .select(
                "movie_id",
                "income_score",
                "worldwide_gross_income",
                is_training.alias("is_training"),
                tokens.alias("tokens"),
            )
        )

    def _labelled(self, training: DataFrame) -> DataFrame:
        min_income, max_income = _INCOME_RANGE
        clipped_income = (
            f"least(greatest(worldwide_gross_income, {min_income}), {max_income})"
        )
        return training.selectExpr("movie_id", f"ln({clipped_income}) AS label")

    def _report(self, scored: DataFrame) -> DataFrame:
        band = income_score(
            F.expr(f"floor(least(nvl(exp(prediction), 1e6), {_INCOME_RANGE[1]}))")
        )
        return scored.select("movie_id", "income_score", band.alias("predicted_score"))


class GenreModel(FilmModel):
    """Predicts a genre from the title for films from ``cutoff`` onward and films with no genre."""

    _fit = staticmethod(token_models.fit_naive_bayes)
    _apply = staticmethod(token_models.apply_naive_bayes)

    def __init__(
        self, movies: DataFrame, genres: DataFrame, cutoff: date = TRAINING_CUTOFF
    ):
        tokens = _tokens("word", distinct_words("title"))
        is_training = _published_before(cutoff) & (F.size("genres") > 0)
        super().__init__(
            with_genres(films(movies, "title", "date_published"), genres).select(
                "movie_id",
                "genres",
                is_training.alias("is_training"),
                tokens.alias("tokens"),
            )
        )

    def _labelled(self, training: DataFrame) -> DataFrame:
        return training.selectExpr("movie_id", "explode(genres) AS label")

    def _report(self, scored: DataFrame) -> DataFrame:
        return scored.selectExpr(
            "movie_id", "prediction AS predicted_genre", "genres AS known_genres"
        )


def _published_before(cutoff: date) -> Column:
    return F.col("date_published") < date_literal(cutoff)


def _release_tokens() -> Column:
    return F.concat(
        _tokens("genre", "genres"),
        _tokens("country", split_comma_list("country")),
        _tokens("language", split_comma_list("languages")),
        _token("company", "nvl('=' || production_company, 'unknown')"),
        _bucket_token("duration", "duration", low=40, high=180, step=10),
        _bucket_token("year", "year(date_published)", low=1900, high=2000, step=20),
    )


def _tokens(kind: str, values: Column | str) -> Column:
    return F.transform(
        values, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("value"))
    )


def _token(kind: str, value_sql: str) -> Column:
    return _tokens(kind, F.array(F.expr(value_sql)))


def _bucket_token(
    kind: str, value_sql: str, low: int, high: int, step: float
) -> Column:
    """Bucketize a numeric expression. Out-of-range values go in the first or last bucket."""
    bucket_sql = f"int((least(greatest({value_sql}, {low}), {high}) - {low}) / {step})"
    return _token(kind, f"IF({value_sql} IS NULL, 'unknown', string({bucket_sql}))")
