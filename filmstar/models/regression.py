"""Per-genre regression of log income on rating, controlling for votes, duration and year."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.functions.arithmetic import variance_or_null
from filmstar.functions.bands import is_valid_rating
from filmstar.plans.film_grain import film_ratings, films

# A predictor is collinear if the others leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def income_rating_regression(
    movies: DataFrame, ratings: DataFrame, genres: DataFrame, min_films: int = 30
) -> DataFrame:
    """Regress ln(income) on rating, ln(votes), duration and year - 2000 for each genre."""
    observations = (
        films(movies, "date_published", "duration", "worldwide_gross_income")
        .filter("worldwide_gross_income > 0 AND duration >= 0")
        .join(
            film_ratings(ratings).filter(is_valid_rating()).filter("total_votes > 0"),
            "movie_id",
        )
        .join(genres.distinct(), "movie_id")
    )
    predictors = {
        "b_rating": "avg_rating",
        "b_votes": "ln(total_votes)",
        "b_duration": "duration",
        "b_year": "year(date_published) - 2000",
    }
    fits = fit_least_squares(
        observations, "genre", "ln(worldwide_gross_income)", predictors
    )
    return fits.filter(f"n_rows >= {min_films}").withColumnRenamed("n_rows", "n_movies")


def fit_least_squares(
    df: DataFrame, key: str, target: str, predictors: dict[str, str]
) -> DataFrame:
    """Fit ordinary least squares per key, returning n_rows, intercept, coefficients and r_squared.

    ``predictors`` maps each coefficient's name to a non-null SQL expression. One aggregation
    reduces each group to its covariances, and the normal equations are solved on that single row.
    All estimates are null if the solution is not unique. r_squared is also null if the target is
    constant.
    """
    y = len(predictors)
    indices = range(y + 1)
    terms = [*predictors.values(), target]
    moments = (
        df.selectExpr(key, *(f"double({term}) AS v{i}" for i, term in enumerate(terms)))
        .groupBy(key)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.expr(f"avg(v{i}) AS mean{i}") for i in indices),
            *(variance_or_null(f"v{i}").alias(f"var{i}") for i in indices),
            *(
                F.expr(f"covar_pop(v{i}, v{j}) AS c{i}_{j}")
                for i, j in combinations_with_replacement(indices, 2)
            ),
        )
    )
    # Gaussian elimination, then back substitution. A near-zero pivot becomes null and propagates.
    for k in range(y):
        pivot = f"IF(c{k}_{k} > {_COLLINEARITY_TOLERANCE} * var{k}, c{k}_{k}, NULL)"
        eliminated = {
            f"c{i}_{j}": F.expr(f"c{i}_{j} - c{k}_{i} * c{k}_{j} / {pivot}")
            for i, j in combinations_with_replacement(range(k + 1, y + 1), 2)
        }
        moments = moments.withColumns(eliminated | {f"c{k}_{k}": F.expr(pivot)})
    for k in reversed(range(y)):
        solved_terms = "".join(f" - c{k}_{j} * b{j}" for j in range(k + 1, y))
        moments = moments.withColumn(
            f"b{k}", F.expr(f"(c{k}_{y}{solved_terms}) / c{k}_{k}")
        )
    return moments.selectExpr(
        key,
        "n_rows",
        f"mean{y}{''.join(f' - b{k} * mean{k}' for k in range(y))} AS intercept",
        *(f"b{k} AS {name}" for k, name in enumerate(predictors)),
        f"1 - c{y}_{y} / var{y} AS r_squared",
    )
