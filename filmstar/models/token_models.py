"""Models over tokens such as ('country', 'Peru'), stored as a table with one weight per token.

Fitting is an aggregation and scoring is a join, so there is no vocabulary limit, minimum token
frequency or iteration limit. Unseen tokens have zero weight. Tokens are distinct rows of
(movie_id, kind, value), and every film has a bias token of kind ``film``, which holds the intercept
or the class priors.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.operators.skew import HotKeys
from filmstar.runtime import materialize, materialize_measured

BIAS_TOKEN = "film"

_TOKEN_KEY = ["kind", "value"]

# Pseudocounts that shrink a token's effect as if this many additional average films had the token.
_SMOOTHING_FILMS = 3
_SMOOTHING_LABELS = 20

_FOLDS = 10

# Keeps the normal equations solvable when a token kind is uninformative.
_RIDGE_PENALTY = 1e-3


def fit_regression(tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a regression of ``label`` on target-encoded tokens and return (kind, value, weight).

    A token's effect is the smoothed deviation of its films' labels from the global mean. Each film
    has one feature per token kind: the mean effect of its tokens of that kind. Least squares then
    fits a coefficient per kind. Features are computed out of fold, because target leakage would
    otherwise make rare tokens look like perfect predictors.
    """
    labels, label_metrics = materialize_measured(
        labels, mean=F.expr("nvl(avg(label), 0)")
    )
    residuals = labels.select(
        "movie_id",
        (F.col("label") - label_metrics["mean"]).alias("residual"),
        F.expr(f"pmod(xxhash64(movie_id), {_FOLDS}) AS fold"),
    )
    token_residuals = materialize(
        HotKeys.find(tokens, "movie_id").join(tokens, residuals)
    )
    n, total = (
        f"sum({name}) OVER (PARTITION BY kind, value)" for name in ("n", "total")
    )
    effects, effect_metrics = materialize_measured(
        token_residuals.groupBy(*_TOKEN_KEY, "fold")
        .agg(F.expr("count(*) AS n"), F.expr("sum(residual) AS total"))
        .selectExpr(
            *_TOKEN_KEY,
            "fold",
            f"{total} / ({n} + {_SMOOTHING_FILMS}) AS effect",
            f"({total} - total) / ({n} - n + {_SMOOTHING_FILMS}) AS unseen_effect",
        ),
        kinds=F.sort_array(F.collect_set("kind")),
    )
    kinds = [kind for kind in effect_metrics["kinds"] if kind != BIAS_TOKEN]
    feature_exprs = [
        f"nvl(avg(unseen_effect) FILTER (WHERE kind = '{kind}'), 0)" for kind in kinds
    ]
    features = (
        HotKeys.find(token_residuals, *_TOKEN_KEY)
        .join(token_residuals, effects, also_on=["fold"])
        .groupBy("movie_id")
        .agg(F.expr(f"array({', '.join([*feature_exprs, 'max(residual)'])}) AS x"))
    )
    weight = F.when(F.col("kind") == BIAS_TOKEN, label_metrics["mean"])
    for kind, coefficient in zip(kinds, _fit_least_squares(features, len(kinds))):
        weight = weight.when(F.col("kind") == kind, F.max("effect") * coefficient)
    return effects.groupBy(*_TOKEN_KEY).agg(weight.alias("weight"))


def apply_regression(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """Return (movie_id, prediction). Predictions are null if the training set was empty."""
    return (
        HotKeys.find(tokens, *_TOKEN_KEY)
        .join(tokens, model, "left")
        .groupBy("movie_id", "kind")
        .agg(F.expr("sum(weight) / count(*) AS signal"))
        .groupBy("movie_id")
        .agg(F.sum("signal").alias("prediction"))
    )


def fit_naive_bayes(tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit naive Bayes and return (kind, value, label, weight). A film may have several labels.

    A weight is a token's log-likelihood ratio for a label against labels it never co-occurred with.
    Weights are decimals so that summation order across tasks cannot affect tie-breaking.
    """
    counts, metrics = materialize_measured(
        tokens.join(labels, "movie_id").groupBy(*_TOKEN_KEY, "label").count(),
        n_labels=F.expr(f"nvl(sum(IF(kind = '{BIAS_TOKEN}', count, 0)), 1)"),
    )
    priors = counts.filter(F.col("kind") == BIAS_TOKEN).selectExpr(
        "label", f"count / {metrics['n_labels']} AS share"
    )
    weight = f"IF(kind = '{BIAS_TOKEN}', ln(share), log1p(count / ({_SMOOTHING_LABELS} * share)))"
    return (
        HotKeys.find(counts, "label")
        .join(counts, priors)
        .selectExpr(*_TOKEN_KEY, "label", f"CAST({weight} AS decimal(8,5)) AS weight")
    )


def apply_naive_bayes(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """Return (movie_id, prediction) with the most likely label: smallest on ties, null if none."""
    return (
        HotKeys.find(tokens, *_TOKEN_KEY)
        .join(tokens, model, "left")
        .groupBy("movie_id", "label")
        .agg(F.sum("weight").alias("score"))
        .groupBy("movie_id")
        .agg(F.expr("min_by(label, (score IS NULL, -score, label)) AS prediction"))
    )


def _fit_least_squares(df: DataFrame, n_features: int) -> list[float]:
    """Fit a ridge regression of the last element of array ``x`` on the others, in a single pass."""
    indices = range(n_features + 1)
    sums = [F.expr(f"nvl(sum(x[{i}] * x[{j}]), 0)") for i in indices for j in indices]
    moments = np.reshape(df.agg(*sums).first(), (n_features + 1, -1))
    gram = moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(n_features)
    return np.linalg.solve(gram, moments[:-1, -1]).tolist()
