"""Quantiles of a bigint column in groups that are too large to sort in one task.

Both quantile functions return the non-null ``key`` columns, ``n_values`` and one column per entry
of ``shares``, which maps output column names to probabilities. Null values are ignored, and
quantiles are not interpolated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstar.operators.skew import HotKeys
from filmstar.runtime import materialize

# The sketch's relative rank error is at most 1/_ACCURACY, well within the margin.
_ACCURACY = 10_000
_RANK_ERROR_MARGIN = 3 / _ACCURACY

# The sketch stores doubles, which represent integers exactly only up to this value.
_MAX_EXACT_SKETCH_VALUE = 2**53


def approximate_quantiles(
    rows: DataFrame, key: Sequence[str], value: str, shares: Mapping[str, float]
) -> DataFrame:
    """Compute approximate quantiles in one pass. The column must satisfy ``fits_sketch``."""
    quantiles = F.percentile_approx(value, list(shares.values()), _ACCURACY)
    return (
        rows.filter(f"{value} IS NOT NULL")
        .groupBy(*key)
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(shares)})
        .drop("quantiles")
    )


def fits_sketch(rows: DataFrame, value: str) -> bool:
    """Return whether a sketch can store every value exactly. For Parquet, file statistics suffice."""
    return rows.filter(
        f"{value} > {_MAX_EXACT_SKETCH_VALUE} OR {value} < -{_MAX_EXACT_SKETCH_VALUE}"
    ).isEmpty()


def exact_quantiles(
    rows: DataFrame, key: Sequence[str], value: str, shares: Mapping[str, float]
) -> DataFrame:
    """Compute exact discrete quantiles, like ``percentile_disc``; 0.5 gives the lower median.

    A sketch first finds lower and upper bounds for each quantile. Values outside the bounds are
    only counted, so just the distinct values in about 0.1% of each group need sorting.
    """
    non_null_df = rows.filter(f"{value} IS NOT NULL").select(*key, value)
    lower_probs = [max(prob - _RANK_ERROR_MARGIN, 0.0) for prob in shares.values()]
    upper_probs = [min(prob + _RANK_ERROR_MARGIN, 1.0) for prob in shares.values()]
    bounds = F.percentile_approx(
        F.expr(f"double({value})"), lower_probs + upper_probs, _ACCURACY
    )
    stack_args = ", ".join(
        f"CAST({prob} AS decimal(10,9)), ends[{i}], ends[{len(shares) + i}]"
        for i, prob in enumerate(shares.values())
    )
    # Materialize the bounds so Spark knows their size and can choose to broadcast them.
    bounds_df = materialize(
        non_null_df.groupBy(*key)
        .agg(bounds.alias("ends"))
        .selectExpr(*key, f"stack({len(shares)}, {stack_args}) AS (share, low, high)")
    )
    counts_df = (
        HotKeys.find(non_null_df, *key)
        .join(non_null_df, bounds_df)
        .withColumn("side", F.expr(f"int({value} > high) - int({value} < low)"))
        .groupBy(
            *key, "share", "side", F.expr(f"IF(side = 0, {value}, NULL) AS candidate")
        )
        .count()
    )
    window = Window.partitionBy(*key, "share")
    totals = {
        "n_values": F.sum("count").over(window),
        "n_so_far": F.sum("count").over(window.orderBy("side", "candidate")),
    }
    quantiles = [
        F.expr(
            f"min(IF(share = {prob} AND n_so_far >= share * n_values, candidate, NULL)) {name}"
        )
        for name, prob in shares.items()
    ]
    return counts_df.withColumns(totals).groupBy(*key, "n_values").agg(*quantiles)
