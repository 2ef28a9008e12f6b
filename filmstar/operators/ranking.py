"""Top-N selection per group, applied before the shuffle to keep skewed groups small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstar.functions.columns import ColumnOrName
from filmstar.operators.ordered import number_rows_per_key


def top_per_group(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``position_col``.

    Spark plans this as a window group limit on both sides of the shuffle: each task emits at most
    ``limit`` rows per key, regardless of group size. If ``limit`` exceeds the threshold for that
    optimization, rows are numbered using range partitioning instead.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows_per_key(df, key_cols, order_by, position_col).filter(
            f"{position_col} <= {limit}"
        )
    window = Window.partitionBy(*key_cols).orderBy(*order_by)
    return (
        df.withColumn(position_col, F.row_number().over(window))
        .filter(f"{position_col} <= {limit}")
        .withColumn(position_col, F.expr(f"bigint({position_col})"))
    )


def greatest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` descending, nulls last."""
    order_sql = ", ".join(f"{column} DESC" for column in order_by)
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_sql})"
    )
    return (
        df.selectExpr("*", f"{row_number_sql} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
