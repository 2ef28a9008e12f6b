"""Order-dependent operations that use range partitioning to avoid a single-task sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstar.functions.columns import ColumnOrName
from filmstar.operators.skew import HotKeys
from filmstar.runtime import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort ``df``, adding partition id ``_slice`` and row index ``_place``.

    Partition boundaries can change between evaluations, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id() % 2**_ROW_BITS,
            }
        )
    )


def _with_global_row_number(partitioned_df: DataFrame, output_col: str) -> DataFrame:
    # One row per shuffle partition, which bounds both the window and the broadcast.
    offset = F.sum("count").over(Window.orderBy("_slice")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("_slice")
        .count()
        .select("_slice", offset.alias("_offset"))
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_slice")
        .withColumn(output_col, F.expr("_offset + _place + 1"))
        .drop("_slice", "_place", "_offset")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a consecutive global row number, starting at 1.

    Rows that tie on all of ``order_by`` land in the same partition, so it should end with a
    high-cardinality tiebreaker.
    """
    return _with_global_row_number(_range_partition_and_sort(df, order_by), output_col)


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Rank rows by ``value_col`` descending, like SQL ``RANK``. Values must not be null."""
    other_cols = [column for column in df.columns if column != value_col]
    partitioned_df = _range_partition_and_sort(df, [F.desc(value_col), *other_cols])
    hot_keys = HotKeys.find(partitioned_df, value_col)
    ranked_df = hot_keys.with_totals(
        _with_global_row_number(partitioned_df, "_number"),
        **{output_col: F.min("_number")},
    )
    return ranked_df.drop("_number")


def number_rows_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each non-null key, for groups of any size."""
    partitioned_df = _range_partition_and_sort(df, [*key_cols, *order_by])
    numbered_df = HotKeys.find(partitioned_df, *key_cols).with_totals(
        _with_global_row_number(partitioned_df, output_col), _first=F.min(output_col)
    )
    return numbered_df.withColumn(
        output_col, F.expr(f"{output_col} - _first + 1")
    ).drop("_first")


def with_previous_value(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous non-null ``value_col`` within each key as ``output_col``.

    Equivalent to ``lag`` ignoring nulls; over a union of two tables it acts as an as-of join. The
    key must not be null, and ``order_by`` must be unique within each key.
    """
    if not hot_keys:
        return df.withColumn(
            output_col, _previous_non_null(value_col, hot_keys.columns, order_by)
        )
    non_hot_df = df.filter(~hot_keys.is_hot).withColumn(
        output_col, _previous_non_null(value_col, hot_keys.columns, order_by)
    )
    hot_df = _with_previous_across_partitions(
        df.filter(hot_keys.is_hot), hot_keys.columns, order_by, value_col, output_col
    )
    return non_hot_df.unionByName(hot_df)


def _previous_non_null(
    value_col: str, key_cols: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*key_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value_col, ignorenulls=True).over(window)


def _with_previous_across_partitions(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous non-null value in each range partition, falling back to earlier partitions."""
    partitioned_df = _range_partition_and_sort(df, [*key_cols, *order_by])
    partition_cols = [*key_cols, "_slice"]
    last_value = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col("_place"))
    )
    # At most one row per partition plus one per hot key.
    carryover_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(last_value.alias("_last"))
        .select(
            *partition_cols,
            _previous_non_null("_last", key_cols, ["_slice"]).alias("_carried"),
        )
    )
    return partitioned_df.join(F.broadcast(carryover_df), partition_cols).select(
        *df.columns,
        F.coalesce(
            _previous_non_null(value_col, partition_cols, ["_place"]), "_carried"
        ).alias(output_col),
    )
