"""Column-level profiling of the source tables, for review before a build."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.schemas import DATE, INTEGER, RATING, SOURCE_TABLES, TEXT, SourceTable
from filmstar.sources.tables import Catalogue

# Unpivot into one value column per data type to preserve each value's type and sort order.
_VALUE_COLUMN_BY_TYPE = {TEXT: "text", INTEGER: "number", RATING: "rating", DATE: "day"}

_COLUMNS = [(table, field) for table in SOURCE_TABLES for field in table.fields]


def catalogue_profile(catalogue: Catalogue) -> DataFrame:
    """Compute row, null and exact distinct counts, min, max and max text length per column.

    Each table is scanned once. Counts are pre-aggregated by distinct value before the shuffle, so
    neither a skewed value nor a large column overloads a single task.
    """
    value_cols = _VALUE_COLUMN_BY_TYPE.values()
    is_null = " AND ".join(f"{col} IS NULL" for col in value_cols)

    def build_agg_sql(agg_func: str) -> str:
        return (
            f"coalesce({', '.join(f'string({agg_func}({col}))' for col in value_cols)})"
        )

    unpivoted_df = reduce(
        DataFrame.union, (_unpivot_table(catalogue, table) for table in SOURCE_TABLES)
    )
    profiles_df = (
        unpivoted_df.groupBy("column_id", *value_cols)
        .count()
        .groupBy("column_id")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr(f"sum(IF({is_null}, count, 0)) AS n_null"),
            F.expr(f"count_if(NOT ({is_null})) AS n_distinct"),
            F.expr(f"{build_agg_sql('min')} AS min_value"),
            F.expr(f"{build_agg_sql('max')} AS max_value"),
            F.expr("bigint(max(length(text))) AS max_length"),
        )
    )
    values_sql = ", ".join(
        f"({column_id}, '{table.name}', '{field.name}')"
        for column_id, (table, field) in enumerate(_COLUMNS)
    )
    columns_df = unpivoted_df.sparkSession.sql(
        f"VALUES {values_sql} AS t(column_id, table_name, column_name)"
    )
    return (
        columns_df.join(profiles_df, "column_id", "left")
        .drop("column_id")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
    )


def _unpivot_table(catalogue: Catalogue, table: SourceTable) -> DataFrame:
    """Unpivot to one row per cell, with the column id and the value in the column for its type."""
    stack_args = []
    for field in table.fields:
        stack_args.append(str(_COLUMNS.index((table, field))))
        stack_args += [
            field.name if dtype == field.type else f"CAST(NULL AS {dtype})"
            for dtype in _VALUE_COLUMN_BY_TYPE
        ]
    aliases = ", ".join(["column_id", *_VALUE_COLUMN_BY_TYPE.values()])
    stack_expr = f"stack({len(table.fields)}, {', '.join(stack_args)}) AS ({aliases})"
    return catalogue.table(table.name).selectExpr(stack_expr)
