"""Read-only audits of primary and foreign keys, which are declared but not enforced on load."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.schemas import SOURCE_TABLES, SourceTable
from filmstar.sources.tables import Catalogue

# Above this many non-key columns, rows are compared by a 128-bit hash to reduce shuffle size.
_MAX_SHUFFLED_COLUMNS = 3


def primary_key_audit(catalogue: Catalogue) -> DataFrame:
    """Return duplicate primary key values. ``n_versions`` is 1 if the rows are exact duplicates."""

    def count_row_versions(table: SourceTable) -> DataFrame:
        key_1, key_2 = (*table.primary_key, "NULL")[:2]
        compare_cols = table.columns[len(table.primary_key) :]
        if len(compare_cols) > _MAX_SHUFFLED_COLUMNS:
            # xxhash64 skips nulls, so include a null indicator for each column.
            hash_inputs = [*compare_cols, *map(F.isnull, compare_cols)]
            compare_cols = [F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)]
        return (
            catalogue.table(table.name)
            .groupBy(*table.primary_key, *compare_cols)
            .count()
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"{key_1} AS key_1",
                f"string({key_2}) AS key_2",
                "count",
            )
        )

    return (
        reduce(DataFrame.union, map(count_row_versions, SOURCE_TABLES))
        .groupBy("table_name", "key_1", "key_2")
        .agg(F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_versions"))
        .filter("n_rows > 1")
    )


def foreign_key_audit(catalogue: Catalogue) -> DataFrame:
    """Return foreign key values that are missing from the parent table, with their row counts.

    Keys are aggregated before the join, so a hot key contributes only one row per table.
    """
    orphan_dfs = []
    for parent in SOURCE_TABLES:
        child_key_dfs = [
            catalogue.table(table.name).selectExpr(
                f"'{table.name}' AS table_name",
                f"'{field.name}' AS column_name",
                f"{field.name} AS value",
            )
            for table in SOURCE_TABLES
            for field in table.fields
            if field.parent == parent.name
        ]
        if child_key_dfs:
            (parent_key,) = parent.primary_key
            orphan_dfs.append(
                reduce(DataFrame.union, child_key_dfs)
                .groupBy("table_name", "column_name", "value")
                .agg(F.count("*").alias("n_rows"))
                .join(
                    catalogue.table(parent.name),
                    F.expr(f"value = {parent_key}"),
                    "anti",
                )
            )
    return reduce(DataFrame.union, orphan_dfs)
