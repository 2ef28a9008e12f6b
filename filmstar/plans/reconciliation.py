"""Reconciliation of a star schema refresh: added rows, removed rows and surrogate key changes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.plans.star import StoredStar

# The column that identifies the entity in each table.
_ENTITY_KEYS = {
    "dim_movie": "dim_movie_id",
    "dim_person": "dim_person_id",
    "dim_date": "date",
    "dim_time": "timestamp",
    "fact_movie": "fact_movie_id",
}

# Surrogate keys that are regenerated on every refresh.
_SURROGATE_KEYS = {"dim_date_id", "dim_time_id", "dim_dateId", "dim_timeId"}


def diff_stars(old_star: StoredStar, new_star: StoredStar) -> DataFrame:
    """Return old and new row counts and change counts for each table and entity that differs.

    Rows are matched one to one, first on all columns and then ignoring date and time surrogate
    keys. Unmatched rows count as removed or added. Matches are derived from counts, without a join.
    """
    diffs = (
        _diff_table(name, old_star.tables[name], new_star.tables[name])
        for name in _ENTITY_KEYS
    )
    return reduce(DataFrame.union, diffs)


def _diff_table(table_name: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    row_counts = [F.sum(column).alias(column) for column in ("old_rows", "new_rows")]
    n_matched = F.sum(F.least("old_rows", "new_rows"))
    return (
        old_df.selectExpr("*", "1 AS old_rows", "0 AS new_rows")
        .unionByName(new_df.selectExpr("*", "0 AS old_rows", "1 AS new_rows"))
        .groupBy(*old_df.columns)
        .agg(*row_counts)
        .groupBy(
            *(column for column in old_df.columns if column not in _SURROGATE_KEYS)
        )
        .agg(*row_counts, n_matched.alias("n_unchanged"))
        .groupBy(F.col(_ENTITY_KEYS[table_name]).cast("string").alias("entity"))
        .agg(
            *row_counts,
            F.sum("n_unchanged").alias("n_unchanged"),
            n_matched.alias("n_paired"),
        )
        .filter("n_unchanged < greatest(old_rows, new_rows)")
        .selectExpr(
            f"'{table_name}' AS table_name",
            *("entity", "old_rows", "new_rows", "n_unchanged"),
            "n_paired - n_unchanged AS n_renumbered",
            "old_rows - n_paired AS n_removed",
            "new_rows - n_paired AS n_added",
        )
    )
