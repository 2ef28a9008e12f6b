"""Merge duplicate films and people and remap all references to the surviving ids."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.operators.skew import HotKeys
from filmstar.quality.duplicates import retired_film_ids, retired_person_ids
from filmstar.runtime import run_concurrently
from filmstar.schemas import (
    MOVIES,
    PERSONS,
    RATING_MEASURES,
    RATINGS,
    SOURCE_TABLES,
    SourceTable,
)
from filmstar.sources.tables import Catalogue
from filmstar.sources.warehouse import Warehouse

# Tables that map each retired id to its ``survivor``, keyed by id column name.
SURVIVOR_TABLES = {"movie_id": "film_survivors", "name_id": "person_survivors"}

# Ordering columns for tables deduplicated to one row per id. The highest-sorting row is kept.
_SURVIVORSHIP_ORDER = {
    MOVIES: ["is_own", *MOVIES.columns[1:]],
    PERSONS: ["is_own", *PERSONS.columns[1:]],
    RATINGS: ["total_votes", "avg_rating", "median_rating"],
}
_LABEL_COLUMNS = {"title", "name", "genre", "category"}


def merge_duplicates(warehouse: Warehouse, catalogue: Catalogue) -> None:
    """Deduplicate and write the six tables, mapping each duplicate cluster to its minimum id.

    Films and people keep the highest-sorting row that originally had the surviving id. Ratings
    keep the row with the most votes per film, and the other tables keep their distinct rows.
    ``n_source_rows`` is the number of source rows merged into each output row.
    """
    id_finders = {
        "movie_id": partial(retired_film_ids, catalogue.movies),
        "name_id": partial(retired_person_ids, catalogue.persons),
    }

    def write_survivor_map(id_col: str) -> DataFrame:
        return warehouse.replace(
            SURVIVOR_TABLES[id_col], id_finders[id_col]().toDF(id_col, "survivor")
        )

    survivor_maps = dict(
        zip(
            id_finders,
            run_concurrently(
                warehouse.spark, [partial(write_survivor_map, c) for c in id_finders]
            ),
        )
    )

    def write_merged_table(table: SourceTable) -> None:
        df = _remap_to_survivors(catalogue.table(table.name), survivor_maps)
        warehouse.replace(
            table.name,
            _merge_by_primary_key(df, table).select(*table.columns, "n_source_rows"),
        )

    run_concurrently(
        warehouse.spark, [partial(write_merged_table, table) for table in SOURCE_TABLES]
    )


def read_merged_rows(warehouse: Warehouse) -> DataFrame:
    """Union the six merged tables, returning each row's ids, label and ratings where present."""

    def read_labeled_table(table: SourceTable) -> DataFrame:
        df = warehouse.table(table.name).withColumn("table_name", F.lit(table.name))
        return df.withColumnsRenamed(
            dict.fromkeys(_LABEL_COLUMNS & {*table.columns}, "label")
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined_df = reduce(union_by_name, map(read_labeled_table, SOURCE_TABLES))
    return combined_df.select(
        "table_name", *SURVIVOR_TABLES, "label", *RATING_MEASURES, "n_source_rows"
    )


def _remap_to_survivors(
    source_df: DataFrame, survivor_maps: dict[str, DataFrame]
) -> DataFrame:
    remapped_df = source_df
    for id_col in (id_col for id_col in survivor_maps if id_col in source_df.columns):
        remapped_df = (
            HotKeys.find(source_df, id_col)
            .join(remapped_df, survivor_maps[id_col], "left")
            .withColumns(
                {"is_own": F.isnull("survivor"), id_col: F.coalesce("survivor", id_col)}
            )
            .drop("survivor")
        )
    return remapped_df


def _merge_by_primary_key(df: DataFrame, table: SourceTable) -> DataFrame:
    n_source_rows = F.count("*").alias("n_source_rows")
    if table not in _SURVIVORSHIP_ORDER:
        return df.groupBy(*table.columns).agg(n_source_rows)
    surviving_row = F.max(F.struct(*_SURVIVORSHIP_ORDER[table])).alias("best")
    return (
        df.groupBy(*table.primary_key)
        .agg(surviving_row, n_source_rows)
        .select("*", "best.*")
    )
