"""Staging that enforces declared foreign keys by deferring rows until their parent rows arrive."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.operators.skew import HotKeys
from filmstar.plans.staging import TolerantStaging, filter_table_lines
from filmstar.runtime import materialize
from filmstar.schemas import MOVIES, PERSONS, SOURCE_TABLES, SourceTable
from filmstar.sources.delimited import parse_lines
from filmstar.sources.merge_table import MergeTable
from filmstar.sources.warehouse import Warehouse

_CHILD_TABLES = [
    table for table in SOURCE_TABLES if any(field.parent for field in table.fields)
]
_DEFERRED_SCHEMA = (
    "line_id bigint, delivery date, file_name string, line string, "
    "movie_id string, name_id string, missing string, admitted_on date"
)


class ReferenceCheckedStaging:
    """Stages a genre or credit only once the film and person it references exist.

    Runs must load complete deliveries, oldest first. Invalid lines are quarantined. Lines with
    unresolved foreign keys are deferred to ``held_lines`` and remain there as an audit trail
    after they are staged.
    """

    def __init__(self, warehouse: Warehouse):
        self.staging = TolerantStaging(warehouse)
        self._held = MergeTable(warehouse, "held_lines", ["line_id"])
        self._known = {
            parent: MergeTable(warehouse, f"known_{parent.name}", parent.primary_key)
            for parent in (MOVIES, PERSONS)
        }

    def create(self, movies: DataFrame, persons: DataFrame) -> None:
        """Create empty staging tables and seed the known film and person keys from the catalogue."""
        self.staging.reset()
        self._held.create_empty(_DEFERRED_SCHEMA)
        for key_table, parent_df in zip(self._known.values(), (movies, persons)):
            key_table.create(
                parent_df.selectExpr(
                    *key_table.key, "DATE '0001-01-01' AS since"
                ).distinct()
            )

    def load(self, batch_id: int, lines_df: DataFrame) -> None:
        """Load the next deliveries. A batch is safe to rerun or resume."""
        if self._held.has_batch(batch_id):
            return
        for parent, key_table in self._known.items():
            incoming_keys = _parse_valid_rows(lines_df, parent).groupBy(*key_table.key)
            incoming_keys = materialize(
                incoming_keys.agg(F.min("delivery").alias("since"))
            )
            key_table.upsert(
                batch_id,
                incoming_keys.join(
                    key_table.read_for(incoming_keys), key_table.key, "anti"
                ),
            )

        validated_df = materialize(self._judged(lines_df))
        deferred_df = validated_df.filter("admitted_on IS NULL")
        resolved_df = validated_df.filter(
            "was_waiting AND admitted_on IS NOT NULL"
        ).select(*lines_df.columns)
        self.staging.load(
            lines_df.join(deferred_df, "line_id", "anti").unionByName(resolved_df),
            batch_id,
        )
        has_changed = "IF(was_waiting, admitted_on IS NOT NULL, missing IS NOT NULL)"
        self._held.upsert(batch_id, validated_df.filter(has_changed))

    def held_back(self) -> DataFrame:
        """Return every line deferred on delivery, with the absent parent type in ``missing``."""
        return self._held.read().drop("line")

    def _judged(self, lines_df: DataFrame) -> DataFrame:
        """Check foreign keys of new and deferred lines, adding ``missing`` and ``admitted_on``."""
        deferred_df = (
            self._held.read()
            .filter("admitted_on IS NULL")
            .drop("missing", "admitted_on")
        )
        joined_df = child_df = materialize(
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
                (_parse_valid_rows(lines_df, table) for table in _CHILD_TABLES),
                deferred_df.withColumn("was_waiting", F.lit(True)),
            )
        )
        for key_table, since_col in zip(
            self._known.values(), ("film_since", "person_since")
        ):
            parent_keys_df = key_table.read_for(child_df).withColumnRenamed(
                "since", since_col
            )
            joined_df = HotKeys.find(child_df, *key_table.key).join(
                joined_df, parent_keys_df, "left"
            )
        film_missing, person_missing = (
            f"nvl({entity}_since > delivery, true)" for entity in ("film", "person")
        )
        missing = f"""CASE WHEN {film_missing} AND {person_missing} THEN 'both'
                           WHEN {film_missing} THEN 'movie' WHEN {person_missing} THEN 'person' END"""
        admitted_on = """IF(film_since IS NULL OR person_since IS NULL,
                            NULL, greatest(delivery, film_since, person_since))"""
        return joined_df.withColumn(
            "person_since", F.expr("IF(name_id IS NULL, delivery, person_since)")
        ).withColumns({"missing": F.expr(missing), "admitted_on": F.expr(admitted_on)})


def _parse_valid_rows(lines_df: DataFrame, table: SourceTable) -> DataFrame:
    return (
        parse_lines(filter_table_lines(lines_df, table), table)
        .filter("reason IS NULL")
        .drop("reason")
    )
