"""Staging that supports replacing quarantined lines with corrections."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.operators.skew import skew_join
from filmstar.plans.staging import QUARANTINE, filter_table_lines
from filmstar.runtime import materialize, run_concurrently
from filmstar.schemas import SOURCE_TABLES, SourceTable
from filmstar.sources.delimited import validate_lines, typed_rows
from filmstar.sources.merge_table import MergeTable
from filmstar.sources.warehouse import Warehouse

_LINE_COLUMNS = ["line_id", "delivery", "file_name"]

# Valid corrections take precedence over invalid ones; ties go to the latest correction.
_PRECEDENCE = ["is_good", "corrected_at", "correction_id"]


class CorrectableStaging:
    """Six staging tables and a quarantine table, with each delivered line in exactly one.

    All are keyed by ``line_id``, so a correction replaces the previous version of its line. A
    ledger tracks each line's highest-precedence correction, so arrival order does not matter.
    """

    def __init__(self, warehouse: Warehouse):
        self.staged = {
            table: MergeTable(warehouse, table.staging_name, ["line_id"])
            for table in SOURCE_TABLES
        }
        self.quarantine = MergeTable(warehouse, QUARANTINE, ["line_id"])
        self._ledger = MergeTable(warehouse, "line_ledger", ["line_id"])
        self._spark = warehouse.spark

    def create(self, lines_df: DataFrame) -> None:
        """Stage valid (line_id, delivery, file_name, line) rows and quarantine the rest."""
        validated_df = materialize(validate_lines(lines_df, SOURCE_TABLES))
        valid_df = validated_df.filter("reason IS NULL")
        initial_ledger_df = validated_df.selectExpr(
            *_LINE_COLUMNS,
            "reason IS NULL AS was_good",
            "boolean(NULL) AS is_good",
            "CAST(NULL AS timestamp_ntz) AS corrected_at",
            "bigint(NULL) AS correction_id",
        )
        writes = [
            partial(self.staged[table].create, _to_staging_rows(valid_df, table))
            for table in self.staged
        ]
        writes.append(
            partial(self.quarantine.create, validated_df.filter("reason IS NOT NULL"))
        )
        run_concurrently(
            self._spark, [*writes, partial(self._ledger.create, initial_ledger_df)]
        )

    def correct(self, batch_id: int, corrections_df: DataFrame) -> None:
        """Apply corrections to originally invalid lines. A batch is safe to rerun or resume."""
        if self.quarantine.has_batch(batch_id):
            return
        lines_df = self._ledger.read_for(corrections_df).select(
            *_LINE_COLUMNS, "was_good"
        )
        validated_df = validate_lines(
            skew_join(corrections_df, lines_df, "line_id", "left"), SOURCE_TABLES
        )
        validated_df = materialize(
            validated_df.withColumn("is_good", F.col("reason").isNull())
        )
        self._ledger.upsert(batch_id, self._ledger.newer(validated_df, _PRECEDENCE))

        applied_ids_df = (
            self._ledger.written_by(batch_id)
            .filter("NOT was_good")
            .select("correction_id")
        )
        applied_df = materialize(
            validated_df.distinct().join(applied_ids_df, "correction_id", "semi")
        )
        valid_df = applied_df.filter("is_good")
        writes = [
            partial(self.staged[t].upsert, batch_id, _to_staging_rows(valid_df, t))
            for t in self.staged
        ]
        run_concurrently(self._spark, writes)
        self.quarantine.upsert(batch_id, applied_df, delete_if="is_good")

    def outcomes(self) -> DataFrame:
        """Return the status of every line initially quarantined or referenced by a correction."""

        def read_staged_values(table: SourceTable) -> DataFrame:
            values = F.array(
                *(F.col(field.name).cast("string") for field in table.file_fields)
            )
            return self.staged[table].read().select("line_id", values.alias("values"))

        affected_df = self._ledger.read().filter(
            "NOT was_good OR correction_id IS NOT NULL"
        )
        affected_df = materialize(affected_df)
        staged_df = (
            reduce(DataFrame.union, map(read_staged_values, self.staged))
            .join(affected_df, "line_id", "semi")
            .groupBy("line_id")
            .agg(F.count("*").alias("n_staged"), F.max("values").alias("staged_values"))
        )
        status = """CASE WHEN was_good IS NULL THEN 'unknown_line'
                         WHEN was_good THEN 'already_staged'
                         WHEN reason IS NULL THEN 'reloaded' ELSE 'quarantined' END"""
        return (
            affected_df.join(
                self.quarantine.read().select("line_id", "reason"), "line_id", "left"
            )
            .join(staged_df, "line_id", "left")
            .selectExpr(
                "line_id",
                "file_name",
                f"{status} AS status",
                "IF(NOT was_good, correction_id, NULL) AS correction_id",
                "reason",
                "nvl(n_staged, 0) AS n_staged",
                "staged_values",
            )
        )


def _to_staging_rows(valid_df: DataFrame, table: SourceTable) -> DataFrame:
    lines_df = filter_table_lines(valid_df, table).select("line_id", "delivery", "line")
    return typed_rows(lines_df, table).select(*table.columns, "line_id", "delivery")
