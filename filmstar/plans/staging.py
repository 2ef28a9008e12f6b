"""Load raw lines into typed staging tables, rejecting whole files or quarantining invalid lines."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from filmstar.runtime import run_concurrently
from filmstar.schemas import FEED_SCHEMAS, SOURCE_TABLES, SourceTable
from filmstar.sizing import coalesce_for_row_count
from filmstar.sources.delimited import (
    validate_lines,
    parse_lines,
    shared_dialect,
    typed_rows,
)
from filmstar.sources.stage import FILE_KEY, read_stage
from filmstar.sources.tables import Catalogue
from filmstar.sources.warehouse import BATCH_COLUMN, Warehouse

logger = logging.getLogger(__name__)

LOAD_LOG = "load_log"
QUARANTINE = "quarantine"

_LOG_SCHEMA = (
    "delivery date, file_name string, n_lines bigint, n_bad_lines bigint, "
    "reason string, bad_line string"
)


def filter_table_lines(lines: DataFrame, *tables: SourceTable) -> DataFrame:
    """Return the lines from the given tables' source files."""
    return lines.filter(F.col("file_name").isin([table.file_name for table in tables]))


def find_invalid_lines(
    lines: DataFrame, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Return invalid lines with their rejection reason ('file' if their file matches no table)."""
    return validate_lines(lines, tables).filter("reason IS NOT NULL")


def validate_files(
    lines: DataFrame, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Return each file's total and invalid line counts, plus a sample invalid line and its reason.

    Files for source tables outside ``tables`` are skipped. A file that matches no source table
    gets the reason 'file' and an empty ``bad_line``.
    """
    skipped = {table.file_name for table in SOURCE_TABLES} - {
        table.file_name for table in tables
    }
    bad_line_expr = (
        "CASE WHEN reason = 'file' THEN '' WHEN reason IS NOT NULL THEN line END"
    )
    return (
        validate_lines(lines.filter(~F.col("file_name").isin(sorted(skipped))), tables)
        .groupBy(*FILE_KEY, "reason", F.expr(bad_line_expr).alias("bad_line"))
        .count()
        .groupBy(*FILE_KEY)
        .agg(
            F.expr("sum(count) AS n_lines"),
            F.expr("sum(IF(reason IS NULL, 0, count)) AS n_bad_lines"),
            F.expr("min_by(reason, bad_line) AS reason"),
            F.expr("min(bad_line) AS bad_line"),
        )
    )


def accepted_rows(lines: DataFrame, table: SourceTable) -> DataFrame:
    """Return parsed rows from the table's files that contain no invalid lines."""
    accepted = _accepted_files(validate_files(lines, [table]).toArrow())
    return typed_rows(lines.filter(_file_filter(accepted)), table).drop("line")


class Staging:
    """The staging tables of a warehouse.

    Each load writes one numbered batch to every table. Retries are idempotent: an interrupted load
    reuses its batch id and overwrites its partial output, so no line is staged twice.
    """

    def __init__(
        self, warehouse: Warehouse, tables: Sequence[SourceTable] = SOURCE_TABLES
    ):
        self.warehouse = warehouse
        self.tables = tables

    def drop(self) -> None:
        """Drop the staging tables if they exist."""
        self.warehouse.drop(*(table.staging_name for table in self.tables))

    def rows(self, table: SourceTable) -> DataFrame:
        """Return the staged rows of one table."""
        return self.warehouse.batches(table.staging_name).select(*table.columns)

    def catalogue(self) -> Catalogue:
        """Return all six staging tables as a ``Catalogue``."""
        return Catalogue(**{table.name: self.rows(table) for table in self.tables})


class StrictStaging(Staging):
    """Staging that loads each file all-or-nothing and records the result in ``load_log``."""

    def reset(self) -> None:
        """Create or truncate the staging tables, dropping the log first so it is never stale."""
        self.warehouse.drop(LOAD_LOG)
        for table in self.tables:
            self.warehouse.create_batched(table.staging_name, table.schema)
        self.warehouse.create_batched(LOAD_LOG, _LOG_SCHEMA)

    def is_open(self) -> bool:
        """Return whether the load log and all staging tables exist, so more files can be loaded."""
        table_names = [LOAD_LOG, *(table.staging_name for table in self.tables)]
        return all(map(self.warehouse.exists, table_names))

    def copy_from(
        self,
        stage_folder: str,
        columns: Sequence[str] | None = None,
        **file_options: object,
    ) -> None:
        """Load a stage folder; ``columns`` and ``FileFormat`` overrides apply to this load only."""
        tables = [table.read_as(columns, **file_options) for table in self.tables]
        lines = read_stage(self.warehouse.spark, stage_folder, shared_dialect(tables))
        StrictStaging(self.warehouse, tables).load(lines)

    def load(self, lines: DataFrame) -> None:
        """Stage files not yet in the load log. An invalid line rejects only its own file."""
        warehouse = self.warehouse
        batch_id = warehouse.last_batch(LOAD_LOG) + 1
        if batch_id > 0:
            lines = lines.filter(
                ~_file_filter(warehouse.table(LOAD_LOG).select(*FILE_KEY).collect())
            )
        # Safe to collect: one row per file, and the file count does not grow with data volume.
        results = validate_files(lines, self.tables).toArrow()
        if results.num_rows == 0:
            return
        accepted = _accepted_files(results)

        def stage_table(table: SourceTable) -> None:
            files = [file for file in accepted if file.file_name == table.file_name]
            rows = typed_rows(lines.filter(_file_filter(files)), table)
            warehouse.write_batch(table.staging_name, batch_id, rows)

        run_concurrently(
            warehouse.spark, [partial(stage_table, table) for table in self.tables]
        )
        log_rows = coalesce_for_row_count(
            warehouse.spark.createDataFrame(results), results.num_rows
        )
        warehouse.write_batch(LOAD_LOG, batch_id, log_rows)


class TolerantStaging(Staging):
    """Staging that validates each line independently and routes invalid lines to ``quarantine``."""

    def reset(self) -> None:
        """Create or truncate the quarantine and staging tables, with line-level lineage columns."""
        self.warehouse.drop(QUARANTINE)
        for table in self.tables:
            schema = f"{table.schema}, line_id bigint, delivery date"
            self.warehouse.create_batched(table.staging_name, schema)
        self.warehouse.create_batched(
            QUARANTINE, f"{FEED_SCHEMAS['stage_lines']}, reason string"
        )

    def load(self, lines: DataFrame, batch_id: int = 0) -> None:
        """Write each (line_id, delivery, file_name, line) row to exactly one table."""
        warehouse = self.warehouse

        def stage_table(table: SourceTable) -> None:
            valid_rows = parse_lines(filter_table_lines(lines, table), table).filter(
                "reason IS NULL"
            )
            warehouse.write_batch(table.staging_name, batch_id, valid_rows)

        def write_quarantine() -> None:
            warehouse.write_batch(
                QUARANTINE, batch_id, find_invalid_lines(lines, self.tables)
            )

        run_concurrently(
            warehouse.spark,
            [write_quarantine, *(partial(stage_table, t) for t in self.tables)],
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return self.warehouse.table(QUARANTINE).drop(BATCH_COLUMN)

    def stored_lines(self, batch_id: int) -> DataFrame:
        """Return a batch's (line_id, delivery, file_name, reason) from staging and quarantine."""

        def read_batch(table_name: str, *extra_exprs: str) -> DataFrame:
            rows = self.warehouse.table(table_name).filter(
                f"{BATCH_COLUMN} = {batch_id}"
            )
            return rows.selectExpr("line_id", "delivery", *extra_exprs)

        staged = [
            read_batch(table.staging_name, f"'{table.file_name}'", "NULL")
            for table in self.tables
        ]
        return reduce(
            DataFrame.union, staged, read_batch(QUARANTINE, "file_name", "reason")
        )


def _accepted_files(validation_results: pa.Table) -> list[Row]:
    """Return the files with no invalid lines, and log a warning for each rejected file."""
    accepted = []
    for result in validation_results.to_pylist():
        if result["n_bad_lines"]:
            logger.warning(
                "aborted %(file_name)s of %(delivery)s: %(n_bad_lines)d of %(n_lines)d lines "
                "are bad, such as (%(reason)s) %(bad_line)r",
                result,
            )
        else:
            accepted.append(Row(**result))
    return accepted


def _file_filter(files: Sequence[Row]) -> Column:
    """Build a predicate for lines from ``files`` that lets the scan prune all other files."""
    deliveries_by_file: dict[str, set[date | None]] = {}
    for file in files:
        deliveries_by_file.setdefault(file.file_name, set()).add(file.delivery)
    condition = F.lit(False)
    for file_name, dates in deliveries_by_file.items():
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates - {None}))
        date_predicate = f"delivery IN ({date_literals})" if date_literals else "false"
        matches_delivery = F.expr(
            f"IF(delivery IS NULL, {None in dates}, {date_predicate})"
        )
        condition |= (F.col("file_name") == file_name) & matches_delivery
    return condition
