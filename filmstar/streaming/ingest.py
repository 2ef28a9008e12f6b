"""Streaming ingestion of raw lines from delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.plans.staging import TolerantStaging
from filmstar.sources.stage import FILE_KEY
from filmstar.sources.warehouse import Warehouse
from filmstar.streaming.job import FileStreamJob

INGEST_LOG = "ingest_log"

_LOG_SCHEMA = (
    "delivery date, file_name string, is_stored boolean, reason string, "
    "n_lines bigint, first_line_id bigint"
)


class StageIngestJob(FileStreamJob):
    """Appends valid lines to the six staging tables and quarantines invalid ones.

    The log records each batch's line counts both as received and as read back after the write,
    so the two can be reconciled to detect lost or duplicated lines.
    """

    name = "stage_ingest"
    feed = "stage_lines"
    arrival = "line_id"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.staging = TolerantStaging(warehouse)

    def set_up(self) -> None:
        if not self.warehouse.exists(INGEST_LOG):
            self.staging.reset()
            self.warehouse.create_batched(INGEST_LOG, _LOG_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.persist()
        try:
            self.staging.load(lines, batch_id)
            received = lines.selectExpr(
                "line_id", *FILE_KEY, "NULL AS reason", "false AS is_stored"
            )
            stored = self.staging.stored_lines(batch_id).withColumn(
                "is_stored", F.lit(True)
            )
            line_counts = (
                received.unionByName(stored)
                .groupBy(*FILE_KEY, "is_stored", "reason")
                .agg(
                    F.expr("count(*) AS n_lines"),
                    F.expr("min(line_id) AS first_line_id"),
                )
            )
            self.warehouse.write_batch(INGEST_LOG, batch_id, line_counts)
        finally:
            lines.unpersist()

    def result(self) -> DataFrame:
        """Return each file's received, staged and quarantined line counts and its first error."""
        bad_line_id_expr = "IF(reason IS NULL, NULL, first_line_id)"
        return (
            self.warehouse.table(INGEST_LOG)
            .groupBy(*FILE_KEY)
            .agg(
                F.expr("sum(IF(is_stored, 0, n_lines)) AS n_lines"),
                F.expr("sum(IF(is_stored AND reason IS NULL, n_lines, 0)) AS n_staged"),
                F.expr("sum(IF(reason IS NULL, 0, n_lines)) AS n_quarantined"),
                F.expr(f"min({bad_line_id_expr}) AS first_bad_line_id"),
                F.expr(f"min_by(reason, {bad_line_id_expr}) AS first_reason"),
            )
        )
