"""Test that streams recover from a failed micro-batch without losing or duplicating rows."""

import pytest
from pyspark.sql import functions as F

from filmstar.sources.tables import read_table, read_tables
from filmstar.sources.warehouse import Warehouse
from filmstar.streaming import sql
from filmstar.streaming.catalogue import CompanyCountsJob, CreditMergeJob
from filmstar.streaming.ingest import INGEST_LOG, StageIngestJob
from filmstar.streaming.ratings import (
    CurrentRatingsJob,
    GenreRatingActivityJob,
    RatingBandChangesJob,
)
from tests.support import assert_matches_sql, stopping_before

JOB_CASES = [
    (StageIngestJob, [], sql.STREAM_STAGE_INGEST),
    (CurrentRatingsJob, ["ratings"], sql.STREAM_CURRENT_RATINGS),
    (GenreRatingActivityJob, ["genres"], sql.STREAM_GENRE_RATING_ACTIVITY),
    (RatingBandChangesJob, [], sql.STREAM_RATING_BAND_CHANGES),
    (CompanyCountsJob, ["movies", "genres"], sql.STREAM_COMPANY_COUNTS),
    (CreditMergeJob, ["role_mapping", "director_mapping"], sql.STREAM_CREDIT_MERGE),
]


@pytest.mark.parametrize(
    "job_type, fixed, expected", JOB_CASES, ids=[job.name for job, _, _ in JOB_CASES]
)
def test_stream_resumes_after_failures(
    spark, warehouse, awkward_folder, tmp_path, job_type, fixed, expected
):
    def create_job():
        reopened_warehouse = Warehouse(spark, warehouse.database)
        return job_type(reopened_warehouse, *read_tables(spark, awkward_folder, *fixed))

    # Write three files of out-of-order messages, with duplicates spread across files.
    feed_df = read_table(spark, awkward_folder, job_type.feed)
    landing_dir = str(tmp_path / "landing")
    feed_df.orderBy(F.rand(0)).coalesce(1).write.option(
        "maxRecordsPerFile", feed_df.count() // 3 + 1
    ).parquet(landing_dir)

    def is_last_write_of_second_batch(table_name, batch_id, df) -> bool:
        return batch_id == 1 and table_name in (INGEST_LOG, f"{job_type.name}__changes")

    with stopping_before(Warehouse, "write_batch", is_last_write_of_second_batch):
        create_job().catch_up(landing_dir, max_files=1)

    job = create_job()

    def apply_then_fail(batch_df, batch_id) -> None:
        job_type.apply(job, batch_df, batch_id)
        raise RuntimeError("died before the checkpoint")

    job.apply = apply_then_fail
    with pytest.raises(Exception, match="died before the checkpoint"):
        job.catch_up(landing_dir, max_files=1)

    job = create_job()
    job.catch_up(landing_dir, max_files=1)
    assert_matches_sql(job.result(), awkward_folder, expected)
