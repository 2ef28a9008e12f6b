"""Queries that backfill the streaming jobs from feeds in a directory of Parquet tables.

Each query streams its feed into a new database in shared scratch space, stopping and resuming
between batches, and returns the job's final result.
"""

from pyspark.sql import DataFrame, SparkSession

from filmstar.runtime import new_scratch_path
from filmstar.sources.tables import read_table, read_tables
from filmstar.sources.warehouse import Warehouse
from filmstar.streaming.catalogue import CompanyCountsJob, CreditMergeJob
from filmstar.streaming.ingest import StageIngestJob
from filmstar.streaming.job import FileStreamJob
from filmstar.streaming.ratings import (
    CurrentRatingsJob,
    GenreRatingActivityJob,
    RatingBandChangesJob,
)


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    job_class: type[FileStreamJob],
    *static_tables: str
) -> DataFrame:
    job = job_class(
        Warehouse.scratch(spark), *read_tables(spark, data_dir, *static_tables)
    )
    return job.replay(read_table(spark, data_dir, job.feed), new_scratch_path(spark))


def stream_stage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines into staging, quarantine invalid ones, and return the load log."""
    return _replay_job(spark, data_dir, StageIngestJob)


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current rating and rating band of each movie."""
    return _replay_job(spark, data_dir, CurrentRatingsJob, "ratings")


def stream_genre_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily rating activity per genre from deduplicated updates."""
    return _replay_job(spark, data_dir, GenreRatingActivityJob, "genres")


def stream_rating_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each movie's transitions between rating bands."""
    return _replay_job(spark, data_dir, RatingBandChangesJob)


def stream_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the dashboard's movie count per production company."""
    return _replay_job(spark, data_dir, CompanyCountsJob, "movies", "genres")


def stream_credit_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge role and directing credit changes, and return a summary per affected person."""
    return _replay_job(
        spark, data_dir, CreditMergeJob, "role_mapping", "director_mapping"
    )
