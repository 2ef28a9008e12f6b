"""Runtime helpers for shared scratch storage, checkpointing, caching and concurrent actions."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

# Parquet v2 uses delta encoding, so runs of consecutive numbers take very little space.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``. Only a local session may leave it out, and gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="filmstar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_get_checkpoint_dir(spark)}/filmstar-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, the cheapest option for data read only once."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Truncate lineage by writing ``rows`` to shared scratch storage and reading them back.

    The copy survives executor loss. Parquet also gives the optimizer accurate size statistics and
    enables column pruning downstream. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.options(**options or {}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute aggregates over them in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in measures.items())
    )
    return materialize(observed_df), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context, so jobs can reuse their partitioning without a shuffle."""
    try:
        # The planner only knows the cache's partitioning once it is materialized.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
