"""Estimate table sizes and choose task and partition counts."""

import re
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

HOT_KEY_ROWS_SETTING = "spark.filmstar.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Estimated on-disk size of a wide row, used to convert row counts to file sizes.
_BYTES_PER_ROW = 100

# A task can group and sort this many rows in a few hundred megabytes of memory.
_ROWS_PER_PARTITION = 500_000


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a stage that processes a large table."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the sources of ``df``, without running a job."""
    return sum(int(stats.sizeInBytes()) for stats in _source_statistics(df))


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Whether a measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return n_bytes <= int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a hot key across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def is_small(df: DataFrame) -> bool:
    """Return whether the input files are small enough that one task per core is sufficient."""
    return input_bytes(df) < hot_key_threshold(df.sparkSession) * _BYTES_PER_ROW


def has_few_rows(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are known to have few enough rows for a single task.

    File size alone is unreliable because hot key rows compress very well. Row counts for small
    Parquet files are therefore read from their footers, which does not trigger a job.
    """
    spark = df.sparkSession
    source_stats = _source_statistics(df)
    row_budget = hot_key_threshold(spark)
    n_bytes = sum(int(stats.sizeInBytes()) for stats in source_stats)
    if n_bytes >= row_budget * _BYTES_PER_ROW:
        return False
    row_budget -= sum(
        int(stats.rowCount().get())
        for stats in source_stats
        if stats.rowCount().isDefined()
    )
    for path in df.inputFiles():
        if row_budget <= 0 or not path.endswith(".parquet"):
            return False
        row_budget -= _rows_in_file(spark, path, n_bytes)
    return row_budget > 0


def tasks_for(df: DataFrame) -> int:
    """Return the task count for a compute-heavy stage over ``df``, at least one task per core.

    Adaptive query execution sizes tasks by input size and would give such a stage too few.
    """
    spark = df.sparkSession
    return spark.sparkContext.defaultParallelism if is_small(df) else task_count(spark)


def repartition_for_compute(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition ``df`` by ``partition_cols`` into ``tasks_for(df)`` partitions."""
    return df.repartition(tasks_for(df), *partition_cols)


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for ``n_rows`` rows, capped at ``task_count``."""
    return min(1 + n_rows // hot_key_threshold(spark), task_count(spark))


def bounded_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the ``partitions_for`` count, increased as needed to limit rows per partition."""
    return max(partitions_for(spark, n_rows), 1 + n_rows // _ROWS_PER_PARTITION)


def coalesce_for_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce ``df`` to at most the number of partitions needed for ``n_rows`` rows.

    This avoids a shuffle at every step once an iterative job has only a few rows left.
    """
    return df.coalesce(partitions_for(df.sparkSession, n_rows))


def _source_statistics(df: DataFrame) -> list:
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaf_nodes.apply(i).stats() for i in range(leaf_nodes.size())]


@lru_cache(maxsize=4_096)
def _rows_in_file(spark: SparkSession, uri: str, table_bytes: int) -> int:
    """Read the row count from a Parquet file's footer.

    ``table_bytes`` is only used in the cache key, to distinguish a file from an earlier one at the
    same path.
    """
    uri_cls, path_cls, to_input_file, open_reader = _footer_classes(spark)
    reader = open_reader(
        to_input_file(path_cls(uri_cls(uri)), spark._jsc.hadoopConfiguration())
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


@lru_cache(maxsize=8)
def _footer_classes(spark: SparkSession) -> tuple:
    apache = spark._jvm.org.apache
    return (
        spark._jvm.java.net.URI,
        apache.hadoop.fs.Path,
        apache.parquet.hadoop.util.HadoopInputFile.fromPath,
        apache.parquet.hadoop.ParquetFileReader.open,
    )
