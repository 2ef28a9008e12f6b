"""DataFrame helpers shared by the corpus operators."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstar.operators.skew import skew_join
from filmstar.runtime import materialize_measured
from filmstar.sizing import fits_broadcast, input_bytes

ROW_COLUMN = "row"

# Below this input size per core, a shuffle is cheaper than running on only a few tasks.
_SMALL_PARTITION_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def pack_input_columns(df: DataFrame) -> Column:
    """Pack all input columns into one struct to avoid name collisions with intermediate columns."""
    return F.struct(*(df[f"`{name.replace('`', '``')}`"] for name in df.columns)).alias(
        ROW_COLUMN
    )


def unpack_with_results(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the input columns and append ``result_cols``, which replace any of the same name."""
    input_cols = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in input_cols), *result_cols
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input, which may be a single file, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if input_bytes(df) < parallelism * _SMALL_PARTITION_BYTES
        else df
    )


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and repartition ``df`` across all cores if it is small."""
    limit_arrow_batch_size(df.sparkSession)
    return repartition_if_small(df)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    The JVM and the Python worker hold several copies of each batch. At Spark's default size, that
    uses hundreds of megabytes of off-heap memory per task.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "3m")


class Lookup(NamedTuple):
    """A materialized lookup table with few rows per key, and its measured size."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and measure its row count and size in bytes."""
        row_bytes = F.octet_length(F.to_json(F.struct(*df.columns)))
        table, metrics = materialize_measured(
            df, n_rows=F.count("*"), n_bytes=F.sum(row_bytes)
        )
        return cls(table, metrics["n_rows"], metrics["n_bytes"] or 0)

    def join_to(self, df: DataFrame, key: str, how: str = "left") -> DataFrame:
        """Use a broadcast join if the table fits, or else a skew join on the hot keys of ``df``."""
        if fits_broadcast(df.sparkSession, self.n_bytes):
            return df.join(F.broadcast(self.table), key, how)
        return skew_join(df, self.table, key, how)
