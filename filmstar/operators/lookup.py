"""Look up a batch's keys in a table that is much larger than the batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.sizing import fits_broadcast, has_few_rows

# Estimated memory per 64-bit key in a broadcast hash table.
_BYTES_PER_KEY = 32


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Prefilter ``table`` for an outer join, keeping at least the rows with a key in ``batch``.

    An outer join cannot broadcast the batch, so it would shuffle the whole table. If the batch is
    small enough, its key hashes are broadcast to filter the table during the scan. ``batch``
    should be materialized, as it is read more than once.
    """
    spark = table.sparkSession
    if has_few_rows(table) or not fits_broadcast(spark, _BYTES_PER_KEY * batch.count()):
        return table
    key_hashes = batch.select(F.xxhash64(*key_cols).alias("_key_hash")).distinct()
    return table.join(
        F.broadcast(key_hashes), F.xxhash64(*key_cols) == F.col("_key_hash"), "semi"
    )
