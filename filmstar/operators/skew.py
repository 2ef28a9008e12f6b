"""Joins and group aggregates that stay parallel when keys are skewed.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle and
nothing downstream reuses the partitioning, and it never splits a window. Hot keys are therefore
detected up front and salted across many buckets. Detection only affects performance: every
operator here returns the same rows for any set of hot keys.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstar.sizing import has_few_rows, hot_key_threshold, task_count

SALT_COLUMN = "_shard"
_SALT_BUCKETS_PER_TASK = 4

# The limit on salted keys scales with the task count and is never below 1,000. Any key beyond it
# has less than 1/_HOT_KEYS_PER_TASK of an average task's rows, so it cannot overload its task.
_HOT_KEYS_PER_TASK = 4
_MIN_HOT_KEY_LIMIT = 1_000

# Comparing this many pairs costs about as much as shuffling one row.
_PAIRS_PER_ROW = 20

# Expected sample count for a key at the threshold, enough to estimate its size within 10%.
_SAMPLED_ROWS_PER_HOT_KEY = 500


@dataclass(frozen=True)
class HotKeys:
    """The keys to salt, if any. ``shards`` maps each key's hash to its salt bucket count."""

    columns: tuple[str, ...]
    shards: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, *columns: str) -> "HotKeys":
        """Detect hot keys by sampling ``df``, which should be cheap to scan.

        Sampling is skipped if the sources have few rows. Use ``find_in_exploded`` when ``df`` has
        many times more rows than its sources.
        """
        return cls(columns) if has_few_rows(df) else cls.find_in_exploded(df, *columns)

    @classmethod
    def find_in_exploded(cls, df: DataFrame, *columns: str) -> "HotKeys":
        """Detect hot keys when the row count cannot be estimated from the sources."""
        return cls.with_at_least(hot_key_threshold(df.sparkSession), df, *columns)

    @classmethod
    def find_for_pairs(cls, df: DataFrame, *columns: str) -> "HotKeys":
        """Detect hot keys for a self-join, where a key's cost is quadratic in its row count."""
        n_pairs = _PAIRS_PER_ROW * hot_key_threshold(df.sparkSession)
        return cls.with_at_least(isqrt(n_pairs), df, *columns)

    @classmethod
    def with_at_least(cls, min_rows: int, df: DataFrame, *columns: str) -> "HotKeys":
        """Sample a table of any size to find keys with roughly ``min_rows`` or more rows."""
        n_tasks = task_count(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        top_keys = (
            df.sample(fraction, seed=0)
            .groupBy(F.xxhash64(*columns).alias("key_hash"))
            .count()
            .filter(F.col("count") >= min_rows * fraction)
            .orderBy(F.desc("count"), "key_hash")
            .take(max(_MIN_HOT_KEY_LIMIT, _HOT_KEYS_PER_TASK * n_tasks))
        )
        # The largest key gets several salt buckets per task, and the others scale proportionally.
        # Rounding to powers of two keeps the number of distinct bucket counts small.
        bucket_counts = {
            key: _SALT_BUCKETS_PER_TASK * n_tasks * n // top_keys[0]["count"]
            for key, n in top_keys
        }
        return cls(
            columns,
            {
                key: 1 << (count // 2).bit_length()
                for key, count in bucket_counts.items()
            },
        )

    def __bool__(self) -> bool:
        return bool(self.shards)

    def named(self, *columns: str) -> "HotKeys":
        """Return a copy with the same hot keys and different key column names."""
        return replace(self, columns=columns)

    @property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys."""
        if not self:
            return F.lit(False)
        return F.expr(self._is_among(self.shards))

    def _is_among(self, hashes: Iterable[int]) -> str:
        return f"xxhash64({', '.join(self.columns)}) IN ({', '.join(f'{key}L' for key in hashes)})"

    @property
    def _n_shards(self) -> Column:
        keys_by_bucket_count = groupby(
            sorted(self.shards, key=self.shards.get), self.shards.get
        )
        cases = " ".join(
            f"WHEN {self._is_among(keys)} THEN {count}"
            for count, keys in keys_by_bucket_count
        )
        return F.expr(f"CASE {cases} END")

    @property
    def sharded_columns(self) -> list[str]:
        """The join keys for the outputs of ``spread`` and ``replicate``."""
        return [*self.columns, SALT_COLUMN] if self else list(self.columns)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each hot-key row to one salt bucket.

        The salt depends on the row's values and partition id, so duplicate rows are distributed
        too. It does not depend on row order, so a retried task assigns the same salts.
        """
        if not self:
            return df
        hashable_cols = [
            name for name, data_type in df.dtypes if "map<" not in data_type
        ]
        salt = F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), self._n_shards)
        return df.withColumn(SALT_COLUMN, F.when(self.is_hot, salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot-key row across all of its key's salt buckets."""
        if not self:
            return df
        max_salt = F.when(self.is_hot, self._n_shards - 1).otherwise(0)
        return df.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``skewed_df`` to a table with few rows per key, salting the hot keys."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched rows of a hot key"
            )
        join_keys = [*self.sharded_columns, *also_on]
        return (
            self.spread(skewed_df)
            .join(self.replicate(lookup_df), join_keys, how)
            .drop(SALT_COLUMN)
        )

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-key aggregates to each row. Keys must not be null.

        Non-hot keys use a window. Hot keys are aggregated in parallel and their totals, at most
        a few rows per task, are joined back by broadcast, so their rows are never shuffled.
        """
        window = Window.partitionBy(*self.columns)
        window_aggs = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        if not self:
            return df.withColumns(window_aggs)
        hot_df = df.filter(self.is_hot)
        hot_totals_df = hot_df.groupBy(*self.columns).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return (
            df.filter(~self.is_hot)
            .withColumns(window_aggs)
            .unionByName(hot_df.join(F.broadcast(hot_totals_df), list(self.columns)))
        )


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized table to a table with few rows per key, salting any hot keys."""
    return HotKeys.find(skewed_df, join_key).join(skewed_df, lookup_df, how)
