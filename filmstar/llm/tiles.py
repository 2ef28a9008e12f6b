"""Pairwise comparison within buckets, using bounded-size tiles instead of materializing pairs.

A normal bucket is a single tile. A skewed bucket is hashed into shards, and each pair of shards
forms a tile, so every pair of members is compared in exactly one tile and the bucket is spread
across many tasks.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstar.llm.frames import Lookup
from filmstar.sizing import task_count

_TILE_KEY = ("bucket", "low_shard", "high_shard")
_MIN_SHARD_ROWS = 128
_SAMPLES_PER_SHARD = 16


def assign_tiles(entries: DataFrame, max_shard_rows: int) -> DataFrame:
    """Assign (bucket, id, ...) rows to tiles, dropping tiles that contain only one row.

    Each shard holds at most roughly ``max_shard_rows`` members, or fewer if needed to spread a
    skewed bucket across all tasks. Bucket sizes are estimated from a sample of the ids. The
    estimate only affects how a bucket is sharded, never which pairs are compared.
    """
    min_rows = min(_MIN_SHARD_ROWS, max_shard_rows)
    target_shards = F.lit(math.isqrt(2 * task_count(entries.sparkSession)))
    sample_modulus = max(1, min_rows // _SAMPLES_PER_SHARD)
    size = F.col("count") * sample_modulus
    n_shards = F.greatest(
        F.ceil(size / max_shard_rows), F.least(F.ceil(size / min_rows), target_shards)
    )
    sampled = entries.filter(f"pmod(xxhash64(id), {sample_modulus}) = 0")
    skewed_buckets = sampled.groupBy("bucket").count().filter(size > min_rows)
    return (
        Lookup.of(skewed_buckets.select("bucket", n_shards.cast("int").alias("shards")))
        .join_to(entries, "bucket")
        .fillna({"shards": 1})
        .selectExpr(
            "*",
            "pmod(hash(id), shards) AS own",
            "explode(sequence(0, shards - 1)) other",
        )
        .selectExpr(
            *entries.columns,
            "least(own, other) AS low_shard",
            "greatest(own, other) AS high_shard",
            "own > other AS is_high",
        )
        .withColumn("company", F.count("*").over(Window.partitionBy(*_TILE_KEY)))
        .filter("company > 1")
        .drop("company")
    )


def group_by_tile(members: DataFrame, *columns: str) -> DataFrame:
    """Aggregate to one row per tile with its bucket, its ``members`` array and ``n_low``.

    The first ``n_low`` members should be compared with the rest. If ``n_low`` is null, all members
    should be compared with each other.
    """
    member_struct = f"struct({', '.join(columns)})"
    low_expr = f"collect_list({member_struct}) FILTER (WHERE NOT is_high)"
    high_expr = f"collect_list({member_struct}) FILTER (WHERE is_high)"
    return (
        members.groupBy(*_TILE_KEY)
        .agg(F.expr(low_expr).alias("low"), F.expr(high_expr).alias("high"))
        .selectExpr(
            "bucket",
            "concat(low, high) AS members",
            "IF(low_shard < high_shard, size(low), NULL) AS n_low",
        )
    )


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in a tile with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels
