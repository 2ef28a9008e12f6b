"""Near-duplicate detection for embeddings, using cosine similarity and spherical-cap filters.

Identical vectors are deduplicated first. Each distinct vector is mapped to the filters it passes,
and only ids are shuffled to find filters with more than one vector. Near-duplicates pass mostly the
same filters, so filters are merged into candidate buckets (the ``circles`` column) before vectors
are shuffled. Buckets are verified in tiles. A pair that shares several buckets is counted only in
the first. Each tile emits link counts and a spanning forest, so pairs are never written out.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.llm.batches import sizes_to_offsets, group_positions, runs
from filmstar.llm.cap_filters import CapFilters
from filmstar.llm.frames import Lookup, repartition_if_small
from filmstar.llm.tiles import group_by_tile, label_components, assign_tiles
from filmstar.llm.vectors import as_matrix, is_valid_vector, l2_normalise, vector_column
from filmstar.operators.components import connected_components
from filmstar.operators.skew import HotKeys
from filmstar.runtime import materialize

_VECTORS_PER_BATCH = 2_048


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.999,
    shard_rows: int = 1_024,
) -> DataFrame:
    """Cluster near-duplicate (vec_id, embedding) rows into (vec_id, n_links, component_id, kept).

    Two vectors are linked only if their double-precision cosine similarity is at least
    ``threshold`` and they match on the ``within`` column, if given. There are no false positives.
    Pairs at the threshold are found with probability ``recall``, more similar pairs with higher
    probability, and exact duplicates always. ``n_links`` counts direct links, ``component_id`` is
    the minimum id in the connected component, and ``kept`` flags the row with that id.

    A vector has no links if its ``within`` value is null, or if it is null, empty, all zeros or has
    a null or non-finite element. Shorter vectors are zero-padded. The output has one row per id:
    duplicate rows count once, conflicting rows are resolved by hash, and rows with a null id are
    dropped. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    keyed_rows = _add_dedup_key(embeddings, within)
    id_keys = materialize(keyed_rows.groupBy("id").agg(F.min("key").alias("key")))
    sizes = (
        id_keys.dropna()
        .groupBy("key")
        .agg(F.min("id").alias("id"), F.count("*").alias("size"))
    )
    vectors = keyed_rows.filter("key IS NOT NULL").drop("id").dropDuplicates(["key"])
    deduped = materialize(sizes.join(vectors, "key"))

    links = materialize(_find_verified_links(deduped, threshold, recall, shard_rows))
    duplicates = (
        deduped.join(
            links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(
            connected_components(links.select("id", "peer")).toDF("id", "root"),
            "id",
            "left",
        )
        .selectExpr(
            "key",
            "coalesce(n_links, 0) + size - 1 AS n_links",
            "coalesce(root, id) root",
        )
        .filter("n_links > 0")
    )
    return (
        Lookup.of(duplicates)
        .join_to(id_keys, "key")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, id) AS component_id",
            "coalesce(root, id) = id AS kept",
        )
    )


def _add_dedup_key(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Return (id, scope, vector, key), where key is a 128-bit hash, or null for ineligible rows."""
    scope = F.lit(0) if within is None else F.col(within)
    hashes = F.struct(F.xxhash64("scope", "vector"), F.xxhash64("vector", "scope"))
    key = hashes.cast("struct<high: bigint, low: bigint>")
    return (
        embeddings.select(
            F.col("vec_id").cast("bigint").alias("id"),
            scope.alias("scope"),
            vector_column(embeddings),
        )
        .filter("id IS NOT NULL")
        .withColumn(
            "key", F.when(F.col("scope").isNotNull() & is_valid_vector("vector"), key)
        )
    )


def _find_verified_links(
    deduped: DataFrame, threshold: float, recall: float, shard_rows: int
) -> DataFrame:
    """Return (id, link count, minimum reachable id) per tile for each linked distinct vector."""
    scopes = deduped.groupBy("scope").agg(
        F.expr("count(*) n"), F.expr("max(size(vector)) width")
    )
    max_scope_size, dimension = scopes.selectExpr(
        "nvl(max(n), 1)", "nvl(max(width), 1)"
    ).first()
    filters = CapFilters(dimension, max_scope_size, threshold, recall)

    @F.arrow_udf("array<bigint>")
    def match_filters(vectors: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(vectors), _VECTORS_PER_BATCH):
            batch = as_matrix(vectors[start : start + _VECTORS_PER_BATCH], dimension)
            rows, filter_ids = filters.passed_by(l2_normalise(batch))
            offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
            chunks.append(pa.ListArray.from_arrays(offsets, filter_ids))
        return pa.concat_arrays(chunks)

    vectors = repartition_if_small(deduped.select("id", "scope", "vector"))
    filter_hits = materialize(
        vectors.select("id", "scope", match_filters("vector").alias("caps"))
    )
    candidates = materialize(
        deduped.drop("key").join(find_shared_buckets(filter_hits), "id")
    )
    member_cols = "id", "size", "vector", "circles"
    entries = candidates.withColumn("circle", F.explode("circles")).select(
        F.struct("scope", "circle").alias("bucket"), *member_cols
    )
    return group_by_tile(assign_tiles(entries, shard_rows), *member_cols).mapInArrow(
        partial(_verify_tiles, dimension=dimension, threshold=threshold),
        "id bigint, n_links bigint, peer bigint",
    )


def find_shared_buckets(filter_hits: DataFrame) -> DataFrame:
    """Return (id, circles) for the (id, scope, caps) rows that share a filter with another row.

    ``circles`` holds bucket ids. Filters with the same minimum and maximum member id are merged
    into one bucket, so vectors that share a filter also share a bucket. Both ids must match because
    filters that overlap in only one vector contain unrelated vectors, and their union would cost
    more to verify than the separate filters.
    """
    entries = filter_hits.selectExpr("id", "scope", "explode(caps) AS cap")
    return (
        HotKeys.find_in_exploded(entries, "scope", "cap")
        .with_totals(entries, low=F.min("id"), high=F.max("id"))
        .filter("low < high")
        .groupBy("id")
        .agg(F.collect_set(F.xxhash64("low", "high")).alias("circles"))
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], dimension: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_members = batch["members"].value_lengths().to_numpy()
        for start, stop in runs(np.cumsum(n_members) // _VECTORS_PER_BATCH):
            tiles = batch[start:stop]
            members = tiles["members"].flatten()
            left, right = _deduplicate_pairs(
                tiles, *_find_similar_pairs(tiles, dimension, threshold)
            )
            ids, node_idx = np.unique(
                members.field("id").to_numpy(), return_inverse=True
            )
            sizes = members.field("size").to_numpy()
            n_links = np.zeros(len(ids), np.int64)
            np.add.at(n_links, node_idx[left], sizes[right])
            np.add.at(n_links, node_idx[right], sizes[left])
            peers = ids[label_components(len(ids), node_idx[left], node_idx[right])]
            links = pa.record_batch({"id": ids, "n_links": n_links, "peer": peers})
            yield links.filter(n_links > 0)


def _find_similar_pairs(
    tiles: pa.RecordBatch, dimension: int, threshold: float
) -> np.ndarray:
    """Return the pairs that meet the threshold, as indices into the flattened tile members."""
    vectors = l2_normalise(
        as_matrix(tiles["members"].flatten().field("vector"), dimension)
    )
    offsets = sizes_to_offsets(tiles["members"].value_lengths().to_numpy()).tolist()
    pairs = []
    for (start, stop), n_low in zip(pairwise(offsets), tiles["n_low"].to_pylist()):
        low_stop, high_start = (
            (stop, start) if n_low is None else (start + n_low, start + n_low)
        )
        low, high = np.nonzero(
            vectors[start:low_stop] @ vectors[high_start:stop].T >= threshold
        )
        pairs.append(np.array([low + start, high + high_start], np.int32))
    left, right = all_pairs = np.concatenate(pairs, axis=1)
    return all_pairs[:, left < right]


def _deduplicate_pairs(
    tiles: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also share a bucket with a lower id, since they are counted there."""
    tile_idx, _ = group_positions(tiles["members"].value_lengths().to_numpy())
    bucket_lists = tiles["members"].flatten().field("circles")
    member_idx, _ = group_positions(bucket_lists.value_lengths().to_numpy())
    buckets = bucket_lists.flatten().to_numpy()
    earlier = buckets < tiles["bucket"].field("circle").to_numpy()[tile_idx[member_idx]]
    member_idx = member_idx[earlier]
    buckets = np.unique(buckets[earlier], return_inverse=True)[1]

    # Renumber the earlier buckets from 0 within each tile so membership can be stored as bitsets.
    keys, rank = np.unique(
        tile_idx[member_idx] * len(buckets) + buckets, return_inverse=True
    )
    word, bit = np.divmod(
        rank - np.searchsorted(keys, tile_idx[member_idx] * len(buckets)), 64
    )
    order = np.argsort(word, kind="stable")
    for start, stop in runs(word[order]):
        indices = order[start:stop]
        bitsets = np.zeros(len(tile_idx), np.int64)
        np.bitwise_or.at(bitsets, member_idx[indices], 1 << bit[indices])
        is_disjoint = (bitsets[left] & bitsets[right]) == 0
        left = left[is_disjoint]
        right = right[is_disjoint]
    return left, right
