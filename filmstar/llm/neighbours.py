"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. Each query
traverses the tree best bin first and is routed to the blocks that hold the leaves it probes. The
number of probes is calibrated by finding the exact neighbours of a bounded sample of queries by
brute force, then increasing the probe count until those queries reach the target recall.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.llm.batches import group_positions, runs
from filmstar.llm.frames import Lookup
from filmstar.llm.kmeans_tree import KMeansTree
from filmstar.llm.vectors import as_matrix, is_valid_vector, vector_column
from filmstar.operators.ranking import top_per_group
from filmstar.runtime import materialize, materialize_measured
from filmstar.sizing import repartition_for_compute, tasks_for

_LOG = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"
_QUERIES_PER_BATCH = 256
_COMPONENTS_PER_BATCH = 2**21
_MIN_BLOCK_SIZE = 256
_SEARCH_EXPANSION_FACTOR = 1.1


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 10, recall: float = 0.95
) -> DataFrame:
    """Index ``vectors`` and search them for ``queries``; see ``TreeIndex``."""
    return TreeIndex.build(vectors).search(queries, k, recall)


@dataclass(frozen=True)
class TreeIndex:
    """An index that assigns rows of (vec_id, embedding) to the leaves of a k-means tree.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or
    non-finite component. Rows are deduplicated, shorter vectors are zero-padded, and other columns
    are ignored. The same rules apply to queries.
    """

    tree: KMeansTree
    filed: DataFrame
    leaf_sizes: np.ndarray
    dimension: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_size: int = 32_768,
        branching: int = 16,
        leaf_size: int = 64,
    ) -> "TreeIndex":
        """Index all vectors with a tree fitted on up to ``sample_size``, ``leaf_size`` per leaf."""
        valid_vectors, n_rows, dimension = _prepare_vectors(vectors)
        sample = _sample_by_hash(valid_vectors, n_rows, sample_size)
        tree = KMeansTree(as_matrix(sample["vector"], dimension), branching, leaf_size)

        @F.arrow_udf("int")
        def assign_leaves(batch: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(as_matrix(batch, dimension)))

        indexed = materialize(valid_vectors.withColumn("leaf", assign_leaves("vector")))
        return cls(tree, indexed, _leaf_sizes(indexed, tree), dimension)

    def without_spare_copies(self, k: int) -> "TreeIndex":
        """Return an index without the duplicate vectors that cannot appear in any top ``k``.

        Ties are broken by lowest id and a query excludes at most one id, so only the ``k + 1``
        lowest ids of a vector can be returned. Comparing queries with the other duplicates is
        wasted work that grows quadratically with the number of duplicates.
        """
        keyed = self.filed.withColumn("key", F.xxhash64("vector"))
        hot_keys = Lookup.of(
            keyed.groupBy("key").count().filter(F.col("count") > k + 1).drop("count")
        )
        if not hot_keys.n_rows:
            return self
        top_duplicates = top_per_group(
            hot_keys.join_to(keyed, "key", "semi"), ["vector"], ["id"], k + 1
        )
        pruned = hot_keys.join_to(keyed, "key", "anti").unionByName(
            top_duplicates.drop("position")
        )
        indexed = materialize(pruned.drop("key"))
        return replace(self, filed=indexed, leaf_sizes=_leaf_sizes(indexed, self.tree))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.95,
        calibration_size: int = 256,
        block_rows: int = 8_192,
    ) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for the ``k`` nearest vectors found per query.

        A query never matches the vector with its own id. ``score`` is the exact distance in double
        precision, and ties are broken by lowest id. With fewer than ``k`` candidates, all are
        returned. At most ``calibration_size`` queries are collected to calibrate ``recall``, and a
        task holds about ``block_rows`` vectors at a time, regardless of skew in leaf sizes.
        """
        index = self.without_spare_copies(k)
        return index._search(queries, k, recall, calibration_size, block_rows)

    def _search(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        calibration_size: int,
        block_rows: int,
    ) -> DataFrame:
        valid_queries, n_queries, width = _prepare_vectors(queries)
        width, dimension = max(width, self.dimension), self.dimension
        n_probes = self._calibrate(
            _sample_by_hash(valid_queries, n_queries, calibration_size),
            width,
            k,
            recall,
        )
        n_tasks = tasks_for(self.filed)
        rows_per_task = max(_MIN_BLOCK_SIZE, int(self.leaf_sizes.sum()) // n_tasks)
        partitioner = _BlockPartitioner(
            self.tree, self.leaf_sizes, min(block_rows, rows_per_task)
        )

        @F.arrow_udf("bigint")
        def assign_blocks(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(partitioner.blocks_of(leaves.to_numpy(), hashes.to_numpy()))

        @F.arrow_udf("array<struct<first: bigint, last: bigint, leaves: array<int>>>")
        def route_queries(batch: pa.Array) -> pa.Array:
            points = as_matrix(batch, width)[:, :dimension]
            return pa.concat_arrays(
                [partitioner.route(point, n_probes, k) for point in points]
            )

        indexed = self.filed.withColumn(
            "block", assign_blocks("leaf", F.xxhash64("id"))
        )
        probes = (
            repartition_for_compute(valid_queries, "id")
            .select("id", "vector", F.inline(route_queries("vector")))
            .selectExpr(
                "id", "vector", "leaves", "explode(sequence(first, last)) AS block"
            )
        )
        matches = (
            indexed.unionByName(probes, allowMissingColumns=True)
            .repartition(n_tasks, "block")
            .sortWithinPartitions("block", F.asc_nulls_last("leaf"))
            .mapInArrow(partial(_search_blocks, width=width, k=k), _MATCH_SCHEMA)
        )
        return _top_k_matches(matches, k).selectExpr(
            "query_id", "int(position) AS rank", "vec_id", "score"
        )

    def _calibrate(
        self, queries: pa.RecordBatch, width: int, k: int, recall: float
    ) -> int:
        """Return the probe count that reaches ``recall`` with a margin of two standard errors."""
        exact_search = partial(_brute_force_search, queries=queries, width=width, k=k)
        true_leaves = defaultdict(list)
        for match in _top_k_matches(
            self.filed.mapInArrow(exact_search, _MATCH_SCHEMA), k
        ).collect():
            true_leaves[match.query_id].append(match.leaf)
        points = as_matrix(queries["vector"], width)[:, : self.dimension]
        true_leaf_ranks = []
        for query_id, point in zip(queries["id"].to_pylist(), points):
            if query_id in true_leaves:
                rank_by_leaf = {
                    leaf: i for i, leaf in enumerate(self.tree.best_bin_first(point))
                }
                true_leaf_ranks.append(
                    np.array([rank_by_leaf[leaf] for leaf in true_leaves[query_id]])
                )
        n_probes = 1
        while true_leaf_ranks and n_probes < self.tree.n_nodes:
            recalls = np.array([np.mean(ranks < n_probes) for ranks in true_leaf_ranks])
            if recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= recall:
                _LOG.info(
                    "recall is %.3f at %d leaves per query", recalls.mean(), n_probes
                )
                break
            n_probes = int(n_probes * _SEARCH_EXPANSION_FACTOR) + 1
        return n_probes


class _BlockPartitioner:
    """Assigns leaves to blocks, grouping adjacent leaves and splitting oversized ones."""

    _STOP = pa.struct(
        {"first": pa.int64(), "last": pa.int64(), "leaves": pa.list_(pa.int32())}
    )

    def __init__(
        self, tree: KMeansTree, leaf_sizes: np.ndarray, block_rows: int
    ) -> None:
        self._tree = tree
        self._sizes = leaf_sizes.tolist()
        self._spans: list[tuple[int, int]] = []
        block_id = rows_in_block = 0
        for size in self._sizes:
            if rows_in_block + size > block_rows:
                block_id, rows_in_block = block_id + 1, 0
            self._spans.append((block_id, block_id + max(0, size - 1) // block_rows))
            block_id = self._spans[-1][1]
            rows_in_block = rows_in_block + size

    def blocks_of(self, leaves: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        first_block, last_block = np.array(self._spans)[leaves].T
        return first_block + hashes % (last_block - first_block + 1)

    def route(self, query: np.ndarray, n_probes: int, k: int) -> pa.ListArray:
        """Return ``n_probes`` leaves grouped by block, adding more until they exceed ``k`` rows."""
        leaves_by_span, n_rows = defaultdict(list), 0
        for i, leaf in enumerate(self._tree.best_bin_first(query)):
            if i >= n_probes and n_rows > k:
                break
            if self._sizes[leaf]:
                leaves_by_span[self._spans[leaf]].append(leaf)
                n_rows += self._sizes[leaf]
        routes = [(*span, leaves) for span, leaves in leaves_by_span.items()]
        return pa.array([routes], pa.list_(self._STOP))


class _VectorBlock:
    """An in-memory block of vectors searched by one task."""

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        self._ids = batch["id"].to_numpy()
        self._leaves = batch["leaf"].to_numpy()
        self._vectors = as_matrix(batch["vector"], width)
        self._squares = np.square(self._vectors).sum(axis=1)

    def nearest(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` matches, limited to its ``leaves`` if that column exists."""
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[start : start + _QUERIES_PER_BATCH]
            points = as_matrix(batch["vector"], self._vectors.shape[1])
            query_idx, vector_idx = self._shortlist(batch, points, k)
            scores = self._exact_distances(points, query_idx, vector_idx)
            _, ranks = group_positions(np.bincount(query_idx))
            top_k = np.lexsort((self._ids[vector_idx], scores, query_idx))[ranks < k]
            yield pa.record_batch(
                {
                    "query_id": batch["id"].take(query_idx[top_k]),
                    "vec_id": self._ids[vector_idx[top_k]],
                    "leaf": self._leaves[vector_idx[top_k]],
                    "score": scores[top_k],
                }
            )

    def _shortlist(
        self, queries: pa.RecordBatch, points: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate top-``k`` pairs, allowing for rounding error in the matrix products."""
        sq_norm_sums = np.square(points).sum(axis=1)[:, None] + self._squares
        sq_distances = sq_norm_sums - 2 * self._products(queries, points)
        sq_distances[queries["id"].to_numpy()[:, None] == self._ids] = np.inf
        error_bound = sq_norm_sums * (4 * (points.shape[1] + 2) * np.finfo(float).eps)
        kth = min(k, len(self._ids)) - 1
        threshold = np.partition(sq_distances + error_bound, kth, axis=1)[:, kth, None]
        return np.nonzero(
            (sq_distances - error_bound <= threshold) & (sq_distances < np.inf)
        )

    def _products(self, queries: pa.RecordBatch, points: np.ndarray) -> np.ndarray:
        if "leaves" not in queries.schema.names:
            return points @ self._vectors.T
        products = np.full((len(points), len(self._ids)), -np.inf)
        query_idx, _ = group_positions(queries["leaves"].value_lengths().to_numpy())
        probed_leaves = queries["leaves"].flatten().to_numpy()
        for start, stop in runs(self._leaves):
            leaf_queries = query_idx[probed_leaves == self._leaves[start]]
            products[leaf_queries, start:stop] = (
                points[leaf_queries] @ self._vectors[start:stop].T
            )
        return products

    def _exact_distances(
        self, points: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        sq_distances = np.empty(len(vector_idx))
        for start, stop in runs(
            np.arange(len(vector_idx)) * points.shape[1] // _COMPONENTS_PER_BATCH
        ):
            diffs = (
                points[query_idx[start:stop]] - self._vectors[vector_idx[start:stop]]
            )
            sq_distances[start:stop] = np.square(diffs).sum(axis=1)
        return np.sqrt(sq_distances)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's vectors, which must arrive first, and stream its queries against them."""
    block_id, vector_batches, block = None, [], None
    for batch in batches:
        for start, stop in runs(batch["block"].to_numpy()):
            rows = batch[start:stop]
            if rows["block"][0].as_py() != block_id:
                block_id = rows["block"][0].as_py()
                vector_batches = []
                block = None
            n_vectors = len(rows) - rows["leaf"].null_count
            if n_vectors:
                vector_batches.append(rows[:n_vectors])
            if vector_batches and n_vectors < len(rows):
                block = block or _VectorBlock(pa.concat_batches(vector_batches), width)
                yield from block.nearest(rows[n_vectors:], k)


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], queries: pa.RecordBatch, width: int, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield from _VectorBlock(batch, width).nearest(queries, k)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], ["score", "vec_id"], k)


def _leaf_sizes(indexed: DataFrame, tree: KMeansTree) -> np.ndarray:
    sizes = np.zeros(tree.n_nodes, np.int64)
    for leaf, size in indexed.groupBy("leaf").count().collect():
        sizes[leaf] = size
    return sizes


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the distinct valid (id, vector) rows, their count and their maximum dimension."""
    vectors = df.select(F.col("vec_id").cast("bigint").alias("id"), vector_column(df))
    valid_vectors, metrics = materialize_measured(
        vectors.filter(F.col("id").isNotNull() & is_valid_vector("vector")).distinct(),
        n_rows=F.count("*"),
        dimension=F.max(F.size("vector")),
    )
    return valid_vectors, metrics["n_rows"], metrics["dimension"] or 1


def _sample_by_hash(df: DataFrame, n_rows: int, size: int) -> pa.RecordBatch:
    """Collect a deterministic sample of at most ``size`` rows, selected by a hash of their ids."""
    scaled_hash = F.shiftrightunsigned(F.xxhash64("id", F.lit(size)), 1) / 2.0**63
    sample = (
        df.filter(scaled_hash * n_rows <= size)
        .orderBy(scaled_hash, "vector")
        .limit(size)
        .toArrow()
    )
    return pa.record_batch(
        [column.combine_chunks() for column in sample.columns], df.columns
    )
