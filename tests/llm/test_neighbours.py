"""Test k-means tree nearest neighbour search against brute force."""

import numpy as np
import pytest

from filmstar.llm import queries
from filmstar.llm.kmeans_tree import KMeansTree
from filmstar.llm.neighbours import TreeIndex, find_nearest_neighbours
from tests.llm.conftest import read_dataset_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_data_dir, create_df, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_exact_neighbours(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(
            matrix - np.array(vectors[query_id], float), axis=1
        ).tolist()
        nearest = sorted(pair for pair in zip(distances, ids) if pair[1] != query_id)[
            :k
        ]
        rows += [
            (query_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(nearest, 1)
        ]
    return rows


def assert_min_recall(rows, vectors: dict, query_ids) -> None:
    expected = compute_exact_neighbours(vectors, query_ids)
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in expected)
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbour_id, distance in rows:
        difference = np.subtract(vectors[query_id], vectors[neighbour_id])
        assert distance == pytest.approx(np.linalg.norm(difference), rel=1e-12)
    assert len(
        {row[::2] for row in rows} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def generate_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = 3 * rng.standard_normal((40, 12))
    return centres[rng.integers(40, size=n_rows)] + rng.standard_normal((n_rows, 12))


def test_traversal_starts_at_query_leaf_and_visits_each_leaf_once():
    points = generate_clustered_vectors(2_000)
    tree = KMeansTree(points, branching=4, leaf_size=20)
    leaves = tree.leaves_of(points)
    for point, leaf in zip(points[:20], leaves):
        order = list(tree.best_bin_first(point))
        assert (
            order[0] == leaf
            and len(set(order)) == len(order)
            and set(leaves) <= set(order)
        )


def test_recall_on_dataset_embeddings(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_dataset_rows("embeddings", "sf0.1")
    }
    rows = collect_rows(queries.embedding_neighbours(spark, get_data_dir("sf0.1")))
    assert_min_recall(
        rows, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )


def test_probing_few_leaves_meets_recall_outside_calibration_sample(spark, caplog):
    vectors = dict(enumerate(generate_clustered_vectors(4_000).tolist()))
    vectors_df = create_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    index = TreeIndex.build(vectors_df, sample_size=1_500, leaf_size=24)
    with caplog.at_level("INFO", "filmstar"):
        neighbours = collect_rows(
            index.search(vectors_df.filter("vec_id % 10 = 0"), calibration_size=60)
        )
    assert_min_recall(neighbours, vectors, range(0, 4_000, 10))
    assert index.leaf_sizes.sum() == 4_000
    assert caplog.records[-1].args[1] < np.count_nonzero(index.leaf_sizes) / 5


@pytest.mark.parametrize("block_rows", [4, 16])
def test_splits_large_duplicate_group_and_breaks_ties_by_lowest_id(cluster, block_rows):
    vectors = {n: [1e6, 1e6 + 1e-3 * (n if n % 3 == 0 else 0)] for n in range(150)}
    vectors_df = create_df(cluster, list(vectors.items()), VECTORS_SCHEMA)
    neighbours_df = TreeIndex.build(vectors_df, leaf_size=8).search(
        vectors_df, recall=1.0, block_rows=block_rows
    )
    duplicate_ids = [n for n in vectors if n % 3]
    expected = compute_exact_neighbours(vectors, duplicate_ids)
    assert_same_rows(
        [row for row in collect_rows(neighbours_df) if row[0] % 3], expected
    )


def test_redundant_duplicates_are_pruned_from_index(spark):
    rows = [(n, [1.0, 0.0]) for n in range(100)] + [
        (n, [2.0, 0.0]) for n in range(100, 103)
    ]
    index = TreeIndex.build(create_df(spark, rows, VECTORS_SCHEMA))
    pruned_index = index.without_spare_copies(k=2)
    assert index.leaf_sizes.sum() == 103 and pruned_index.leaf_sizes.sum() == 6
    assert sorted(n for (n,) in collect_rows(pruned_index.filed.select("id"))) == [
        0,
        1,
        2,
        100,
        101,
        102,
    ]


def test_invalid_vectors_are_excluded(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 3),
    ]
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    neighbours_df = find_nearest_neighbours(vectors_df, vectors_df)
    assert_same_rows(collect_rows(neighbours_df), [(1, 1, 2, 4.0), (2, 1, 1, 4.0)])


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    single_row_df = create_df(spark, [(1, [1.0, 2.0])], VECTORS_SCHEMA)
    assert (
        collect_rows(find_nearest_neighbours(single_row_df, empty_df))
        == collect_rows(find_nearest_neighbours(empty_df, single_row_df))
        == []
    )
