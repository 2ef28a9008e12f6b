"""Test list decoding against exhaustive search, and edges against all-pairs cosine similarity."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from filmstar.llm import queries
from filmstar.llm.cap_filters import CapFilters, ProductCode
from filmstar.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_shared_buckets,
)
from filmstar.llm.vectors import l2_normalise
from tests.llm.conftest import read_dataset_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_data_dir, create_df, collect_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def compute_expected_edges(rows, threshold: float = 0.98) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = l2_normalise(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = ids
    while not np.array_equal(
        component_ids,
        propagated := np.where(adjacency, component_ids, ids.max()).min(axis=1),
    ):
        component_ids = propagated
    columns = ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids
    return list(zip(*(column.tolist() for column in columns)))


@pytest.mark.parametrize("n_words", [400, 70_000])
def test_list_decoding_matches_brute_force(n_words):
    rng = np.random.default_rng(0)
    code = ProductCode(48, n_words, rng)
    codewords = np.array([sum(parts) for parts in product(*code.blocks)])
    assert np.linalg.norm(codewords, axis=1) == pytest.approx(1, abs=1e-5)
    vectors = l2_normalise(rng.standard_normal((200, 48))).astype(np.float32)
    expected = np.nonzero(vectors @ codewords.T >= code.height)
    assert len(expected[0]) > 50 and np.array_equal(code.decode(vectors), expected)


@pytest.mark.parametrize("dimension, cosine", [(3, 0.98), (64, 0.98), (200, 0.9)])
def test_pairs_at_the_threshold_share_a_filter(dimension, cosine):
    planes = np.linalg.qr(
        np.random.default_rng(1).standard_normal((1_000, dimension, 2))
    )[0]
    sides = planes @ [1, 0], planes @ [cosine, np.sqrt(1 - cosine**2)]
    filters = CapFilters(dimension, 10_000, cosine, recall=0.99)
    left_matches, right_matches = (set(zip(*filters.passed_by(side))) for side in sides)
    assert len({row for row, _ in left_matches & right_matches}) >= 985


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_buckets_with_identical_members_are_deduplicated(request, session):
    multi_bucket_pair = [(1, 0, [10, 11, 12, 20]), (2, 0, [10, 11, 12, 13])]
    single_bucket_match = (3, 0, [20, 21])
    unmatched_rows = [(4, 0, [30]), (5, 1, [10, 11]), (6, 0, [])]
    large_bucket_rows = [(n, 0, [40, 41] if n % 2 else [40]) for n in range(11, 22)]
    rows = [
        *multi_bucket_pair,
        single_bucket_match,
        *unmatched_rows,
        *large_bucket_rows,
    ]
    decoded_df = create_df(
        request.getfixturevalue(session), rows, "id long, scope int, caps array<long>"
    )
    members = defaultdict(list)
    for vec_id, buckets in sorted(collect_rows(find_shared_buckets(decoded_df))):
        for bucket in buckets:
            members[bucket].append(vec_id)
    assert sorted(members.values()) == [[1, 2], [1, 3], list(range(11, 22))]


def test_dense_clusters_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((60, 32))
    cluster_ids = np.append(np.zeros(250, int), rng.integers(60, size=300))
    vectors = centres[cluster_ids] + 0.13 * rng.standard_normal((len(cluster_ids), 32))
    angles = 0.15 * np.arange(30)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)])
    vectors = np.vstack([vectors, vectors[:40], vectors[:5], 7 * vectors[-9:], chain])
    labels = np.append(
        rng.choice(2, len(vectors) - 30, p=[0.8, 0.2]), np.zeros(30, int)
    )
    rows = list(
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels.tolist())
    )
    result_df = find_near_duplicate_vectors(
        create_df(spark, rows, EMBEDDINGS_SCHEMA),
        within="label",
        recall=1 - 1e-7,
        shard_rows=30,
    )
    assert_same_rows(collect_rows(result_df), compute_expected_edges(rows))


def test_dataset_near_duplicates_match_brute_force(spark):
    rows = [tuple(row.values()) for row in read_dataset_rows("embeddings")]
    result_df = queries.embedding_near_duplicates(spark, get_data_dir("sf0.01"))
    assert_same_rows(collect_rows(result_df), compute_expected_edges(rows))


def test_invalid_vectors_have_no_edges(cluster):
    invalid_vectors = 2 * [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
    ]
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1e-200], 0),
        (3, [1e200, -0.0], 0),
    ]
    rows += [(4, [1.0, -0.0], 0), (5, [1.0, 0.0], None), (6, [1.0, 0.0], None)]
    rows += [
        (None, [1.0, 0.0], 0),
        *((vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 7)),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(cluster, rows, EMBEDDINGS_SCHEMA)
    )
    assert_same_rows(
        collect_rows(find_near_duplicate_vectors(embeddings_df, within="label")),
        [(n, 3, 1, n == 1) for n in range(1, 5)]
        + [(n, 0, n, True) for n in range(5, 19)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            find_near_duplicate_vectors(create_df(spark, [], EMBEDDINGS_SCHEMA))
        )
        == []
    )
