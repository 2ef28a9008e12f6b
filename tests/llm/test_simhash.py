"""Test SimHash fingerprints and near-duplicate groups against an all-pairs Python reference."""

from random import Random

import numpy as np
import pytest
import regex
import xxhash

from filmstar.llm import queries
from filmstar.llm.bitslice import BitPlanes
from filmstar.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.conftest import EDGE_CASE_DOCUMENTS, read_dataset_rows
from tests.support import assert_same_rows, get_data_dir, create_df, collect_rows


def compute_expected_fingerprint(text: str | None) -> int:
    lowered = regex.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = regex.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            for candidate in fingerprints.keys() - component_ids.keys():
                if (fingerprints[node] ^ fingerprints[candidate]).bit_count() <= radius:
                    component_ids[candidate] = root
                    queue.append(candidate)
    return component_ids


def flipped(value: int, n_bits: int, rng: Random) -> int:
    return value ^ sum(2**bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_plane_hamming_search_matches_brute_force(radius):
    rng = Random(radius)
    values = [flipped(2**63 + 5, rng.randint(0, radius + 1), rng) for _ in range(200)]
    starts, stops = np.array([rng.choices(range(201), k=2) for _ in values]).T
    matches = BitPlanes(np.array(values, np.uint64)).within(
        radius, np.arange(200), starts, stops
    )
    assert sorted(zip(*matches)) == [
        (probe, candidate)
        for probe in range(200)
        for candidate in range(starts[probe], stops[probe])
        if (values[probe] ^ values[candidate]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(10**3, 4), (10**8, 10), (10**11, 20)]
)
def test_fingerprints_within_radius_share_a_bucket_at_every_scale(
    n_fingerprints, n_masks
):
    masks = build_bucket_masks(3, n_fingerprints)
    rng = Random(0)
    assert len(masks) == n_masks
    for difference in (flipped(0, 3, rng) for _ in range(2_000)):
        assert any(difference & mask == 0 for mask in masks)


def test_dataset_near_duplicates_match_brute_force(spark):
    fingerprints = {
        row["doc_id"]: compute_expected_fingerprint(row["text"])
        for row in read_dataset_rows("documents")
    }
    component_ids = compute_expected_components(fingerprints)
    assert len(set(component_ids.values())) < len(fingerprints)
    assert_same_rows(
        collect_rows(queries.document_near_duplicates(spark, get_data_dir("sf0.01"))),
        [
            (doc_id, f"{value:016x}", component_ids[doc_id])
            for doc_id, value in fingerprints.items()
        ],
    )


def test_skewed_buckets_and_long_chains_match_brute_force(spark):
    rng = Random(0)
    values = [flipped(77, rng.randint(0, 4), rng) for _ in range(400)] + [2**62]
    for _ in range(60):
        values.append(flipped(values[-1], rng.choice([3] * 9 + [4]), rng))
    rng.shuffle(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, list(enumerate(signed)), "doc_id bigint, fingerprint bigint"
    )
    components_df = group_fingerprints(fingerprints_df, shard_rows=25).select(
        "doc_id", "component_id"
    )
    assert dict(collect_rows(components_df)) == compute_expected_components(
        dict(enumerate(values))
    )


def test_edge_case_documents_have_expected_fingerprints_and_groups(odd_documents):
    rows = collect_rows(find_near_duplicate_groups(odd_documents))
    texts = {doc_id: text for doc_id, text, *_ in EDGE_CASE_DOCUMENTS}
    assert all(
        value % 2**64 == compute_expected_fingerprint(texts[doc_id])
        for doc_id, value, _ in rows
    )
    expected = [(-8, -8), (1, 1), (2, 1), (3, 3), (4, 3), (5, 3), (6, 6), (7, 7)]
    assert sorted(row[::2] for row in rows) == expected


def test_deduplication_keeps_one_unchanged_row_per_group(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    originals = {row[0]: row for row in collect_rows(odd_documents)}
    assert_same_rows(
        collect_rows(deduplicated_df),
        [originals[doc_id] for doc_id in (-8, 1, 3, 6, 7, None)],
    )


def test_empty_input_returns_no_rows(no_documents):
    assert collect_rows(drop_near_duplicates(no_documents)) == []
