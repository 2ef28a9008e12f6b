"""Near-duplicate document detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007).

Fingerprints are deduplicated first, so exact duplicates collapse to a single entry. The distinct
fingerprints are bucketed by subsets of their bits and compared within each bucket using bit planes.
The resulting links are merged into connected components. No pair within the radius is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from filmstar.llm.batches import sizes_to_offsets, group_positions, runs
from filmstar.llm.bitslice import BITS, BitPlanes
from filmstar.llm.frames import (
    ROW_COLUMN,
    Lookup,
    pack_input_columns,
    prepare_for_python_udf,
    unpack_with_results,
)
from filmstar.llm.tiles import group_by_tile, label_components, assign_tiles
from filmstar.operators.components import connected_components
from filmstar.operators.ranking import top_per_group
from filmstar.runtime import materialize, materialize_measured

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_MEMBERS_PER_BATCH = 2**16
_PAIRS_PER_BATCH = 2**21

# Bucket keys use enough bits that a bucket holds about one block of unrelated fingerprints.
_COLLISIONS_PER_BUCKET = 64
_MAX_EXTRA_PARTS = 3


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for rows of (doc_id, text).

    Fingerprints are linked if their Hamming distance is at most ``radius``, and each connected
    component is identified by its minimum doc_id.

    Null or blank text has fingerprint 0 and is linked like any other. The result has one row per
    id: duplicate ids resolve to their minimum fingerprint, and rows with a null id are dropped.
    Other columns are ignored.
    """
    valid_df = documents.filter("doc_id IS NOT NULL")
    return group_fingerprints(compute_fingerprints(valid_df, shingle_words), radius)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the minimum doc_id in each component, preserving all columns.

    If several rows share that id, the first in JSON order is kept. Rows with a null id are all kept.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, radius)
    ids_to_drop = Lookup.of(groups.filter("doc_id != component_id").select("doc_id"))
    rows = _deduplicate_by_id(documents.select("doc_id", pack_input_columns(documents)))
    return unpack_with_results(ids_to_drop.join_to(rows, "doc_id", "anti"))


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint) for every row, with the fingerprint as a signed 64-bit integer."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {"doc_id": batch[0], "fingerprint": pa.array(hashes, pa.int64())}
            )

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    return prepare_for_python_udf(texts).mapInArrow(
        hash_batches, "doc_id bigint, fingerprint bigint"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text: the bits set in more than half of its shingle hashes.

    Only A to Z are lowercased, and words are split on ASCII whitespace only. Every occurrence of a
    shingle counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
    )


def group_fingerprints(
    df: DataFrame, radius: int = 3, shard_rows: int = 4_096
) -> DataFrame:
    """Add ``component_id`` to rows of (doc_id, fingerprint), returning one row per id.

    ``shard_rows`` limits how much of a bucket one task holds at a time.
    """
    doc_fingerprints = materialize(
        df.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    unique_fingerprints, metrics = materialize_measured(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("size")
        ),
        n_classes=F.count("*"),
    )
    links = _find_links(
        unique_fingerprints,
        build_bucket_masks(radius, metrics["n_classes"]),
        radius,
        shard_rows,
    )
    duplicate_groups = (
        unique_fingerprints.join(
            connected_components(links).toDF("id", "root"), "id", "left"
        )
        .filter("size > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(root, id) AS root")
    )
    return (
        Lookup.of(duplicate_groups)
        .join_to(doc_fingerprints, "fingerprint")
        .selectExpr("doc_id", "fingerprint", "coalesce(root, doc_id) AS component_id")
    )


def build_bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match on at least one.

    When the bits are split into ``radius + k`` parts, at least k parts are identical. A larger k
    gives more, smaller buckets, and is used once there are enough fingerprints to fill coarser ones.
    """
    for n_extra in range(1, _MAX_EXTRA_PARTS + 1):
        boundaries = [
            BITS * i // (radius + n_extra) for i in range(radius + n_extra + 1)
        ]
        part_masks = [2**stop - 2**start for start, stop in pairwise(boundaries)]
        masks = [sum(subset) for subset in combinations(part_masks, n_extra)]
        if n_fingerprints <= _COLLISIONS_PER_BUCKET << min(map(int.bit_count, masks)):
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per non-null id, finding duplicate ids first so only their rows are sorted."""
    duplicate_ids = Lookup.of(df.groupBy("doc_id").count().filter("count > 1").dropna())
    if not duplicate_ids.n_rows:
        return df
    first_rows = top_per_group(
        duplicate_ids.join_to(df, "doc_id", "semi"),
        ["doc_id"],
        [F.to_json(ROW_COLUMN)],
        1,
    )
    return duplicate_ids.join_to(df, "doc_id", "anti").unionByName(
        first_rows.drop("position")
    )


def _find_links(
    fingerprints: DataFrame, masks: list[int], radius: int, shard_rows: int
) -> DataFrame:
    buckets = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(masks)
    )
    entries = fingerprints.selectExpr(
        f"explode(array({buckets})) AS bucket", "id", "fingerprint"
    )
    tiles = group_by_tile(assign_tiles(entries, shard_rows), "id", "fingerprint")
    return tiles.mapInArrow(
        partial(_link_tiles, radius=radius), "id bigint, peer bigint"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for start, stop in runs(np.cumsum(sizes) // _MEMBERS_PER_BATCH):
            yield _find_spanning_links(batch[start:stop], radius)


def _find_spanning_links(tiles: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Return at most one link per member while preserving the tiles' connected components."""
    members = tiles["members"].flatten()
    sizes = tiles["members"].value_lengths().to_numpy()
    tile_index, position = group_positions(sizes)
    offsets = sizes_to_offsets(sizes)
    n_low = tiles["n_low"].fill_null(-1).to_numpy()[tile_index]
    first_candidate = np.select(
        [n_low < 0, position < n_low], [position + 1, n_low], sizes[tile_index]
    )
    starts = offsets[tile_index] + first_candidate
    stops = offsets[tile_index + 1]

    planes = BitPlanes(members.field("fingerprint").to_numpy())
    ids, node_index = np.unique(members.field("id").to_numpy(), return_inverse=True)
    labels = np.arange(len(ids))
    for low, high in runs(np.cumsum(stops - starts) // _PAIRS_PER_BATCH):
        left, right = planes.within(
            radius, np.arange(low, high), starts[low:high], stops[low:high]
        )
        labels = label_components(
            len(ids), labels[node_index[left]], labels[node_index[right]]
        )[labels]
    is_non_root = labels != np.arange(len(ids))
    return pa.record_batch({"id": ids[is_non_root], "peer": ids[labels[is_non_root]]})
