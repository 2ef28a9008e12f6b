"""Taking apart the Arrow batches that a task receives."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``n_bytes`` of a text column, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        for start, stop in runs(ends // n_bytes):
            yield batch[start:stop]


def runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and stop of each stretch of equal keys."""
    changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *changes.tolist(), len(keys)] if len(keys) else [])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive items of the given sizes start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def group_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive groups of the given sizes, each member's group and its place in it."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def to_code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
