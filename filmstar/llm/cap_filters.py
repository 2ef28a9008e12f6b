"""Spherical-cap locality-sensitive filters (Becker, Ducas, Gama and Laarhoven 2016).

A filter is a direction; a unit vector passes it if their dot product is at least the cap height.
The directions are codewords of random product codes: after a random rotation the coordinates are
split into blocks, and a codeword selects one direction from each block's small random codebook.
This gives a very large code that can be list-decoded without enumerating non-matching codewords.
"""

import math

import numpy as np

from filmstar.llm.vectors import l2_normalise

# Shorter vectors are padded to this dimension, where random caps are wide enough for collisions.
_MIN_DIMENSION = 48
_CODEWORDS_PER_VECTOR = 256
_MAX_CODES = 128
_FILTERS_PASSED_PER_CODE = 1.0
_TRIAL_PAIRS = 4_000
_VECTORS_PER_BATCH = 256

# Codewords that share a block are correlated, so a few large blocks need the fewest filters.
_MAX_DIRECTIONS = 2_048


class CapFilters:
    """Independent product codes tuned so that vectors at cosine similarity ``threshold`` collide.

    Such a pair shares a filter with probability ``recall``, and more similar pairs with higher
    probability. Codes are sized so that a vector rarely collides with any of ``n_vectors``
    unrelated ones. All are random reflections of one base code, which keeps task closures small.
    """

    def __init__(
        self,
        dimension: int,
        n_vectors: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> None:
        rng = np.random.default_rng(seed)
        padded_dim = max(dimension, _MIN_DIMENSION)
        n_codewords = _CODEWORDS_PER_VECTOR * max(n_vectors, 1)
        while True:
            self._code = ProductCode(padded_dim, n_codewords, rng)
            collision_prob = np.clip(
                self._code.chance_of_sharing(threshold, rng), 1e-3, 0.9
            )
            n_codes = math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
            # For low thresholds, widening the caps works better than adding more codes.
            if n_codes <= _MAX_CODES or n_codewords <= _CODEWORDS_PER_VECTOR:
                break
            n_codewords = max(n_codewords // 8, _CODEWORDS_PER_VECTOR)
        self._rotation = _rotation(padded_dim, rng)[:dimension]
        self._signs = rng.choice(np.float32([-1, 1]), (n_codes, padded_dim))

    def passed_by(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row index, filter id) for every filter each unit vector passes, sorted by row."""
        rotated = (vectors @ self._rotation).astype(np.float32)
        decoded = [self._code.decode(rotated * signs) for signs in self._signs]
        rows = np.concatenate([rows for rows, _ in decoded])
        filter_ids = np.concatenate(
            [ids * len(decoded) + i for i, (_, ids) in enumerate(decoded)]
        )
        order = np.argsort(rows, kind="stable")
        return rows[order], filter_ids[order]


class ProductCode:
    """A random code of at least ``n_codewords`` unit vectors, each the sum of one row per block."""

    def __init__(
        self, dimension: int, n_codewords: int, rng: np.random.Generator
    ) -> None:
        n_blocks = max(2, math.ceil(math.log(n_codewords, _MAX_DIRECTIONS)))
        self._n_directions = math.ceil(n_codewords ** (1 / n_blocks))
        self.height = _cap_height(
            dimension, _FILTERS_PASSED_PER_CODE / self._n_directions**n_blocks
        )
        rotation = _rotation(dimension, rng).astype(np.float32)
        self._dimension = dimension
        self._axes = np.array_split(rotation, n_blocks)
        self._directions = [
            l2_normalise(rng.standard_normal((self._n_directions, len(axes)))).astype(
                np.float32
            )
            / math.sqrt(n_blocks)
            for axes in self._axes
        ]

    @property
    def blocks(self) -> list[np.ndarray]:
        """Each block's codebook, expressed in full-space coordinates."""
        return [codebook @ axes for codebook, axes in zip(self._directions, self._axes)]

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row index, codeword) pairs whose dot product is at least the cap height."""
        starts = range(0, len(vectors), _VECTORS_PER_BATCH)
        rows, codewords = zip(
            *(self._decode(vectors[i : i + _VECTORS_PER_BATCH]) for i in starts)
        )
        return np.concatenate([*map(np.add, rows, starts)]), np.concatenate(codewords)

    def _decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one batch by extending codeword prefixes block by block.

        A prefix is pruned unless the best directions of the remaining blocks would bring it up to
        the cap height, so every retained prefix yields at least one matching codeword.
        """
        scores = [
            vectors @ axes.T @ codebook.T
            for axes, codebook in zip(self._axes, self._directions)
        ]
        max_scores = [block_scores.max(axis=1) for block_scores in scores]
        slack = sum(max_scores) - np.float32(self.height)
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        codewords = np.zeros(len(rows), np.int64)
        for block_scores, max_score in zip(scores, max_scores):
            cutoff = max_score[rows] - slack
            matches = np.flatnonzero(block_scores[rows] >= cutoff[:, None])
            prefix, direction = np.divmod(matches, self._n_directions)
            rows = rows[prefix]
            codewords = codewords[prefix] * self._n_directions + direction
            slack = block_scores[rows, direction] - cutoff[prefix]
        return rows, codewords

    def chance_of_sharing(self, cosine: float, rng: np.random.Generator) -> float:
        """Return a conservative Monte Carlo estimate of the collision probability at ``cosine``.

        The random rotation makes the estimate valid for any pair with that similarity.
        """
        shape = (_TRIAL_PAIRS, self._dimension)
        left = l2_normalise(rng.standard_normal(shape))
        noise = rng.standard_normal(shape)
        orthogonal = l2_normalise(
            noise - left * (noise * left).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        left_hits, right_hits = (
            set(zip(*self.decode(x.astype(np.float32)))) for x in (left, right)
        )
        n_collisions = len({row for row, _ in left_hits & right_hits})
        return (n_collisions - 2 * math.sqrt(n_collisions)) / _TRIAL_PAIRS


def _rotation(dimension: int, rng: np.random.Generator) -> np.ndarray:
    return np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]


def _cap_height(dimension: int, area_fraction: float) -> float:
    """Return the height above which ``area_fraction`` of the unit sphere's surface lies."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
