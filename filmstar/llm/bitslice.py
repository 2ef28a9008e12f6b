"""Bit-sliced Hamming distance search, comparing 64 fingerprints at a time."""

import numpy as np

from filmstar.llm.batches import group_positions

BITS = 64
_ALL_LANES = np.uint64(2**BITS - 1)

# Fingerprints in a bucket share a contiguous bit range, so stride each group across the word.
_PLANE_GROUPS = np.arange(BITS).reshape(8, 8).T.tolist()


class BitPlanes:
    """Bit-sliced fingerprints: word w of plane p holds bit p of the w-th block of 64."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._fingerprints = fingerprints.astype("<u8")
        padded = np.pad(self._fingerprints, (0, -len(fingerprints) % BITS))
        bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
        self._planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")

    def within(
        self, radius: int, probes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (probe, match) index pairs with Hamming distance at most ``radius``.

        Each probe is compared with the fingerprints in its [start, stop) range, in blocks of 64
        lanes. Each lane has a bit-sliced counter, stored as one word per counter bit and
        initialised to overflow as soon as the distance exceeds ``radius``. A block is pruned once
        all of its lanes have overflowed.
        """
        first_block = starts // BITS
        probe_idx, offset = group_positions(
            np.where(starts < stops, -(-stops // BITS) - first_block, 0)
        )
        probes, blocks = probes[probe_idx], first_block[probe_idx] + offset
        bases = blocks * BITS
        active = _lane_mask_from(starts[probe_idx] - bases) & ~_lane_mask_from(
            stops[probe_idx] - bases
        )
        n_bits = max(1, radius.bit_length())
        bias = 2**n_bits - 1 - radius
        counter_bits = [
            np.full_like(active, _ALL_LANES * (bias >> i & 1)) for i in range(n_bits)
        ]

        for planes in _PLANE_GROUPS:
            probe_values = self._fingerprints[probes]
            mismatches = [
                self._planes[plane, blocks] ^ ((probe_values >> plane & 1) * _ALL_LANES)
                for plane in planes
            ]
            for a, b in zip(mismatches[::2], mismatches[1::2]):
                active &= ~_carry_save_add(counter_bits, a, b)
            active_idx = np.flatnonzero(active)
            probes, blocks, active = (
                probes[active_idx],
                blocks[active_idx],
                active[active_idx],
            )
            counter_bits = [bit[active_idx] for bit in counter_bits]

        lanes = np.unpackbits(active.astype("<u8").view(np.uint8), bitorder="little")
        match_idx, lane = np.divmod(np.flatnonzero(lanes), BITS)
        return probes[match_idx], blocks[match_idx] * BITS + lane


def _carry_save_add(
    counter_bits: list[np.ndarray], a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Add two bit planes to the counters in place and return the mask of overflowed lanes."""
    partial_sum = a ^ b
    carry = (a & b) | (counter_bits[0] & partial_sum)
    counter_bits[0] ^= partial_sum
    for i in range(1, len(counter_bits)):
        counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
    return carry


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    mask = _ALL_LANES << np.clip(start_lane, 0, BITS - 1).astype(np.uint64)
    return np.where(start_lane < BITS, mask, np.uint64(0))
