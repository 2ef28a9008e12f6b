"""Sequence packing plans computed from a histogram of item lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The cutting-stock linear
program (LP) of Gilmore and Gomory (1961) chooses how often to use each configuration to cover all
items with the fewest sequences. It is solved here with multiplicative weights on the lengths and
knapsack-based column generation, and the fractional solution is then rounded.

Running time depends only on the sequence capacity, not on the number of items.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import chain, compress

import numpy as np

Configuration = tuple[int, ...]

# Inverse temperature schedules: higher values penalise low-value configurations more sharply.
# Annealing allows large weight updates early on and precise convergence at the end.
_INITIAL_SCHEDULE = np.geomspace(256, 4_096, 30)
_REFINING_SCHEDULE = np.geomspace(2_048, 4_096, 5)
_UPDATES_PER_PRICING = 20
_ROUNDING_PASSES = 10
_NEGLIGIBLE_SHARE = 1e-6


def plan_sequences(counts: np.ndarray) -> Counter[Configuration]:
    """Return configuration counts that pack exactly ``counts[n]`` items of each length n.

    The capacity is ``len(counts) - 1``. Each pass solves the LP for the remaining items and fixes
    the integer part of the solution. Best-fit decreasing packs the last few items as soon as it can
    do so without exceeding the LP lower bound.
    """
    remaining = np.array(counts, np.int64)
    remaining[0] = 0
    program = ConfigurationProgram(len(remaining) - 1)
    fixed: Counter[Configuration] = Counter()
    candidate_plans = []
    for _ in range(_ROUNDING_PASSES):
        if not remaining.any():
            break
        usage = program.solve(remaining)
        lower_bound = fixed.total() + program.lower_bound(remaining)
        fixed += _round_solution(usage, remaining)
        candidate_plans.append(pack_best_fit(remaining, fixed))
        if candidate_plans[-1].total() <= lower_bound:
            break
    return min(candidate_plans, key=Counter.total, default=fixed)


class ConfigurationProgram:
    """The configuration LP, warm-started from the previous solve's prices and configurations.

    The dual price of a length is its cost as a fraction of a sequence, and its weight is
    ``exp(inverse_temperature * price)``. A configuration's usage is proportional to the product of
    its lengths' weights.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.prices = np.arange(capacity + 1) / capacity
        self._pool: list[Configuration] = []

    def solve(self, demand: np.ndarray) -> dict[Configuration, float]:
        """Return fractional configuration counts that approximately cover ``demand``."""
        schedule = _REFINING_SCHEDULE if self._pool else _INITIAL_SCHEDULE
        for inverse_temperature in schedule:
            pool = _Pool(
                chain(self._pool, best_configurations(self.prices, demand)), demand
            )
            for _ in range(_UPDATES_PER_PRICING):
                usage = self._reweigh(pool, demand, inverse_temperature)
            is_active = usage > _NEGLIGIBLE_SHARE * pool.most_usage
            self._pool = list(compress(pool.configurations, is_active))
        return dict(zip(self._pool, usage[is_active]))

    def lower_bound(self, demand: np.ndarray) -> int:
        """Return the larger of the volume and scaled dual lower bounds on the sequence count."""
        volume_bound = -(-int(demand @ np.arange(len(demand))) // self.capacity)
        max_value = _solve_knapsack(self.prices, demand)[0][-1]
        dual_bound = demand @ self.prices / max_value if max_value else 0
        return max(volume_bound, int(np.ceil(dual_bound * (1 - 1e-12))))

    def _reweigh(
        self, pool: "_Pool", demand: np.ndarray, inverse_temperature: float
    ) -> np.ndarray:
        """Multiply each length's weight by its damped demand-to-coverage ratio."""
        surplus = pool.worth(self.prices) - 1
        usage = pool.most_usage * np.exp(
            np.clip(inverse_temperature * surplus, -60, 60)
        )
        coverage = pool.cover(usage)
        covered = coverage > 0
        # All lengths in a configuration update at once, so damp by the mean configuration size.
        damping = pool.cover(usage * pool.sizes)[covered] / coverage[covered]
        factor = (demand[covered] / coverage[covered]) ** (1 / damping)
        self.prices[covered] = np.maximum(
            self.prices[covered] + np.log(factor) / inverse_temperature, 0
        )
        return usage


class _Pool:
    """A sparse matrix of the configurations that the demand can fill at least once."""

    def __init__(
        self, configurations: Iterable[Configuration], demand: np.ndarray
    ) -> None:
        self._width = len(demand)
        distinct = list(dict.fromkeys(configurations))
        sizes = np.fromiter(map(len, distinct), np.int64)
        flat_indices = np.repeat(np.arange(len(distinct)) * self._width, sizes)
        flat_indices += np.fromiter(chain.from_iterable(distinct), np.int64)
        flat_indices, copies = np.unique(flat_indices, return_counts=True)
        rows, lengths = np.divmod(flat_indices, self._width)
        max_usage = np.full(len(distinct), np.inf)
        np.minimum.at(max_usage, rows, demand[lengths] / copies)

        is_feasible = max_usage >= 1
        self.configurations = list(compress(distinct, is_feasible))
        self.sizes = sizes[is_feasible]
        self.most_usage = max_usage[is_feasible]
        entry_mask = is_feasible[rows]
        self._rows = (np.cumsum(is_feasible) - 1)[rows[entry_mask]]
        self._lengths = lengths[entry_mask]
        self._copies = copies[entry_mask].astype(float)

    def worth(self, prices: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, prices[self._lengths] * self._copies)

    def cover(self, usage: np.ndarray) -> np.ndarray:
        return np.bincount(self._lengths, usage[self._rows] * self._copies, self._width)


def best_configurations(prices: np.ndarray, demand: np.ndarray) -> list[Configuration]:
    """Seed a configuration with each demanded length and fill the rest to maximise total price."""
    _, bundles = _solve_knapsack(prices, demand)
    seed_lengths = np.flatnonzero(demand)
    free_space = len(demand) - 1 - seed_lengths
    configurations = [[seed_length] for seed_length in seed_lengths.tolist()]
    for length, copies, improves in reversed(bundles):
        for i in np.flatnonzero(improves[free_space]).tolist():
            available = int(demand[length]) - configurations[i].count(length)
            configurations[i] += [length] * min(copies, available)
            free_space[i] -= length * copies
    return [tuple(sorted(lengths, reverse=True)) for lengths in configurations]


def _solve_knapsack(
    prices: np.ndarray, demand: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Solve the bounded knapsack, returning the best value per capacity and backtracking data.

    Binary splitting groups the items of each length into bundles of 1, 2, 4 and so on, up to their
    count. Each bundle is returned as (length, copies, mask of the capacities that it improved).
    """
    capacity = len(demand) - 1
    best_value = np.zeros(capacity + 1)
    bundles = []
    for length in np.flatnonzero(demand)[::-1].tolist():
        available = min(int(demand[length]), capacity // length)
        copies = 1
        while available:
            size = length * copies
            candidate_value = best_value[:-size] + prices[length] * copies
            improves = np.zeros(capacity + 1, bool)
            np.greater(candidate_value, best_value[size:], out=improves[size:])
            np.maximum(candidate_value, best_value[size:], out=best_value[size:])
            bundles.append((length, copies, improves))
            available -= copies
            copies = min(2 * copies, available)
    return best_value, bundles


def _round_solution(
    usage: dict[Configuration, float], remaining: np.ndarray
) -> Counter[Configuration]:
    """Round down, then round up the largest fractions until half of the total usage is allocated.

    Allocated items are subtracted from ``remaining`` in place.
    """
    allocated: Counter[Configuration] = Counter()

    def allocate(configuration: Configuration, requested: int) -> int:
        required = Counter(configuration).items()
        count = min(
            requested,
            *(int(remaining[length]) // copies for length, copies in required),
        )
        for length, copies in required:
            remaining[length] -= count * copies
        allocated[configuration] += count
        return count

    shortfall = sum(usage.values()) / 2
    for configuration in sorted(usage, key=usage.get, reverse=True):
        if usage[configuration] >= 1:
            shortfall -= allocate(configuration, int(usage[configuration]))
    for configuration in sorted(usage, key=lambda key: usage[key] % 1, reverse=True):
        if shortfall > 0:
            shortfall -= allocate(configuration, 1)
    return +allocated


def pack_best_fit(
    counts: np.ndarray, initial_plan: Counter[Configuration]
) -> Counter[Configuration]:
    """Pack items with best-fit decreasing, starting from the sequences in ``initial_plan``.

    Identical sequences are filled in bulk, so running time does not depend on the item counts.
    """
    capacity = len(counts) - 1
    by_slack: defaultdict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    for configuration, count in initial_plan.items():
        by_slack[capacity - sum(configuration)].append((configuration, count))
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            slack = next(
                (slack for slack in range(length, capacity) if by_slack[slack]),
                capacity,
            )
            configuration, count = (
                by_slack[slack].pop() if slack < capacity else ((), remaining)
            )
            copies = min(slack // length, remaining)
            filled = min(count, remaining // copies)
            if configuration and filled < count:
                by_slack[slack].append((configuration, count - filled))
            by_slack[slack - copies * length].append(
                (configuration + (length,) * copies, filled)
            )
            remaining -= filled * copies
    plan: Counter[Configuration] = Counter()
    for configuration, count in chain.from_iterable(by_slack.values()):
        plan[configuration] += count
    return plan
