"""A grouping genetic algorithm for bin packing (Falkenauer), in which the genes are whole bins.

A packing is an array that maps each item to its bin, with bins numbered consecutively from 0.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_DISPLACED = -1
_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 4
_ORDER_NOISE = 0.1


class Island:
    """Genetic operators for one population, with its item lengths and its own seeded RNG."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self._lengths, self._capacity = lengths, capacity
        self._random = np.random.default_rng(seed)
        self._fewest_possible = -(-int(lengths.sum()) // capacity)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by bin count, then prefer uneven loads, which are closer to freeing a bin."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, perturbing all but the first."""
        unassigned = np.full(len(self._lengths), _DISPLACED)
        return [
            self.best_fit(unassigned, _ORDER_NOISE * bool(i))
            for i in range(population_size)
        ]

    def evolve(
        self, packings: list[np.ndarray], size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Generate up to `num_offspring` offspring and return the `size` best packings, best first.

        Stops early if a packing reaches the lower bound on the bin count.
        """
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(num_offspring):
            ranked = sorted(population)[:size]
            if ranked[0][0] <= self._fewest_possible:
                break
            population = {cost: population[cost] for cost in ranked}
            parent_ranks = self._random.integers(len(ranked), size=(2, 2)).min(axis=1)
            child = self.offspring(*(population[ranked[rank]] for rank in parent_ranks))
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:size]]

    def offspring(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Cross over two packings by injecting whole, well-filled donor bins into the receiver.

        Receiver bins that held any injected item are removed, and a few of the emptiest are removed
        as a mutation. Displaced items are reinserted by best fit.
        """
        donor_loads = self._loads(donor)
        receiver_loads = self._loads(receiver)
        well_filled = np.flatnonzero(donor_loads >= np.median(donor_loads))
        injected_bins = np.zeros(len(donor_loads), bool)
        injected_bins[
            self._random.choice(well_filled, self._up_to(_MAX_INJECTED_BINS))
        ] = True
        injected_items = injected_bins[donor]

        removed_bins = np.zeros(len(receiver_loads), bool)
        removed_bins[receiver[injected_items]] = True
        noisy_slack = (self._capacity - receiver_loads) * self._random.random(
            len(receiver_loads)
        )
        removed_bins[noisy_slack.argsort()[-self._up_to(_MAX_REMOVED_BINS) :]] = True

        child = np.where(removed_bins[receiver], _DISPLACED, receiver)
        child[injected_items] = donor[injected_items] + len(receiver_loads)
        return self.best_fit(child, _ORDER_NOISE)

    def best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign each displaced item, longest first, to the fullest bin with enough capacity."""
        is_assigned = packing != _DISPLACED
        loads = np.bincount(packing[is_assigned], self._lengths[is_assigned]).astype(
            np.int64
        )
        result = packing.astype(np.int32)
        result[is_assigned] = (np.cumsum(loads > 0) - 1)[packing[is_assigned]]
        slack = self._capacity - loads[loads > 0]

        # Encode each open bin as a single integer that sorts by remaining capacity.
        scale, num_bins = len(packing), len(slack)
        open_bins = np.sort((slack * scale + np.arange(num_bins))[slack > 0]).tolist()
        displaced = np.flatnonzero(~is_assigned)
        noisy_lengths = self._lengths[displaced] * (
            1 + noise * self._random.random(len(displaced))
        )
        displaced = displaced[(-noisy_lengths).argsort(kind="stable")]
        assigned_bins = []
        for length in self._lengths[displaced].tolist():
            index = bisect_left(open_bins, length * scale)
            if index < len(open_bins):
                entry = open_bins.pop(index) - length * scale
            else:
                entry = (self._capacity - length) * scale + num_bins
                num_bins += 1
            assigned_bins.append(entry % scale)
            if entry >= scale:
                insort(open_bins, entry)
        result[displaced] = assigned_bins
        return result

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._lengths).astype(np.int64)

    def _up_to(self, max_value: int) -> int:
        return self._random.integers(1, max_value + 1)
