"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A *packing* maps each item to a bin index. Genes are whole bins: crossover copies one parent and
injects some well-filled bins from the other. Original bins that now contain a duplicate item are
removed, and the displaced items are reinserted using best fit.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

_UNPLACED = -1
_MOST_INJECTED_BINS = 12
_MOST_DISSOLVED_BINS = 8


class Island:
    """Genetic operators for packing items of the given ``lengths``, using a seeded RNG."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = np.random.default_rng(seed)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Create the initial population, including best-fit decreasing so no result is worse."""
        greedy = self.best_fit(np.full(len(self.lengths), _UNPLACED))
        return [
            greedy,
            *(
                self.best_fit(self._some_full_bins())
                for _ in range(population_size - 1)
            ),
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, children: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the top ``population_size`` packings, best first."""
        population = {self.cost(packing): packing for packing in packings}
        min_bins = self.lower_bound()
        for _ in range(children):
            costs = sorted(population)[:population_size]
            if costs[0][0] <= min_bins:
                break
            population = {cost: population[cost] for cost in costs}
            rank_a, rank_b, donor_rank = self.random.integers(len(costs), size=3)
            child = self.crossover(
                population[costs[min(rank_a, rank_b)]], population[costs[donor_rank]]
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven fills, which help to empty a bin."""
        fills = self._fills(packing)
        return len(fills), -int(fills @ fills)

    def lower_bound(self) -> int:
        """Return the Martello-Toth L2 lower bound on the number of bins."""
        lengths = np.sort(self.lengths)
        prefix_sums = np.concatenate([[0], np.cumsum(lengths)])
        thresholds = np.unique([0, *lengths[2 * lengths <= self.capacity]])
        large_start = lengths.searchsorted(self.capacity - thresholds, "right")
        shared_volume = (
            prefix_sums[large_start] - prefix_sums[lengths.searchsorted(thresholds)]
        )
        volume_bounds = len(lengths) - large_start + -(-shared_volume // self.capacity)
        return int(
            max(volume_bounds.max(), np.count_nonzero(2 * lengths > self.capacity))
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Combine two packings into a child, mutating it by repacking a few underfilled bins."""
        donor_slack = self.capacity - self._fills(donor)
        receiver_slack = self.capacity - self._fills(receiver)
        injected_items = self._draw(1 / (1 + donor_slack) ** 2, _MOST_INJECTED_BINS)[
            donor
        ]
        removed_bins = self._draw(receiver_slack + 1e-3, _MOST_DISSOLVED_BINS)
        removed_bins[receiver[injected_items]] = True
        child = np.where(removed_bins[receiver], _UNPLACED, receiver)
        child[injected_items] = len(receiver_slack) + donor[injected_items]
        return self.best_fit(child)

    def best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Complete a partial packing by assigning its unplaced items with best-fit decreasing."""
        is_placed = partial_packing != _UNPLACED
        fills = np.bincount(partial_packing[is_placed], self.lengths[is_placed]).astype(
            np.int64
        )
        unplaced = np.flatnonzero(~is_placed)
        unplaced = unplaced[np.argsort(-self.lengths[unplaced], kind="stable")]
        min_length = self.lengths[unplaced].min(initial=self.capacity)
        open_bins = np.flatnonzero((fills > 0) & (fills + min_length <= self.capacity))
        # Pack each bin's free capacity and index into one integer that sorts by free capacity.
        bin_keys = np.sort(
            (self.capacity - fills[open_bins]) << 32 | open_bins
        ).tolist()
        assigned_bins, n_bins = [], len(fills)
        for length_key in (self.lengths[unplaced] << 32).tolist():
            index = bisect_left(bin_keys, length_key)
            if index == len(bin_keys):
                bin_keys.append(self.capacity << 32 | n_bins)
                n_bins += 1
            bin_key = bin_keys.pop(index)
            insort(bin_keys, bin_key - length_key)
            assigned_bins.append(bin_key & 0xFFFFFFFF)
        packing = partial_packing.copy()
        packing[unplaced] = assigned_bins
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a boolean mask of 1 to ``max_bins`` bins, sampled in proportion to ``weights``."""
        cum_weights = np.cumsum(weights)
        mask = np.zeros(len(weights), bool)
        samples = (
            self.random.random(self.random.integers(1, max_bins + 1)) * cum_weights[-1]
        )
        mask[cum_weights.searchsorted(samples)] = True
        return mask

    def _some_full_bins(self) -> np.ndarray:
        """Build a partial packing of full bins, matching items longest first with up to two more."""
        items_by_length = defaultdict(list)
        for item in self.random.permutation(len(self.lengths)).tolist():
            items_by_length[int(self.lengths[item])].append(item)
        length_counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        # Length 0 is a sentinel for "no item" and is always available.
        length_counts[0] = 2
        partial_packing = np.full(len(self.lengths), _UNPLACED)
        for length in sorted(items_by_length, reverse=True):
            slack = self.capacity - length
            while items_by_length[length]:
                first_item = items_by_length[length].pop()
                length_counts[length] -= 1
                pair_counts = np.minimum(
                    length_counts[: slack + 1], length_counts[slack::-1]
                )
                pair_counts[slack // 2] -= slack % 2 == 0
                candidates = np.flatnonzero(pair_counts > 0)
                if len(candidates):
                    chosen_length = candidates[0] and int(
                        candidates[self.random.integers(len(candidates))]
                    )
                    partial_packing[first_item] = first_item
                    for filler_length in filter(
                        None, (chosen_length, slack - chosen_length)
                    ):
                        partial_packing[items_by_length[filler_length].pop()] = (
                            first_item
                        )
                        length_counts[filler_length] -= 1
        return partial_packing
