"""One island of the grouping genetic algorithm for bin packing (Falkenauer, 1996).

An individual maps each item to a zero-based bin index. Genes are whole bins: a child inherits
well-filled bins intact, and only the displaced items are reinserted.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_INJECTED_BINS = 3
_MUTATED_BINS = 4
_EXCHANGE_BINS = 48


@dataclass(frozen=True)
class Island:
    """Evolves one subpopulation using its own RNG. Item `sizes` must not exceed `capacity`."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then increasingly noisy orderings."""
        unassigned = np.full(len(self.sizes), -1, np.int32)
        return [self._best_fit(unassigned.copy(), noise=0.01 * i) for i in range(count)]

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the fittest `population_size` individuals, best first.

        Each generation produces one child. Stops early if the bin count reaches its lower bound.
        """
        ranked = sorted(
            ((self.cost(assignment), assignment) for assignment in population),
            key=lambda entry: entry[0],
        )[:population_size]
        lower_bound = -(-int(self.sizes.sum()) // self.capacity)
        for _ in range(generations):
            if ranked[0][0][0] == lower_bound:
                break
            recipient_idx, donor_idx = self.random.integers(
                len(ranked), size=(2, 2)
            ).min(axis=1)
            child = self.cross(ranked[recipient_idx][1], ranked[donor_idx][1])
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                del ranked[population_size:]
        return [assignment for _, assignment in ranked]

    def cost(self, assignment: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads; lower is better.

        Ties favour uneven loads, which are closer to emptying a bin.
        """
        loads = self._loads(assignment)
        return len(loads), -int(loads @ loads)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by crossover, injecting well-filled donor bins into the recipient.

        Recipient bins that contain an injected item are removed and their other items reinserted.
        As a mutation, some of the recipient's least-filled bins are removed as well.
        """
        is_injected = np.isin(
            donor, self._draw(self._loads(donor) ** 8.0, _INJECTED_BINS)
        )
        mutated_bins = self._draw(self.capacity - self._loads(recipient), _MUTATED_BINS)
        child = np.where(
            np.isin(recipient, np.append(recipient[is_injected], mutated_bins)),
            -1,
            recipient,
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        self._exchange(child)
        return self._best_fit(child)

    def _loads(self, assignment: np.ndarray) -> np.ndarray:
        return np.bincount(assignment + 1, self.sizes)[1:].astype(np.int64)

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Draw a weighted sample of up to `count` indices without replacement."""
        indices = np.flatnonzero(weights)
        return indices[
            np.argsort(self.random.exponential(1 / weights[indices]))[:count]
        ]

    def _exchange(self, assignment: np.ndarray) -> None:
        """Swap unassigned items with smaller packed items where capacity allows, in place.

        Each swap makes a bin fuller, and the smaller item is easier to reinsert.
        """
        loads = self._loads(assignment)
        slack = np.where(loads > 0, self.capacity - loads, 0)
        candidates = np.flatnonzero(
            np.isin(assignment, self._draw(slack, _EXCHANGE_BINS))
        )
        candidate_bins = assignment[candidates]
        for item in (
            self.random.permutation(np.flatnonzero(assignment < 0))
            if len(candidates)
            else ()
        ):
            while True:
                gain = self.sizes[item] - self.sizes[candidates]
                gain[gain > slack[candidate_bins]] = 0
                best = gain.argmax()
                if gain[best] <= 0:
                    break
                slack[candidate_bins[best]] -= gain[best]
                assignment[item], assignment[candidates[best]] = (
                    candidate_bins[best],
                    -1,
                )
                item, candidates[best] = candidates[best], item

    def _best_fit(self, assignment: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Pack the unassigned items by best-fit decreasing, with `noise` perturbing the order."""
        loads = self._loads(assignment)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_slack = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        items = np.flatnonzero(assignment < 0)
        noisy_sizes = self.sizes[items] * (
            1 + noise * self.random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_sizes, kind="stable")]
        n_bins, assigned_bins = len(loads), []
        for size in self.sizes[items].tolist():
            pos = bisect_left(bins_by_slack, (size,))
            slack, bin_id = (
                bins_by_slack.pop(pos)
                if pos < len(bins_by_slack)
                else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            assigned_bins.append(bin_id)
            if slack > size:
                insort(bins_by_slack, (slack - size, bin_id))
        assignment[items] = assigned_bins
        return (np.cumsum(self._loads(assignment) > 0, dtype=np.int32) - 1)[assignment]
