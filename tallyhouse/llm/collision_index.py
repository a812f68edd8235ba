"""Query-aware collision counting (Huang et al., "Query-aware locality-sensitive hashing", 2015).

Each hash function is a random projection, stored as a sorted array. A vector collides with a query if its
projection lies in a window centred on the query's. Its exact distance is computed once it reaches the
collision threshold. Virtual rehashing increases the search radius by widening the windows over the same arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb, erf, sqrt

import numpy as np

_QUERY_BATCH_SIZE = 256
_INITIAL_WINDOW_FRACTION = 1 / 16


@dataclass(frozen=True)
class LshParams:
    """LSH parameters. Windows extend `half_width` radii each way, and the radius grows by a factor of `growth`.

    The probability of missing a true neighbour is at most `miss_rate`, regardless of the data. More
    `projections` make collision counting more expensive but leave fewer candidates to verify.
    """

    projections: int = 128
    half_width: float = 1.5
    growth: float = 1.3
    miss_rate: float = 0.02
    seed: int = 0

    def __post_init__(self):
        if self.growth <= 1 or self.half_width <= 0 or not self.collision_threshold():
            raise ValueError(
                "windows must grow, and there must be enough projections for the miss rate"
            )

    def collision_threshold(self) -> int:
        """Return the highest threshold that misses a vector within the radius with probability at most `miss_rate`."""
        hit_prob = erf(self.half_width / sqrt(2))
        trials = self.projections
        pmf = (
            comb(trials, hits) * hit_prob**hits * (1 - hit_prob) ** (trials - hits)
            for hits in range(trials)
        )
        return sum(
            cumulative_prob <= self.miss_rate for cumulative_prob in accumulate(pmf)
        )


class CollisionIndex:
    """An LSH index of sorted projections for one bounded-size shard of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, params: LshParams):
        self.ids = ids
        self.vectors = vectors
        self.threshold = params.collision_threshold()
        self._hashing = params
        self._directions = np.random.default_rng(params.seed).standard_normal(
            (params.projections, vectors.shape[1])
        )
        self._values = self._directions @ vectors.T
        self.entries = np.argsort(self._values, axis=1).astype(
            np.min_scalar_type(len(ids))
        )
        self._values.sort(axis=1)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[SearchState]:
        """Yield a completed search for each query. A search stops once k verified vectors lie within its radius."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            searches = [
                SearchState(self, query_id, query, k)
                for query_id, query in zip(query_ids[batch], queries[batch])
            ]
            self._run(searches, self._directions @ queries[batch].T)
            yield from searches

    def _run(self, searches: list[SearchState], centres: np.ndarray) -> None:
        half_width = self._hashing.half_width
        max_extents = np.maximum(
            self._values[:, -1:] - centres, centres - self._values[:, :1]
        ).max(axis=0)
        radii = np.maximum(self._first_reach(centres), max_extents * 1e-6) / half_width
        active = np.arange(len(searches))
        while len(active):
            covers_all = ~(radii[active] * half_width < max_extents[active])
            extents = np.where(covers_all, np.inf, radii[active] * half_width)
            lows = self._ranks(centres[:, active] - extents, "left")
            highs = self._ranks(centres[:, active] + extents, "right")
            kth_distances = np.array(
                [
                    searches[i].widen(low, high)
                    for i, low, high in zip(active, lows.T, highs.T)
                ]
            )
            still_active = ~covers_all & (kth_distances > radii[active])
            radii[active] = np.minimum(
                radii[active] * self._hashing.growth, kth_distances
            )
            active = active[still_active]

    def _first_reach(self, centres: np.ndarray) -> np.ndarray:
        """Return, per query, the median window half-width needed to cover a small fraction of the entries."""
        ranks = self._ranks(centres, "left")
        step = int(len(self.ids) * _INITIAL_WINDOW_FRACTION)
        last = len(self.ids) - 1
        upper, lower = (
            np.take_along_axis(self._values, np.clip(ranks + offset, 0, last), 1)
            for offset in (step, -step)
        )
        return np.median(np.maximum(upper - centres, centres - lower), axis=0)

    def _ranks(self, points: np.ndarray, side: str) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(values, targets, side)
                for values, targets in zip(self._values, points)
            ]
        )


class SearchState:
    """One query's windows and collision counts, and the `ids` and `distances` of its current nearest neighbours."""

    def __init__(self, index: CollisionIndex, query_id: int, query: np.ndarray, k: int):
        self.query_id = query_id
        self.ids = index.ids[:0]
        self.distances = np.zeros(0)
        self.verified = 0
        self._index = index
        self._query = query
        self._k = k
        self._windows: tuple[list[int], list[int]] | None = None
        self._collisions = np.zeros(len(index.ids), np.int32)
        self._is_settled = index.ids == query_id

    def widen(self, lows: np.ndarray, highs: np.ndarray) -> float:
        """Count new collisions in the widened windows, verify candidates and return the current k-th distance."""
        lows, highs = lows.tolist(), highs.tolist()
        old_lows, old_highs = self._windows or (lows, lows)
        self._windows = lows, highs
        new_entries = [
            entries[low:old_low]
            for entries, low, old_low in zip(self._index.entries, lows, old_lows)
        ]
        new_entries += [
            entries[old_high:high]
            for entries, old_high, high in zip(self._index.entries, old_highs, highs)
        ]
        self._collisions += np.bincount(
            np.concatenate(new_entries), minlength=len(self._collisions)
        )
        if len(
            candidates := np.flatnonzero(
                (self._collisions >= self._index.threshold) & ~self._is_settled
            )
        ):
            self._verify(candidates)
        return self.distances[-1] if len(self.distances) == self._k else np.inf

    def _verify(self, candidates: np.ndarray) -> None:
        self._is_settled[candidates] = True
        self.verified += len(candidates)
        distances = np.append(
            self.distances,
            np.sqrt(
                np.square(self._index.vectors[candidates] - self._query).sum(axis=1)
            ),
        )
        ids = np.append(self.ids, self._index.ids[candidates])
        nearest = np.lexsort((ids, distances))[: self._k]
        self.ids, self.distances = ids[nearest], distances[nearest]
