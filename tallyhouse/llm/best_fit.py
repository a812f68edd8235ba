"""Best-fit-decreasing bin packing with a segment tree (Ding et al., "Fewer truncations", 2024)."""

from __future__ import annotations

import numpy as np


class OpenBins:
    """Bins indexed by free space. Each segment tree node stores the maximum free space of any bin in its range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `length` and return its ID and free space, or None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._set(node, 0)
        return bin_id, free_space

    def add(self, bin_id: int, free_space: int) -> None:
        if free_space:
            self._with_room.setdefault(free_space, []).append(bin_id)
            self._set(self._leaves + free_space, free_space)

    def _set(self, node: int, value: int) -> None:
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID and offset within that bin. Items of equal length are placed in input order."""
    bin_ids = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    open_bins, num_bins = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets
