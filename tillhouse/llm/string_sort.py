"""Multikey quicksort (Bentley and Sedgewick, SODA 1997) for byte strings within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import expand_ranges, flatten_bytes


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a symbol matrix lexicographically.

    Each partition is split three ways on one symbol of a pivot row. Only the equal partition advances to the next
    symbol, so common prefixes are never compared twice. Each pass is vectorised across all active partitions.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = expand_ranges(starts, sizes)
        row_indices = order[positions]
        pivots = keys[order[starts + rng.integers(sizes)], depths].repeat(sizes)
        symbols = keys[row_indices, depths.repeat(sizes)]
        partition_ids = (
            3 * np.arange(len(starts)).repeat(sizes)
            + (symbols >= pivots)
            + (symbols > pivots)
        )
        order[positions] = row_indices[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = starts[:, None] + sizes.cumsum(axis=1) - sizes
        depths = depths[:, None] + np.array([0, 1, 0])
    return order


class SortedStrings:
    """Sort order and longest common prefix (LCP) array for a non-empty array of byte strings."""

    def __init__(self, strings: pa.Array) -> None:
        data, offsets = flatten_bytes(strings)
        self.lengths = np.diff(offsets)
        # Each symbol is eight bytes. The last symbol stores the length, to distinguish padding from real zero bytes.
        padded = np.zeros((len(strings), (self.lengths.max() + 15) // 8 * 8), np.uint8)
        padded[np.arange(padded.shape[1]) < self.lengths[:, None]] = data
        symbols = padded.view(">u8")
        symbols[:, -1] = self.lengths
        order = multikey_quicksort(symbols)

        padded = padded[order]
        lengths = self.lengths[order]
        is_mismatch = padded[1:] != padded[:-1]
        is_mismatch[:, -1] = True
        self._shared = np.minimum(
            is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        self._end_lengths = lengths[0], lengths[-1]
        self._ranks = np.argsort(order)

    def prefix_classes(self, length: int) -> np.ndarray:
        """Return a class id per string. Strings share an id if and only if their first ``length`` bytes match."""
        return np.concatenate(([0], np.cumsum(self._shared < length)))[self._ranks]

    def shared_with_ends(self) -> np.ndarray:
        """Return each string's LCP length with the first or last string in sort order, whichever is greater."""
        lcp_with_first = np.minimum.accumulate(
            np.append(self._end_lengths[0], self._shared)
        )
        lcp_with_last = np.minimum.accumulate(
            np.append(self._end_lengths[1], self._shared[::-1])
        )[::-1]
        return np.maximum(lcp_with_first, lcp_with_last)[self._ranks]
