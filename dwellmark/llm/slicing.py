"""Nearest-neighbour search in a codebook by slicing and bitmask intersection (Nene and Nayar, 1997).

Entries are sorted by coordinate in each dimension, and each sorted position stores a prefix mask of the entries
before it. The entries within a radius of a point's coordinate are the difference of two prefix masks, and the AND
across all dimensions gives the entries in a hypercube around the point. Distances are computed only for these
candidates.
"""

import numpy as np

_MASK_BITS = 64


class SlicedCodebook:
    """Exact nearest-neighbour search over ``entries``, the rows of an integer matrix."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        self._norms = np.square(entries).sum(axis=1)
        order = np.argsort(entries.T, axis=1)
        self._coordinates = np.take_along_axis(entries.T, order, axis=1)

        entry_ids = np.arange(len(entries), dtype=np.uint64)
        entry_masks = np.zeros(
            (len(entries), -(-len(entries) // _MASK_BITS)), np.uint64
        )
        entry_masks[entry_ids, entry_ids // _MASK_BITS] = (
            np.uint64(1) << entry_ids % _MASK_BITS
        )
        self._prefix_masks = np.pad(
            np.bitwise_or.accumulate(entry_masks[order], axis=1),
            ((0, 0), (1, 0), (0, 0)),
        )

        # The median Chebyshev nearest-neighbour distance gives a typical point one or two candidates.
        neighbour_distances = [
            np.sort(np.abs(entries - entry).max(axis=1))[:2].max() for entry in entries
        ]
        self._initial_radius = int(np.median(neighbour_distances))

    def candidates(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmask for each point, marking the entries within its radius in every dimension."""
        masks = np.tile(self._prefix_masks[0, -1], (len(points), 1))
        for values, coordinates, prefix_masks in zip(
            points.T, self._coordinates, self._prefix_masks
        ):
            lower = coordinates.searchsorted(values - radii)
            upper = coordinates.searchsorted(values + radii, "right")
            masks &= prefix_masks.take(upper, axis=0) ^ prefix_masks.take(lower, axis=0)
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest entry and its squared distance. Ties go to the lowest index.

        If a hypercube is empty, its radius grows by a third. Otherwise it grows to the distance of the best
        candidate, since no entry beyond that radius can be as close.
        """
        indexes, distances = np.empty((2, len(points)), np.int64)
        pending = np.arange(len(points))
        radii = np.full(len(points), self._initial_radius)
        while len(pending):
            masks = self.candidates(points[pending], radii)
            has_candidates = masks.any(axis=1)
            next_radii = radii + radii // 3 + 1
            rows = pending[has_candidates]
            indexes[rows], distances[rows] = self._best_candidates(
                points[rows], masks[has_candidates]
            )
            next_radii[has_candidates] = np.sqrt(distances[rows]).astype(np.int64) + 1
            pending = pending[next_radii > radii]
            radii = next_radii[next_radii > radii]
        return indexes, distances

    def _best_candidates(
        self, points: np.ndarray, masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the nearest entry in each point's mask and its squared distance."""
        norms = np.square(points).sum(axis=1)
        # Floating-point products are faster, and exact as long as every sum fits in the mantissa.
        bound = 3 * max(norms.max(initial=0), self._norms.max())
        dtype = (
            np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else np.int64
        )
        points = points.astype(dtype)
        scaled_entries = -2 * self._entries.astype(dtype)
        is_candidate = np.unpackbits(
            np.ascontiguousarray(masks.view(np.uint8).T), axis=0, bitorder="little"
        ).view(bool)
        partial_dists = np.full((len(scaled_entries), len(points)), bound + 1, dtype)
        for index in np.flatnonzero(is_candidate.any(axis=1)):
            rows = np.flatnonzero(is_candidate[index])
            partial_dists[index][rows] = points.take(rows, axis=0) @ scaled_entries[
                index
            ] + dtype(self._norms[index])
        min_partial_dists = partial_dists.min(axis=0)
        return (partial_dists == min_partial_dists).argmax(
            axis=0
        ), norms + min_partial_dists.astype(np.int64)
