"""An R-tree of count vectors for exact Jaccard similarity search (Zhang et al., 2017).

Tokens are hashed into groups, and each set is represented as a point of per-group token counts. For two sets, the
sum of the element-wise minima is an upper bound on the intersection size, and the sum of the maxima is a lower bound
on the union size. Computing these sums against a bounding box's corners bounds the similarity of every point in it.
"""

from typing import NamedTuple

import numpy as np

from txnrisk.llm.shingle_sets import ShingleSets, splitmix64

N_GROUPS = 256

# A power of two, so that bulk loading by recursive bisection fills nodes completely.
FAN_OUT = 16


def count_vectors(sets: ShingleSets, n_groups: int = N_GROUPS) -> np.ndarray:
    """Return one row of per-group token counts for each set, using the smallest dtype that fits."""
    groups = (splitmix64(sets.members.astype(np.uint64)) % n_groups).view(np.int64)
    counts = np.bincount(
        sets.owners() * n_groups + groups, minlength=len(sets.sizes) * n_groups
    )
    return counts.astype(np.min_scalar_type(counts.max(initial=0))).reshape(
        -1, n_groups
    )


class _Boxes(NamedTuple):
    """Bounding boxes for one tree level. Box ``i`` covers up to ``FAN_OUT`` children starting at ``i * FAN_OUT``."""

    low: np.ndarray
    high: np.ndarray
    least_size: np.ndarray
    greatest_size: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.low), FAN_OUT)
        return _Boxes(
            *(
                ufunc.reduceat(bounds, starts)
                for bounds, ufunc in zip(self, [np.minimum, np.maximum] * 2)
            )
        )


class CountTree:
    """A packed R-tree that finds candidate sets whose Jaccard similarity to a query may reach ``min_percent``."""

    def __init__(self, points: np.ndarray, min_percent: int):
        self._min_percent = min_percent
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _sort_into_leaf_order(points, sizes, np.arange(len(points)))
        self._points, self._sizes = points[self._order], sizes[self._order]
        self._levels = [_Boxes(self._points, self._points, self._sizes, self._sizes)]
        while len(self._levels[0].low) > FAN_OUT:
            self._levels.insert(0, self._levels[0].parents())

    def search(self, query: np.ndarray, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the indices of points in ``candidate_mask`` whose similarity upper bound meets the threshold."""
        query_size = int(query.sum())
        entries = np.arange(len(self._levels[0].low))
        for boxes, child_boxes in zip(self._levels, self._levels[1:]):
            max_overlap = np.minimum(
                _sum_extrema(np.minimum, boxes.high[entries], query),
                boxes.greatest_size[entries],
            )
            min_union = np.maximum(
                _sum_extrema(np.maximum, boxes.low[entries], query),
                boxes.least_size[entries],
            )
            unpruned = entries[100 * max_overlap >= self._min_percent * min_union]
            children = (unpruned[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            entries = children[children < len(child_boxes.low)]
        entries = entries[candidate_mask[self._order[entries]]]
        max_overlap = _sum_extrema(np.minimum, self._points[entries], query)
        return self._order[
            entries[
                100 * max_overlap
                >= self._min_percent * (query_size + self._sizes[entries] - max_overlap)
            ]
        ]


def _sum_extrema(ufunc: np.ufunc, corners: np.ndarray, query: np.ndarray) -> np.ndarray:
    return ufunc(corners, query).sum(axis=1, dtype=np.uint32).astype(np.int64)


def _sort_into_leaf_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Sort ``indices`` into leaf order by recursively splitting on the widest dimension (set size or a coordinate)."""
    if len(indices) <= FAN_OUT:
        return indices
    widest_axis_values = points[indices, np.ptp(points[indices], axis=0).argmax()]
    sorted_indices = indices[
        np.argsort(max(sizes[indices], widest_axis_values, key=np.ptp), kind="stable")
    ]
    split_index = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _sort_into_leaf_order(points, sizes, sorted_indices[:split_index]),
            _sort_into_leaf_order(points, sizes, sorted_indices[split_index:]),
        ]
    )
