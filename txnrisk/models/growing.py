"""Histogram-based split finding over ``BinnedRows``, with one pass over the data per tree level.

Only the smaller child of a split is aggregated. Its sibling's histogram is derived by subtraction from the parent's.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np

from txnrisk.models.binned_rows import BinnedRows, Derivatives, Routes

# Maximum number of nodes aggregated per pass. Bounds the task result size regardless of tree depth.
MAX_NODES_PER_PASS = 64

# Gain per unit of weight below this value is treated as rounding error.
MIN_GAIN = 1e-12


class Split(NamedTuple):
    """A split that sends values up to ``limit`` (bins 1 to ``last_bin``) to the left child."""

    feature: int
    last_bin: int
    limit: float
    missing_left: bool
    gain: float


class Node(NamedTuple):
    """Sums over a node's sampled rows: Hessian (``size``), class-weighted Hessian (``weight``) and ``gradient``."""

    size: float
    weight: float
    gradient: float
    split: Split | None = None

    @property
    def step(self) -> float:
        return -self.gradient / self.weight if self.weight else 0.0


# Nodes keyed by node number, parents first. The root is 1, and node k has children 2k and 2k + 1.
Tree = dict[int, Node]


@dataclass
class TreeGrower:
    """Grows trees by maximizing split gain ``gradient ** 2 / weight``. Samples rows per tree and features per node."""

    rows: BinnedRows
    derivatives: Derivatives
    depth: int
    row_share: float
    column_share: float
    seed: int
    min_size: float = 0
    min_weight: float = 0

    def __post_init__(self):
        self._sizes, self._starts = self.rows.bins.sizes, self.rows.bins.starts
        self._features = np.repeat(np.arange(len(self._sizes)), self._sizes)
        self._bins = np.arange(self._starts[-1]) - self._starts[self._features]
        self._has_limit = (self._bins > 0) & (
            self._bins < self._sizes[self._features] - 1
        )

    def grow(self, tree_numbers: Iterable[int]) -> list[Tree]:
        """Grow trees from the rows' current margins. Each tree's number seeds its row and feature sampling."""
        trees = {tree_no: {1: Node(0, 0, 0)} for tree_no in tree_numbers}
        pending = [(tree_no, 1, None) for tree_no in trees]
        while pending:
            batch = sorted(pending[-MAX_NODES_PER_PASS:], key=lambda entry: entry[:2])
            del pending[-MAX_NODES_PER_PASS:]
            for (tree_no, node_no, parent_sums), sums in zip(
                batch, self._running_sums(trees, batch)
            ):
                sums_by_node = (
                    {node_no: sums}
                    if parent_sums is None
                    else {node_no: sums, node_no ^ 1: parent_sums - sums}
                )
                for current_node_no, node_sums in sums_by_node.items():
                    if smaller_child := self._divide(
                        trees[tree_no], tree_no, current_node_no, node_sums
                    ):
                        pending.append((tree_no, smaller_child, node_sums))
        return list(trees.values())

    def routes(self, tree: Tree) -> Routes:
        """Convert ``tree`` to the routing table used by tasks, which identify nodes by their position in ``tree``."""
        node_indices = {node_no: idx for idx, node_no in enumerate(tree)}
        routes = [None] * len(tree)
        for node_no, (*_, split) in tree.items():
            if split:
                condition = self.rows.bins.test(
                    split.feature, 0 if split.missing_left else 1, split.last_bin
                )
                routes[node_indices[node_no]] = (
                    condition,
                    node_indices[2 * node_no],
                    node_indices[2 * node_no + 1],
                )
        return routes

    def _random(self, tree_no: int, node_no: int = 0) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, tree_no, node_no])

    def _running_sums(self, trees: dict[int, Tree], batch: list[tuple]) -> np.ndarray:
        """Return the histograms of the nodes in ``batch``, as cumulative sums over each feature's bins."""
        requests = []
        for tree_no, entries in groupby(batch, key=lambda entry: entry[0]):
            node_indices = {node_no: idx for idx, node_no in enumerate(trees[tree_no])}
            sample_seed = int(self._random(tree_no).integers(2**64, dtype=np.uint64))
            requests.append(
                (
                    self.routes(trees[tree_no]),
                    [node_indices[node_no] for _, node_no, _ in entries],
                    sample_seed,
                )
            )
        sums = self.rows.histograms(requests, self.derivatives, self.row_share)
        # A feature's last bin is never a split candidate, so the cumulative sums can reset to 0 there.
        sums[..., self._starts[1:] - 1] -= sums[..., -1:]
        return sums.cumsum(axis=-1)

    def _node(self, sums: np.ndarray) -> Node:
        legitimate_hessian, fraud_hessian, gradient = sums
        return Node(
            legitimate_hessian + fraud_hessian,
            legitimate_hessian + self.rows.fraud_weight * fraud_hessian,
            gradient,
        )

    def _divide(
        self, tree: Tree, tree_no: int, node_no: int, sums: np.ndarray
    ) -> int | None:
        """Add a node and its best split, if any, to ``tree``. Return the smaller child's number if the children can be split."""
        total, cumulative = sums[:, -1:], sums[:, :-1]
        node = tree[node_no] = self._node(total[:, 0].tolist())
        if not self.depth or node.weight <= 0:
            return None
        n_features = len(self._sizes)
        is_sampled = self._random(tree_no, node_no).permutation(n_features) < math.ceil(
            self.column_share * n_features
        )
        candidates = np.flatnonzero(self._has_limit & is_sampled[self._features])
        left_sums = cumulative.take(candidates, axis=1)
        missing_sums = cumulative.take(self._starts[:-1], axis=1)
        if missing_sums.any():
            left_sums = np.hstack(
                [
                    left_sums,
                    left_sums - missing_sums.take(self._features[candidates], axis=1),
                ]
            )

        gains = -node.gradient**2 / node.weight
        for size, weight, gradient, _ in map(
            self._node, (left_sums, total - left_sums)
        ):
            is_valid = (
                (weight > 0) & (weight >= self.min_weight) & (size >= self.min_size)
            )
            gains = gains + np.divide(
                gradient**2, weight, out=np.full(len(weight), -np.inf), where=is_valid
            )
        best_idx = int(gains.argmax())
        if not gains[best_idx] > MIN_GAIN * node.weight:
            return None

        best_candidate = candidates[best_idx % len(candidates)]
        feature = int(self._features[best_candidate])
        last_bin = int(self._bins[best_candidate])
        threshold = float(self.rows.bins.limits[feature][last_bin - 1])
        tree[node_no] = node._replace(
            split=Split(
                feature,
                last_bin,
                threshold,
                best_idx < len(candidates),
                float(gains[best_idx]),
            )
        )
        left = tree[2 * node_no] = self._node(left_sums[:, best_idx].tolist())
        right = tree[2 * node_no + 1] = self._node(
            (total[:, 0] - left_sums[:, best_idx]).tolist()
        )
        return (
            2 * node_no + (right.size < left.size)
            if node_no.bit_length() < self.depth
            else None
        )
