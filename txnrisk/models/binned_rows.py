"""Binned training data cached on the executors, and histogram aggregation for gradient boosting.

Features are grouped into *bundles*, whose bin indices are packed into one mixed-radix *code*. Each pass aggregates
only the rows in the requested nodes, once per bundle. A feature's histogram is then obtained by summing over the
other features in its bundle.

Every pass sends all rows to Python, so each block of rows is cached as separate columns. These are small enough to
be transferred without large buffers and are processed as they arrive.
"""

import json
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.models.short_tasks import avoid_pauses
from txnrisk.models.training_rows import MIN_PARTITION_ROWS, class_counts
from txnrisk.schema import DataError
from txnrisk.sources import files

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, bin edges are quantiles of a sample of about this many rows. All rows are then binned and aggregated.
BIN_EDGE_SAMPLE_ROWS = 10_000

# A bin edge below all realistic values, which lets a split isolate missing values.
MIN_BIN_EDGE = -5e299

# Gradients and Hessians are rounded to multiples of this, so histogram sums are exact regardless of partitioning.
RESOLUTION = 2.0**-24

# Training runs thousands of passes, so each uses one task per core unless tasks would exceed this many rows.
MAX_TASK_ROWS = 1_000_000

# Tasks apply pending trees to the cached margins on the fly. Margins are materialised again after this many trees.
MAX_PENDING_TREES = 5

# Maximum number of partial sums merged by one task or by the driver.
FAN_IN = 24

# Maximum number of codes per bundle, so that its histograms for one tree level fit in the CPU cache.
MAX_BUNDLE_CODES = 1_200

# Maximum number of binned rows per shuffled pack, and the number of packs per cached block.
PACK_ROWS, PACKS_PER_BLOCK = 500, 240

# Rows sampled from a block are buffered across trees and aggregated once the buffer reaches this size.
ROWS_AT_ONCE = 60_000

# For this many tree levels, evaluating each split on all rows is cheaper than selecting the node's rows first.
LEVELS_AT_ONCE = 4

PACKED_BLOCK_SCHEMA = "codes binary, labels binary, keys binary"

# Spark local property that tells tasks which nodes to aggregate, so all passes for a tree can reuse the same RDD.
NODES_PROPERTY = "txnrisk.nodes"

# Maps labels and margins to the gradient and Hessian of the loss, before class weighting.
Derivatives = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Split condition (bundle, modulus, start, width): a row goes left if code % modulus is in [start, start + width).
Test = tuple[int, int, int, int]

# Each node's split condition and child indices, or None for a leaf. The root is at index 0.
Routes = list[tuple[Test, int, int] | None]

# One array of row codes per bundle.
Codes = Sequence[np.ndarray]

# A block of rows: (margins, labels, hashed ids, codes).
Block = tuple[np.ndarray, np.ndarray, np.ndarray, Codes]


class Bins(NamedTuple):
    """Feature bins: bin 0 holds NaN and bin k values up to the k-th edge. *Cells* index the bins of all features."""

    limits: list[np.ndarray]
    sizes: np.ndarray
    # Each bundle maps feature indices to bin counts, most significant digit first.
    bundles: list[dict[int, int]]

    @classmethod
    def of(cls, sample: np.ndarray, weights: np.ndarray, n_bins: int) -> Self:
        bin_edges = [
            np.union1d(_compute_bin_edges(values, weights, n_bins), MIN_BIN_EDGE)
            for values in sample.T
        ]
        sizes = [len(edges) + 2 for edges in bin_edges]
        return cls(bin_edges, np.array(sizes), _bundle_features(sizes))

    @property
    def starts(self) -> np.ndarray:
        """The offset of each feature's first cell, followed by the total number of cells."""
        return np.append(0, self.sizes.cumsum())

    def test(self, feature: int, first_bin: int, last_bin: int) -> Test:
        """Return the split condition that sends a feature's bins ``first_bin`` to ``last_bin`` (inclusive) left."""
        bundle_index, bundle = next(
            (index, bundle)
            for index, bundle in enumerate(self.bundles)
            if feature in bundle
        )
        stride = math.prod(list(bundle.values())[list(bundle).index(feature) + 1 :])
        return (
            bundle_index,
            stride * bundle[feature],
            stride * first_bin,
            stride * (last_bin + 1 - first_bin),
        )


class BinnedRows:
    """The binned output of ``prepare_training_examples``, with a margin per row that starts at 0.

    NaN is treated as missing and class weights are balanced. When used as a context manager, it releases its
    cached data and checkpoints on exit.
    """

    def __init__(self, examples: DataFrame, n_bins: int, seed: int):
        self._spark = examples.sparkSession
        n_legitimate, n_fraud = class_counts(examples)
        if n_unlabelled := examples.count() - n_legitimate - n_fraud:
            raise DataError(
                f"{n_unlabelled} training rows have a label other than 0 or 1"
            )
        self.fraud_weight = n_legitimate / n_fraud
        n_rows = n_legitimate + n_fraud
        columns = (
            vector_to_array("features"),
            F.col("is_fraud") == 1,
            F.xxhash64("transaction_id"),
        )
        rows = examples.select(*columns).toDF("values", "label", "key")
        sample = rows.sample(
            fraction=min(1.0, max(BIN_EDGE_SAMPLE_ROWS, n_bins**2) / n_rows), seed=seed
        )
        values, labels, _ = sample.toArrow().columns
        self.bins = Bins.of(
            _matrix(values.combine_chunks()),
            np.where(labels, self.fraud_weight, 1.0),
            n_bins,
        )

        n_cores = self._spark.sparkContext.defaultParallelism
        n_tasks = min(
            math.ceil(n_rows / MIN_PARTITION_ROWS),
            n_cores * math.ceil(n_rows / MAX_TASK_ROWS / n_cores),
        )
        code_type = np.min_scalar_type(
            max(math.prod(bundle.values()) for bundle in self.bins.bundles)
        )
        pack_fn = partial(_pack_batches, self.bins.limits, self.bins.bundles, code_type)
        packed = rows.mapInArrow(pack_fn, PACKED_BLOCK_SCHEMA).repartition(n_tasks)
        self._columns = _cache_and_checkpoint(
            packed.rdd.mapPartitions(partial(_unpack_columns, code_type))
        )
        self._columns.count()
        self._margins = _cache_and_checkpoint(
            self._columns.mapPartitions(partial(_init_margins, len(self.bins.bundles)))
        )
        self._rows = self._margins.zip(self._columns)
        self._pending = []
        self._replaced = []
        self._n_tasks = self._columns.getNumPartitions()
        self._passes = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for cached_rdd in (*self._replaced, self._margins, self._columns):
            self._release(cached_rdd)

    def histograms(
        self,
        trees: Sequence[tuple[Routes, list[int], int]],
        derivatives: Derivatives,
        row_share: float,
    ) -> np.ndarray:
        """Build node histograms from sampled rows. Each item in ``trees`` is (routes, requested nodes, sampling seed).

        The axes are node, statistic (Hessian of legitimate rows, Hessian of fraud rows, weighted gradient) and
        cell. An extra final cell holds the node's totals.
        """
        if (derivatives, row_share) not in self._passes:
            grad_hess_fn = partial(
                _compute_gradients_and_hessians,
                derivatives,
                self.fraud_weight,
                self._pending,
            )
            histogram_fn = partial(
                _build_histograms,
                row_share,
                grad_hess_fn,
                self.bins.starts.tolist(),
                self.bins.bundles,
            )
            self._passes[derivatives, row_share] = self._parts(histogram_fn)
        sc = self._spark.sparkContext
        sc.setLocalProperty(NODES_PROPERTY, json.dumps(trees, separators=(",", ":")))
        try:
            return self._total(self._passes[derivatives, row_share]).swapaxes(0, 1)
        finally:
            sc.setLocalProperty(NODES_PROPERTY, None)

    def sums_by_leaf(self, routes: Routes, derivatives: Derivatives) -> np.ndarray:
        """Sum the weighted gradients and Hessians of all rows in each leaf, indexed by node."""
        grad_hess_fn = partial(
            _compute_gradients_and_hessians,
            derivatives,
            self.fraud_weight,
            self._pending,
        )
        return self._total(
            self._parts(partial(_sums_by_leaf, routes, grad_hess_fn, self.fraud_weight))
        ).T

    def add(self, routes: Routes, values: Sequence[float]) -> None:
        """Add each row's leaf value to its margin."""
        self._pending, self._passes = [*self._pending, (routes, np.array(values))], {}
        if len(self._pending) == MAX_PENDING_TREES:
            margins = _cache_and_checkpoint(
                self._rows.mapPartitions(
                    partial(_update_margins, len(self.bins.bundles), self._pending)
                )
            )
            self._replaced.append(self._margins)
            self._margins, self._rows, self._pending = (
                margins,
                margins.zip(self._columns),
                [],
            )

    def _release(self, kept: RDD) -> None:
        if path := kept.unpersist().getCheckpointFile():
            file_system, checkpoint_path = files.resolve_path(self._spark, path)
            file_system.delete(checkpoint_path, True)

    def _parts(self, sums: Callable[[Iterable[Block]], np.ndarray]) -> RDD:
        """Apply ``sums`` to each partition and key the result by partition index."""
        return self._rows.mapPartitionsWithIndex(
            partial(_partial_sums, sums, len(self.bins.bundles))
        )

    def _total(self, parts: RDD) -> np.ndarray:
        """Tree-aggregate ``parts`` per statistic, in a deterministic order that does not depend on the cluster."""
        n_partitions = self._n_tasks
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            parts = parts.groupBy(
                lambda part: part[0] // FAN_IN, n_partitions
            ).mapValues(_sum_in_partition_order)
        total = _sum_in_partition_order(parts.collect())
        # This pass materialised the latest margins, so the RDDs they were derived from can be released.
        while self._replaced:
            self._release(self._replaced.pop())
        return total


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return up to ``n_bins - 1`` weighted quantile edges, placed at midpoints between adjacent distinct values."""
    is_present = ~np.isnan(values)
    distinct, inverse = np.unique(
        np.nan_to_num(values[is_present]), return_inverse=True
    )
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= n_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights[is_present]).cumsum()
    ranks = np.arange(1, n_bins)
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2,
        cum_weights[-1] * ranks / n_bins,
        side="right",
    )
    # If a heavily weighted value spans several quantiles, shift the later edges to the following values.
    edge_indices = np.maximum.accumulate(nearest - ranks) + ranks
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def _matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _bundle_features(sizes: Sequence[int]) -> list[dict[int, int]]:
    """Pack features into bundles using first-fit decreasing by bin count."""
    bundles = []
    for feature, size in sorted(enumerate(sizes), key=lambda pair: -pair[1]):
        target = next(
            (
                bundle
                for bundle in bundles
                if math.prod(bundle.values()) * size <= MAX_BUNDLE_CODES
            ),
            None,
        )
        if target is None:
            bundles.append(target := {})
        target[feature] = size
    return bundles


def _pack_batches(
    limits, bundles, code_type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for values, labels, keys in (batch.columns for batch in batches if len(batch)):
        columns = np.ascontiguousarray(_matrix(values).T)
        bins = [
            np.where(np.isnan(column), 0, 1 + edges.searchsorted(column))
            for edges, column in zip(limits, columns)
        ]
        codes = [
            np.ravel_multi_index(
                [bins[feature] for feature in bundle], [*bundle.values()]
            )
            for bundle in bundles
        ]
        arrays = {
            "codes": np.array(codes, code_type),
            "labels": np.asarray(labels, bool),
            "keys": keys.to_numpy(),
        }
        packs = {
            name: np.split(array, range(PACK_ROWS, len(keys), PACK_ROWS), -1)
            for name, array in arrays.items()
        }
        yield pa.record_batch(
            {
                name: [pack.tobytes() for pack in column_packs]
                for name, column_packs in packs.items()
            }
        )


def _unpack_columns(
    code_type: np.dtype, packed: Iterable[tuple[bytes, bytes, bytes]]
) -> Iterator[np.ndarray]:
    """Yield each block's columns in order: labels, hashed ids, then the codes of each bundle."""
    for packs in batched(packed, PACKS_PER_BLOCK):
        arrays = (
            map(np.frombuffer, pack, (code_type, bool, np.uint64)) for pack in packs
        )
        *labels_and_keys, codes = _concat_parts(
            [
                (labels, keys, codes.reshape(-1, len(keys)))
                for codes, labels, keys in arrays
            ]
        )
        yield from (*labels_and_keys, *codes)


def _concat_parts(parts: Sequence[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*parts))


def _iter_blocks(
    n_bundles: int, pairs: Iterable[tuple[np.ndarray | None, np.ndarray]]
) -> Iterator[Block]:
    """Reassemble blocks from zipped columns. Labels are paired with margins, and all other columns with None."""
    for (margins, labels), (_, keys), *codes in batched(pairs, 2 + n_bundles):
        yield margins, labels, keys, [column for _, column in codes]


def _init_margins(
    n_bundles: int, columns: Iterable[np.ndarray]
) -> Iterator[np.ndarray | None]:
    for labels, *other_columns in batched(columns, 2 + n_bundles):
        yield from (np.zeros(len(labels)), *[None] * len(other_columns))


def _update_margins(
    n_bundles: int, trees, pairs: Iterable[tuple]
) -> Iterator[np.ndarray | None]:
    avoid_pauses()
    for margins, _, _, codes in _iter_blocks(n_bundles, pairs):
        yield from (
            _add_tree_predictions(codes, margins, trees),
            *[None] * (1 + n_bundles),
        )


def _cache_and_checkpoint(blocks: RDD) -> RDD:
    """Mark ``blocks`` to be cached and checkpointed by the first job that reads them.

    Elements are cached uncompressed with a batch size of 1, so passes need not decompress or reserialise them to zip.
    """
    cached_rdd = blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    cached_rdd.checkpoint()
    return cached_rdd


def _partial_sums(
    sums: Callable[[Iterable[Block]], np.ndarray], n_bundles: int, number: int, pairs
) -> list[tuple]:
    avoid_pauses()
    return [(number, _downcast_sums(sums(_iter_blocks(n_bundles, pairs))))]


def _downcast_sums(sums: np.ndarray) -> list[np.ndarray]:
    """Return one array per statistic, downcast to uint16 where lossless to cut its transfer size to a quarter."""
    counts = sums.clip(0, 2**16 - 1).astype(np.uint16)
    return [
        downcast if np.array_equal(downcast, original) else original
        for downcast, original in zip(counts, sums)
    ]


def _sum_in_partition_order(
    parts: Iterable[tuple[int, Sequence[np.ndarray]]],
) -> np.ndarray:
    return np.array(
        [
            sum(statistic, np.float64(0))
            for statistic in zip(*(sums for _, sums in sorted(parts)))
        ]
    )


def _find_leaf_nodes(
    codes: Codes, routes: Routes, root: int = 0, row_indices: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf of every row, or only of ``row_indices``, starting the traversal at node ``root``."""
    leaves = np.empty(
        len(codes[0] if row_indices is None else row_indices),
        np.min_scalar_type(len(routes)),
    )
    frontier = []
    leaves[:] = _traverse_levels(
        codes, routes, leaves.dtype.type(root), row_indices, LEVELS_AT_ONCE, frontier
    )
    for node in frontier:
        if len(node_rows := np.flatnonzero(leaves == node)):
            leaves[node_rows] = _find_leaf_nodes(
                codes,
                routes,
                node,
                node_rows if row_indices is None else row_indices.take(node_rows),
            )
    return leaves


def _traverse_levels(
    codes, routes, node, row_indices, n_levels, frontier
) -> np.ndarray | np.unsignedinteger:
    """Return the node each row reaches within ``n_levels`` of ``node``. Append unexpanded splits to ``frontier``."""
    if not routes[node]:
        return node
    if not n_levels:
        frontier.append(node)
        return node
    (bundle, modulus, start, width), *children = routes[node]
    left, right = [
        _traverse_levels(
            codes, routes, type(node)(child), row_indices, n_levels - 1, frontier
        )
        for child in children
    ]
    bundle_codes = (
        codes[bundle] if row_indices is None else codes[bundle].take(row_indices)
    )
    # Relies on unsigned wraparound. NumPy runs this arithmetic many times faster than ``%`` and ``where``.
    goes_right = bundle_codes - bundle_codes // modulus * modulus - start >= width
    return left + goes_right.view(np.uint8) * np.subtract(right, left)


def _add_tree_predictions(
    codes: Codes, margins: np.ndarray, trees: Sequence[tuple[Routes, np.ndarray]]
) -> np.ndarray:
    return sum(
        (values.take(_find_leaf_nodes(codes, routes)) for routes, values in trees),
        margins,
    )


def _compute_gradients_and_hessians(
    derivatives, fraud_weight, pending, codes, labels, margins
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's class-weighted gradient and unweighted Hessian after applying the pending trees."""
    gradient, hessian = derivatives(
        labels, _add_tree_predictions(codes, margins, pending)
    )
    return np.where(labels, fraud_weight * gradient, gradient), hessian


def _sample_node_rows(trees, row_share, blocks) -> Iterator[tuple]:
    """Yield sampled rows of the requested nodes in bounded batches of (codes, labels, margins, node slots)."""
    n_slots, slot_maps = 0, []
    for routes, nodes, _ in trees:
        slot_maps.append(np.full(len(routes), -1, np.intp))
        slot_maps[-1][nodes] = np.arange(n_slots, n_slots := n_slots + len(nodes))
    for margins, labels, keys, codes in blocks:
        buffer = []
        for (routes, _, seed), node_to_slot in zip(trees, slot_maps):
            slots = node_to_slot.take(_find_leaf_nodes(codes, routes))
            is_sampled = keys * np.uint64(seed | 1) >> np.uint64(32) < math.ceil(
                row_share * 2**32
            )
            row_indices = np.flatnonzero(is_sampled & (slots >= 0))
            buffer.append((row_indices, slots.take(row_indices)))
            if (
                node_to_slot is slot_maps[-1]
                or sum(len(row_indices) for row_indices, _ in buffer) >= ROWS_AT_ONCE
            ):
                (row_indices, slots), buffer = _concat_parts(buffer), []
                yield [column.take(row_indices) for column in codes], labels.take(
                    row_indices
                ), margins.take(row_indices), slots


def _build_histograms(row_share, terms, starts, bundles, blocks) -> np.ndarray:
    trees = json.loads(TaskContext.get().getLocalProperty(NODES_PROPERTY))
    n_slots = sum(len(nodes) for _, nodes, _ in trees)
    n_codes = [math.prod(bundle.values()) for bundle in bundles]
    # Pack the Hessian and gradient into a complex number to accumulate both at once. Each class is summed separately.
    sums = np.zeros((2 * n_slots, starts[-1] + 1), complex)
    joint_hist = np.empty((2 * n_slots, max(n_codes)), complex)
    for codes, is_fraud, margins, slots in _sample_node_rows(trees, row_share, blocks):
        gradient, hessian = terms(codes, is_fraud, margins)
        packed_stats = (
            np.rint(hessian / RESOLUTION) + 1j * np.rint(gradient / RESOLUTION)
        ) * RESOLUTION
        groups = 2 * slots + is_fraud
        np.add.at(sums[:, -1], groups, packed_stats)
        offsets = groups * joint_hist.shape[1]
        flat_indices = np.empty_like(groups)
        for bundle_codes, bundle, n_bundle_codes in zip(codes, bundles, n_codes):
            (bundle_hist := joint_hist[:, :n_bundle_codes]).fill(0)
            np.add.at(
                joint_hist.ravel(),
                np.add(offsets, bundle_codes, out=flat_indices),
                packed_stats,
            )
            *leading_features, last_feature = bundle
            for feature in leading_features:
                bundle_hist = bundle_hist.reshape(len(sums), bundle[feature], -1)
                sums[:, starts[feature] : starts[feature + 1]] += np.einsum(
                    "gbc->gb", bundle_hist
                )
                bundle_hist = np.einsum("gbc->gc", bundle_hist.view(float)).view(
                    complex
                )
            sums[:, starts[last_feature] : starts[last_feature + 1]] += bundle_hist
    legitimate, fraud = sums.reshape(n_slots, 2, -1).swapaxes(0, 1)
    return np.stack([legitimate.real, fraud.real, legitimate.imag + fraud.imag])


def _sums_by_leaf(routes, terms, fraud_weight, blocks) -> np.ndarray:
    sums = np.zeros((2, len(routes)))
    for margins, labels, _, codes in blocks:
        (gradient, hessian), leaves = terms(codes, labels, margins), _find_leaf_nodes(
            codes, routes
        )
        weighted_stats = gradient, np.where(labels, fraud_weight * hessian, hessian)
        sums += [
            np.bincount(leaves, values, sums.shape[1]) for values in weighted_stats
        ]
    return sums
