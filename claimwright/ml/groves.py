"""Random forests for hyperparameter search, trained in shared passes and evaluated at many sizes.

The algorithm follows Spark ML's random forest: Poisson bootstrapping, binned features and weighted
Gini impurity. Unlike a fitted Spark ML model, a forest can be truncated to any depth and number of
trees after training, so one forest covers all candidates that differ only in those two settings.

Trees are trained and stored in groups of `TREES_PER_GROVE`, called groves. Without a depth limit,
tree size grows with the number of claims, so a potentially large forest is stored in the shared
directory, where tasks write and read it one grove at a time. On large datasets, shared passes train
only the upper levels. The claims are then shuffled into one partition per branch below those.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.errors import DataQualityError
from claimwright.ml.binning import MAX_BINS, NO_FOLD, PIECE_ROWS, Bins, Block
from claimwright.ml.examples import SEED
from claimwright.ml.grove_files import GroveFiles
from claimwright.ml.passes import CACHE_INTERVAL, TrainingSet
from claimwright.ml.scoring import (
    build_importance_table,
    map_feature_batches,
    with_prediction,
)
from claimwright.ml.tallies import Tally, combined
from claimwright.schemas import FEATURES
from claimwright.sources import filesystem

if TYPE_CHECKING:
    from claimwright.ml.mllib import ForestSettings

TREES_PER_GROVE = 10
# Wider levels are processed in several passes to bound the histogram size per pass.
NODES_PER_PASS = 4_096
# Splits are selected in batches of this many nodes so that their histograms fit in the CPU cache.
NODES_PER_SPLIT_BATCH = 512
TRAVERSAL_BATCH_ROWS = 4_096
# Up to this depth, recomputing a claim's node IDs is cheaper than caching them between passes.
SHALLOW_DEPTH = 10
# Forests whose worst-case size is within this limit are kept in memory and broadcast. Larger ones
# are stored in files.
MAX_IN_MEMORY_BYTES = 32 * 1024**2
# A file-backed grove is trained in one task if the data is at most this fraction of a task's load.
MAX_LOCAL_LOAD = 0.5
# For larger datasets, each task trains a branch holding about this fraction of a task's load.
TARGET_BRANCH_LOAD = 0.1
# Maximum forest data held by one process at a time. A single grove exceeding it raises an error.
MAX_FOREST_BYTES = 1024**3
# A claim's bootstrap count is the number of CDF thresholds that its 32-bit random value exceeds.
POISSON_PMF = [1 / (math.e * math.factorial(k)) for k in range(9)]
POISSON_CDF_THRESHOLDS = (np.cumsum(POISSON_PMF) * 2**32).astype(np.uint32)

# A claim is routed to node `left`, or to `left + 1` if its value exceeds the threshold `cut`. A
# leaf points to itself. `denial` is the weighted fraction of denied claims in a node. Values and
# thresholds are bin indices during training and raw feature values in a fitted model.
NODE_FIELDS = [
    ("feature", "i1"),
    ("depth", "i1"),
    ("left", "i4"),
    ("denial", "f4"),
    ("gain", "f4"),
]
TRAINING_NODE_DTYPE = np.dtype([*NODE_FIELDS, ("cut", "u1")])
MODEL_NODE_DTYPE = np.dtype([*NODE_FIELDS, ("cut", "f8")])

Nodes = np.ndarray | Mapping[str, np.ndarray]


class BootstrapSample(NamedTuple):
    """One tree's sampled claims not yet in a final leaf: row index, node ID and bootstrap count."""

    rows: np.ndarray
    at: np.ndarray
    draws: np.ndarray

    def where(self, mask: np.ndarray) -> BootstrapSample:
        if mask.all():
            return self
        indices = np.flatnonzero(mask)
        return BootstrapSample(*(values.take(indices) for values in self))


def _create_leaves(
    first_node: int, depth: np.ndarray, denial_rate: np.ndarray | float
) -> np.ndarray:
    leaves = np.zeros(len(depth), TRAINING_NODE_DTYPE)
    leaves["cut"], leaves["left"] = MAX_BINS, first_node + np.arange(len(depth))
    leaves["depth"], leaves["denial"] = depth, denial_rate
    return leaves


def _get_routing_arrays(nodes: np.ndarray) -> Nodes:
    """Return the fields `_descend_one_level` reads as contiguous arrays, to avoid repeat copies."""
    return {
        name: np.ascontiguousarray(nodes[name]) for name in ("feature", "cut", "left")
    }


def _index_dtype(values: np.ndarray) -> type:
    return np.int32 if values.size < 2**31 else np.int64


def _descend_one_level(
    nodes: Nodes, node_ids: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return each claim's next node after `node_ids`, given a features-by-claims matrix."""
    node_ids = node_ids.astype(np.intp, copy=False)
    offsets = np.multiply(
        nodes["feature"].take(node_ids), values.shape[1], dtype=_index_dtype(values)
    )
    flat_indices = offsets + rows
    return nodes["left"].take(node_ids) + (
        values.take(flat_indices) > nodes["cut"].take(node_ids)
    )


def _descend_levels(
    nodes: Nodes,
    node_ids: np.ndarray,
    rows: np.ndarray,
    values: np.ndarray,
    levels: int,
) -> np.ndarray:
    """Descend several levels, periodically excluding claims that have already reached a leaf."""
    for _ in range(min(levels, 5)):
        previous_ids = node_ids
        node_ids = _descend_one_level(nodes, node_ids, rows, values)
    if levels > 5 and len(active := np.flatnonzero(node_ids != previous_ids)):
        node_ids[active] = _descend_levels(
            nodes, node_ids.take(active), rows.take(active), values, levels - 5
        )
    return node_ids


def _predict_probabilities(
    groves: Iterable[np.ndarray], sizes: Sequence[tuple[int, float]], values: np.ndarray
) -> np.ndarray:
    """Predict denial probabilities with the forest truncated to each (trees, depth) in `sizes`."""
    votes = np.zeros((len(sizes), values.shape[1]))
    by_depth = sorted(zip(sizes, votes), key=lambda pair: pair[0][1])
    for grove_id, nodes in enumerate(groves):
        routing = _get_routing_arrays(nodes)
        denial_rates = nodes["denial"].copy()
        grove_depth = int(nodes["depth"][-1])
        for start in range(0, values.shape[1], TRAVERSAL_BATCH_ROWS):
            batch_slice = slice(start, start + TRAVERSAL_BATCH_ROWS)
            batch = np.ascontiguousarray(values[:, batch_slice])
            depth = 0
            node_ids, rows = np.indices(
                (TREES_PER_GROVE, batch.shape[1]), np.int32
            ).reshape(2, -1)
            for (num_trees, max_depth), candidate_votes in by_depth:
                if (remaining_trees := num_trees - grove_id * TREES_PER_GROVE) > 0:
                    levels = min(max_depth, grove_depth) - depth
                    node_ids = _descend_levels(routing, node_ids, rows, batch, levels)
                    depth = depth + levels
                    leaf_ids = node_ids.reshape(TREES_PER_GROVE, -1)[:remaining_trees]
                    candidate_votes[batch_slice] += denial_rates.take(leaf_ids).sum(
                        axis=0, dtype=float
                    )
    return votes / np.array([[num_trees] for num_trees, _ in sizes])


def _bootstrap_counts(block: Block, salt: np.uint64) -> np.ndarray:
    """Return how many times each claim appears in a tree's bootstrap sample."""
    exceeded = block.draws(salt).astype(np.uint32) > POISSON_CDF_THRESHOLDS[:, None]
    return exceeded.view(np.uint8).sum(axis=0, dtype=np.uint8)


def _build_histograms(
    sample: BootstrapSample, first_node: int, feature_subsets: np.ndarray, block: Block
) -> np.ndarray:
    """Count samples by candidate feature, bin, class and node, starting at `first_node`."""
    num_nodes = np.int32(feature_subsets.shape[1])
    counts = np.zeros((len(feature_subsets), MAX_BINS * 2 * num_nodes), np.int32)
    feature_offsets = feature_subsets * np.intp(len(block.labels))
    for start in range(0, len(sample.rows), PIECE_ROWS):
        rows, node_ids, draws = (
            values[start : start + PIECE_ROWS] for values in sample
        )
        rows = rows.astype(np.intp)
        node_ids = node_ids - np.int32(first_node)
        draws = draws.astype(np.int32)
        cell_ids = block.labels.take(rows) * num_nodes + node_ids
        node_ids = node_ids.astype(np.intp)
        for histogram, offsets in zip(counts, feature_offsets):
            bin_ids = block.bins.take(offsets.take(node_ids) + rows)
            np.add.at(
                histogram, (bin_ids * (2 * num_nodes) + cell_ids).astype(np.intp), draws
            )
    return counts.reshape(-1, MAX_BINS, 2, num_nodes)


def _count_full_tree_nodes(
    nodes: np.ndarray, first_node: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each tree, the node IDs above the level of `first_node` and those on it.

    Each tree is padded to a perfect binary tree by repeating leaves in place of their descendants.
    """
    splits = np.zeros((TREES_PER_GROVE, 0), int)
    level = np.arange(TREES_PER_GROVE)[:, None]
    for _ in range(nodes["depth"][first_node]):
        left = nodes["left"][level]
        splits = np.hstack([splits, level])
        level = np.dstack([left, left + (left != level)]).reshape(TREES_PER_GROVE, -1)
    return splits, level


class HistogramWorker(NamedTuple):
    """Build class histograms and select splits for some of a grove's nodes in one training pass.

    A request holds the lowest node ID that a claim can still be assigned to, the nodes from that ID
    onward, the first node to aggregate, and each node's candidate features. Each tree's
    `BootstrapSample` is kept with its block between passes, unless `is_shallow` is set.
    """

    salts: np.ndarray
    held_out: int
    weights: np.ndarray
    min_leaf: int
    is_shallow: bool

    def samples(self, block: Block) -> Iterator[BootstrapSample]:
        """Yield each tree's bootstrap sample, with all rows assigned to the root."""
        is_train = block.folds != self.held_out
        for root, salt in enumerate(self.salts):
            draws = _bootstrap_counts(block, salt) * is_train.view(np.uint8)
            rows = np.flatnonzero(draws > 0)
            yield BootstrapSample(
                rows.astype("i4"), np.full(len(rows), root, "i4"), draws.take(rows)
            )

    def advance(self, request: tuple, state: list | None, block: Block) -> list | None:
        if self.is_shallow:
            return None
        base_node, nodes, first_node, _ = request
        routing = _get_routing_arrays(nodes)
        new_state = []
        for rows, node_ids, draws in state or self.samples(block):
            node_ids, active = node_ids.copy(), np.flatnonzero(node_ids < first_node)
            while len(active):
                previous_ids = node_ids.take(active)
                node_ids[active] = next_ids = _descend_one_level(
                    routing, previous_ids - base_node, rows.take(active), block.bins
                )
                active = active[(next_ids != previous_ids) & (next_ids < first_node)]
            new_state.append(
                BootstrapSample(rows, node_ids, draws).where(node_ids >= first_node)
            )
        return new_state

    def sums(
        self, request: tuple, state: list | None, block: Block
    ) -> list[np.ndarray]:
        """Build the histograms for all trees. Within a level, each tree's nodes are contiguous."""
        _, nodes, first_node, feature_subsets = request
        counts = np.zeros(
            (len(feature_subsets), MAX_BINS, 2, feature_subsets.shape[1]), np.int64
        )
        if self.is_shallow:
            for root, (splits, level) in enumerate(
                zip(*_count_full_tree_nodes(nodes, first_node))
            ):
                slots = np.flatnonzero(
                    (level >= first_node)
                    & (level < first_node + feature_subsets.shape[1])
                )
                if len(tree_nodes := level[slots] - first_node):
                    level_counts = self._level_counts(
                        self.salts[root], nodes[splits], block
                    )
                    counts[..., tree_nodes] = level_counts[
                        slots, :, feature_subsets[:, tree_nodes]
                    ].transpose(0, 3, 2, 1)
            return [counts]
        for sample in state:
            requested = sample.where(sample.at < first_node + feature_subsets.shape[1])
            if len(requested.rows):
                tree_nodes = slice(
                    requested.at.min() - first_node, requested.at.max() - first_node + 1
                )
                counts[..., tree_nodes] = _build_histograms(
                    requested,
                    first_node + tree_nodes.start,
                    feature_subsets[:, tree_nodes],
                    block,
                )
        return [counts]

    def _level_counts(
        self, salt: np.uint64, splits: np.ndarray, block: Block
    ) -> np.ndarray:
        """Count samples by node, class, feature and bin on the level below a perfect tree."""
        shape = [len(splits) + 1, 2]
        histogram = Tally(block.bundles, math.prod(shape), np.int32)
        for rows, chunk in block.pieces:
            if (is_train := chunk.folds != self.held_out).any():
                node_ids = chunk.nodes_reached(splits["feature"], splits["cut"])
                draws = _bootstrap_counts(chunk, salt) * is_train.view(np.uint8)
                histogram.add(
                    rows,
                    combined([node_ids, chunk.labels], shape),
                    draws.astype(np.int32),
                )
        return histogram.by_feature(len(FEATURES), MAX_BINS).reshape(
            *shape, len(FEATURES), MAX_BINS
        )

    def decide(self, request: tuple, counts: np.ndarray) -> tuple:
        """Select the best split for each node whose impurity can be reduced.

        Returns the node IDs, split features, thresholds, gains and the children's denial rates.
        """
        *_, first_node, feature_subsets = request
        totals = counts[0].sum(axis=0, dtype=counts.dtype)
        splittable = np.flatnonzero(
            totals.all(axis=0) & (totals.sum(axis=0) >= 2 * self.min_leaf)
        )
        totals = totals.take(splittable, axis=-1)
        left = counts.take(splittable, axis=-1)
        for bin_id in range(1, MAX_BINS):
            left[:, bin_id] += left[:, bin_id - 1]
        left = left.reshape(len(counts) * MAX_BINS, 2, -1)
        children = left.astype(np.float32), (totals - left).astype(np.float32)
        is_valid = (
            np.minimum(*(child.sum(axis=1) for child in children)) >= self.min_leaf
        )
        parent_impurity = self._impurity(totals.astype(np.float32))
        gains = (parent_impurity - sum(map(self._impurity, children))) * is_valid
        improved = np.flatnonzero(gains.max(axis=0) > parent_impurity * 1e-6)
        best = gains.argmax(axis=0)[improved]
        split_nodes = splittable[improved]
        weighted_counts = (
            np.hstack([child[best, :, improved] for child in children]).reshape(-1, 2)
            * self.weights.T
        )
        features = feature_subsets[best // MAX_BINS, split_nodes]
        thresholds = (best % MAX_BINS).astype(np.uint8)
        return (
            first_node + split_nodes,
            features,
            thresholds,
            gains[best, improved],
            weighted_counts[:, 0] / weighted_counts.sum(axis=1),
        )

    def _impurity(self, counts: np.ndarray) -> np.ndarray:
        """Return half the Gini impurity times the node weight, for (..., class, node) counts."""
        denied, approved = np.moveaxis(counts * self.weights, -2, 0)
        return denied * approved / (denied + approved + 1e-30)


def _check_forest_size(settings: ForestSettings, num_nodes: int) -> None:
    if num_nodes * TRAINING_NODE_DTYPE.itemsize > MAX_FOREST_BYTES:
        raise DataQualityError(
            f"{settings} grows trees too large to hold; limit max_depth or raise min_leaf"
        )


class Grove:
    """A group of trees, grown breadth-first in a single node array that starts with their roots."""

    def __init__(
        self,
        grove_id: int,
        settings: ForestSettings,
        held_out: int,
        weights: Sequence[float],
    ) -> None:
        self.settings = settings
        self.random = np.random.default_rng([SEED, grove_id])
        salts = self.random.integers(2**64, size=TREES_PER_GROVE, dtype=np.uint64)
        weights = np.array(weights, np.float32)[:, None]
        is_shallow = settings.depth_limit <= SHALLOW_DEPTH
        self.worker = HistogramWorker(
            salts, held_out, weights, settings.min_leaf, is_shallow
        )
        self.nodes = _create_leaves(0, np.zeros(TREES_PER_GROVE), 0.5)
        # The first node ID of each pass so far, followed by that of the next pass.
        self.firsts = [0]

    @property
    def open_nodes(self) -> np.ndarray:
        return self.nodes[self.firsts[-1] :]

    @property
    def is_done(self) -> bool:
        first_node = self.firsts[-1]
        return (
            first_node == len(self.nodes)
            or self.nodes["depth"][first_node] == self.settings.depth_limit
        )

    def request(self) -> tuple:
        base_node = (
            0 if self.worker.is_shallow else self.firsts[-1 - CACHE_INTERVAL :][0]
        )
        return base_node, self.nodes[base_node:], *self._next_nodes(NODES_PER_PASS)

    def _next_nodes(self, max_nodes: int) -> tuple[int, np.ndarray]:
        """Dequeue open nodes from one level; return the first ID and each node's feature subset."""
        first_node = self.firsts[-1]
        depths = self.nodes["depth"][first_node : first_node + max_nodes]
        sort_keys = self.random.random(
            (np.count_nonzero(depths == depths[0]), len(FEATURES))
        )
        feature_subsets = sort_keys.argsort(axis=1)[
            :, : self.settings.features_tried
        ].T.astype(np.uint8)
        self.firsts.append(first_node + len(sort_keys))
        return first_node, feature_subsets

    def absorb(self, parents: np.ndarray, *splits: np.ndarray) -> None:
        """Apply the splits to `parents`. The other nodes in the pass become final leaves."""
        *fields, denial_rates = splits
        for name, values in zip(("feature", "cut", "gain"), fields):
            self.nodes[name][parents] = values
        self.nodes["left"][parents] = len(self.nodes) + 2 * np.arange(len(parents))
        depth = self.nodes["depth"][parents].repeat(2) + 1
        self.nodes = np.concatenate(
            [self.nodes, _create_leaves(len(self.nodes), depth, denial_rates)]
        )
        _check_forest_size(self.settings, len(self.nodes))

    def grow_from(self, block: Block) -> np.ndarray:
        """Train locally on one block of all claims, producing the same nodes as shared passes."""
        samples = list(self.worker.samples(block))
        while not self.is_done and (
            samples := [sample for sample in samples if len(sample.rows)]
        ):
            self.deepen(samples, block)
        return self.nodes

    def deepen(self, samples: list[BootstrapSample], block: Block) -> None:
        """Split a whole level, given all its claims, and advance `samples` in place to the next."""
        level_end = len(self.nodes)
        level = self._next_nodes(level_end)
        split_batches = [
            batch for sample in samples for batch in self._splits(sample, *level, block)
        ]
        self.absorb(*map(np.concatenate, zip(*split_batches)))
        routing = _get_routing_arrays(self.nodes)
        for i, (rows, node_ids, draws) in enumerate(samples):
            node_ids = _descend_one_level(routing, node_ids, rows, block.bins)
            samples[i] = BootstrapSample(rows, node_ids, draws).where(
                node_ids >= level_end
            )

    def _splits(
        self,
        sample: BootstrapSample,
        first_node: int,
        feature_subsets: np.ndarray,
        block: Block,
    ) -> Iterator:
        """Yield the best splits for one tree's nodes on a level, in batches."""
        low = int(sample.at.min())
        high = int(sample.at.max()) + 1
        feature_subsets = feature_subsets[:, low - first_node : high - first_node]
        counts = _build_histograms(sample, low, feature_subsets, block)
        for start in range(0, high - low, NODES_PER_SPLIT_BATCH):
            batch_slice = slice(start, start + NODES_PER_SPLIT_BATCH)
            yield self.worker.decide(
                (low + start, feature_subsets[:, batch_slice]), counts[..., batch_slice]
            )


class Branch(NamedTuple):
    """Adjacent subtrees trained as a separate grove, with the claims assigned to its open nodes.

    `claims` has one row per feature, then a row of labels and a row of bootstrap counts. `at` holds
    each claim's node ID.
    """

    grove: Grove
    claims: np.ndarray
    at: np.ndarray

    def deepened(self, skipped_nodes: int) -> Branch:
        """Grow one more level, first advancing the RNG past `skipped_nodes` in other branches."""
        grove, claims, node_ids = self
        if not len(node_ids):
            return self
        grove.random.bit_generator.advance(skipped_nodes * len(FEATURES))
        samples = [
            BootstrapSample(np.arange(len(node_ids), dtype="i4"), node_ids, claims[-1])
        ]
        grove.deepen(samples, Block(claims[:-2], claims[-2], np.zeros(0), np.zeros(0)))
        return Branch(grove, claims.take(samples[0].rows, axis=1), samples[0].at)


def _partition_into_branches(data: TrainingSet, upper_grove: Grove) -> RDD:
    """Range-partition the sampled claims by open node into branches of similar load."""
    first_node = upper_grove.firsts[-1]
    num_open = len(upper_grove.open_nodes)
    depth = int(upper_grove.nodes["depth"][-1])

    def route_to_open_nodes(block: Block) -> Iterator[BootstrapSample]:
        routing = _get_routing_arrays(upper_grove.nodes)
        for rows, node_ids, draws in upper_grove.worker.samples(block):
            node_ids = (
                _descend_levels(routing, node_ids, rows, block.bins, depth) - first_node
            )
            yield BootstrapSample(rows, node_ids, draws).where(node_ids >= 0)

    def count_rows_per_node(block: Block) -> np.ndarray:
        return sum(
            np.bincount(sample.at, minlength=num_open)
            for sample in route_to_open_nodes(block)
        )

    node_loads = data.total(count_rows_per_node) * (data.task_loads / data.rows)
    target_load = min(
        TARGET_BRANCH_LOAD,
        node_loads.sum() / data.spark.sparkContext.defaultParallelism,
    )
    buckets = (node_loads.cumsum() - node_loads) // target_load
    _, branch_starts, node_to_branch = np.unique(
        buckets, return_index=True, return_inverse=True
    )

    def key_by_branch(block: Block) -> Iterator[tuple[int, tuple]]:
        for sample in route_to_open_nodes(block):
            branch_ids = node_to_branch.take(sample.at)
            for branch_id in np.flatnonzero(np.bincount(branch_ids)).tolist():
                rows, node_ids, draws = sample.where(branch_ids == branch_id)
                claims = np.vstack(
                    [block.bins.take(rows, axis=1), block.labels.take(rows), draws]
                )
                yield branch_id, (claims, node_ids - int(branch_starts[branch_id]))

    def build_branch(branch_id: int, chunks: Iterable[tuple]) -> Iterator[Branch]:
        grove = deepcopy(upper_grove)
        roots = upper_grove.open_nodes[node_to_branch == branch_id]
        grove.nodes, grove.firsts = _create_leaves(
            0, roots["depth"], roots["denial"]
        ), [0]
        yield Branch(grove, *map(np.hstack, zip(*chunks)))

    partitioned_rdd = data.blocks.flatMap(key_by_branch).partitionBy(
        len(branch_starts), int
    )
    return partitioned_rdd.values().mapPartitionsWithIndex(build_branch)


def _merge_branches(
    upper_nodes: np.ndarray, branches: Sequence[np.ndarray]
) -> np.ndarray:
    """Merge a grove's upper levels and its branches, left to right, in breadth-first order."""
    sizes = np.array([len(branch) for branch in branches])
    lower_nodes = np.concatenate(branches)
    order = lower_nodes["depth"].argsort(kind="stable")
    new_ids = len(upper_nodes) + order.argsort()
    lower_nodes["left"] = new_ids[
        lower_nodes["left"] + (sizes.cumsum() - sizes).repeat(sizes)
    ]
    return np.concatenate([upper_nodes, lower_nodes[order]])


def _grow_branches(
    data: TrainingSet, upper_grove: Grove, write: Callable[[np.ndarray], None]
) -> None:
    """Finish training a grove on executors, one job per level, collecting only open-node counts."""

    def grow_level(
        skipped_nodes: list[int], branch_id: int, partition: Iterable[Branch]
    ) -> Iterator[Branch]:
        return (branch.deepened(skipped_nodes[branch_id]) for branch in partition)

    def key_nodes_by_branch(
        branch_id: int, partition: Iterable[Branch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        return ((branch_id, branch.grove.nodes) for branch in partition)

    def merge_and_write(grown: Iterable[tuple[int, np.ndarray]]) -> None:
        write(_merge_branches(upper_nodes, [nodes for _, nodes in sorted(grown)]))

    upper_nodes = upper_grove.nodes[: upper_grove.firsts[-1]]
    branches = _partition_into_branches(data, upper_grove)
    num_nodes = len(upper_nodes)
    trailing_nodes = 0
    cached_rdds = []
    try:
        for depth in range(
            upper_grove.nodes["depth"][-1], upper_grove.settings.depth_limit + 1
        ):
            cached_rdds.append(branches.persist(StorageLevel.MEMORY_AND_DISK))
            widths = np.array(
                branches.map(lambda branch: len(branch.grove.open_nodes)).collect()
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            _check_forest_size(
                upper_grove.settings, num_nodes := num_nodes + widths.sum()
            )
            if depth == upper_grove.settings.depth_limit or not widths.any():
                break
            skipped_nodes, trailing_nodes = (
                trailing_nodes + widths.cumsum() - widths,
                widths.sum() - widths.cumsum(),
            )
            branches = branches.mapPartitionsWithIndex(
                partial(grow_level, skipped_nodes.tolist())
            )
        branches = branches.mapPartitionsWithIndex(key_nodes_by_branch).partitionBy(
            1, int
        )
        branches.foreachPartition(merge_and_write)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        branches.cleanShuffleDependencies()


def _groves_to_table(groves: Mapping[int, np.ndarray]) -> pa.Table:
    columns = {
        name: [nodes[name] for nodes in groves.values()]
        for name in MODEL_NODE_DTYPE.names
    }
    return pa.table({"grove": list(groves), **columns})


def _groves_from_table(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray]]:
    for grove_id, *fields in zip(
        *table.select(["grove", *MODEL_NODE_DTYPE.names]).columns
    ):
        nodes = np.rec.fromarrays(
            [field.values.to_numpy() for field in fields], MODEL_NODE_DTYPE
        )
        yield grove_id.as_py(), nodes.view(np.ndarray)


def _bins_to_thresholds(grown: np.ndarray, bins: Bins) -> np.ndarray:
    """Convert a grove's thresholds from bin indices to feature values, to score unbinned claims."""
    last_left_bin = np.where(
        grown["cut"] < MAX_BINS, bins.start[grown["feature"]] + grown["cut"], -1
    )
    nodes = grown.astype(MODEL_NODE_DTYPE)
    nodes["cut"] = np.nextafter(bins.upper_edge[last_left_bin], -np.inf)
    return nodes


@dataclass(frozen=True)
class GroveModel:
    """A fitted forest with one node array per grove. Large forests are backed by `GroveFiles`."""

    groves: Sequence[np.ndarray]
    trees: int

    def approvals(self, features: np.ndarray) -> np.ndarray:
        return (
            1
            - _predict_probabilities(self.groves, [(self.trees, math.inf)], features)[0]
        )

    def score(self, claims: DataFrame) -> DataFrame:
        return with_prediction(
            claims, 1 - map_feature_batches(self.approvals, "double")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        def sum_feature_gains(grove_id: int) -> np.ndarray:
            nodes = self.groves[grove_id]
            return np.bincount(nodes["feature"], nodes["gain"], len(FEATURES))

        grove_ids = range(len(self.groves))
        if isinstance(self.groves, GroveFiles):
            grove_gains = (
                spark.sparkContext.parallelize(grove_ids)
                .map(sum_feature_gains)
                .collect()
            )
        else:
            grove_gains = map(sum_feature_gains, grove_ids)
        return build_importance_table(spark, sum(grove_gains))

    def save(self, spark: SparkSession, path: str) -> None:
        def read_groves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for grove_id in batch["id"].to_pylist():
                    yield from _groves_to_table(
                        {grove_id: self.groves[grove_id]}
                    ).to_batches()

        if isinstance(self.groves, GroveFiles):
            schema = spark.createDataFrame(
                _groves_to_table({0: np.zeros(1, MODEL_NODE_DTYPE)})
            ).schema
            ids_df = spark.range(len(self.groves), numPartitions=len(self.groves))
            groves_df = ids_df.mapInArrow(read_groves, schema)
        else:
            groves_df = spark.createDataFrame(
                _groves_to_table(dict(enumerate(self.groves)))
            )
        groves_df.withColumn("trees", F.lit(self.trees)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GroveModel:
        groves_df = spark.read.parquet(path)
        num_groves, num_nodes, num_trees = groves_df.agg(
            F.count("*"), F.sum(F.size("depth")), F.max("trees")
        ).first()
        if num_nodes * TRAINING_NODE_DTYPE.itemsize <= MAX_IN_MEMORY_BYTES:
            return cls(
                [
                    nodes
                    for _, nodes in _groves_from_table(
                        groves_df.toArrow().sort_by("grove")
                    )
                ],
                num_trees,
            )
        files = GroveFiles.create(spark, num_groves)

        def write_groves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for grove_id, nodes in _groves_from_table(batch):
                    files.write(grove_id, nodes)
                yield batch.select(["grove"])

        groves_df.mapInArrow(write_groves, "grove long").write.save(
            format="noop", mode="append"
        )
        return cls(files, num_trees)


def _max_grove_bytes(settings: ForestSettings, num_rows: int) -> int:
    """Return a grove's worst-case size in bytes, given the depth limit and minimum leaf size."""
    max_leaves = min(2**settings.depth_limit, math.ceil(num_rows / settings.min_leaf))
    return TREES_PER_GROVE * 2 * max_leaves * TRAINING_NODE_DTYPE.itemsize


def _grow_groves(
    data: TrainingSet, candidates: Sequence[ForestSettings], held_out: int
) -> Sequence[np.ndarray]:
    """Train enough groves for the largest candidate, each as deep as any candidate using it."""
    weights = data.class_sizes(held_out).weights()
    grove_settings = [
        max(
            (c for c in candidates if c.trees > first_tree), key=lambda c: c.depth_limit
        )
        for first_tree in range(0, max(c.trees for c in candidates), TREES_PER_GROVE)
    ]
    grove_ids = range(len(grove_settings))

    def train_in_shared_passes(
        selected_ids: Iterable[int], settings: Sequence[ForestSettings]
    ) -> list[Grove]:
        groves = [
            Grove(grove_id, settings[grove_id], held_out, weights)
            for grove_id in selected_ids
        ]
        data.train(groves)
        return groves

    if (
        sum(_max_grove_bytes(s, data.rows) for s in grove_settings)
        <= MAX_IN_MEMORY_BYTES
    ):
        return [
            grove.nodes for grove in train_in_shared_passes(grove_ids, grove_settings)
        ]
    files = GroveFiles.create(data.spark, len(grove_ids))

    def train_in_single_task(grove_id: int, blocks: Iterable[Block]) -> Iterator[int]:
        grove = Grove(grove_id, grove_settings[grove_id], held_out, weights)
        files.write(grove_id, grove.grow_from(Block.joined(list(blocks))))
        yield grove_id

    if data.task_loads <= MAX_LOCAL_LOAD:
        replicated_rdd = data.spark.sparkContext.union(
            [data.blocks.coalesce(1)] * len(grove_ids)
        )
        replicated_rdd.mapPartitionsWithIndex(train_in_single_task).count()
    else:
        shallow_settings = [
            replace(s, max_depth=min(s.depth_limit, SHALLOW_DEPTH))
            for s in grove_settings
        ]
        max_bytes = max(_max_grove_bytes(s, data.rows) for s in shallow_settings)
        for batch_ids in batched(grove_ids, max(1, MAX_IN_MEMORY_BYTES // max_bytes)):
            for grove_id, upper_grove in zip(
                batch_ids, train_in_shared_passes(batch_ids, shallow_settings)
            ):
                upper_grove.settings = grove_settings[grove_id]
                if upper_grove.is_done:
                    files.write(grove_id, upper_grove.nodes)
                else:
                    _grow_branches(data, upper_grove, partial(files.write, grove_id))
    return files


def evaluate_forest_sizes(
    data: TrainingSet, candidates: Sequence[ForestSettings], held_out: int
) -> np.ndarray:
    """Sum `Block.outcomes` over all claims for candidates that differ only in trees and depth."""
    groves = _grow_groves(data, candidates, held_out)
    broadcast_groves = data.spark.sparkContext.broadcast(groves)
    sizes = [(c.trees, c.depth_limit) for c in candidates]

    def evaluate_block(block: Block) -> np.ndarray:
        probabilities = _predict_probabilities(
            broadcast_groves.value, sizes, block.bins
        )
        return np.array(
            [
                block.outcomes(denial_prob < 0.5, held_out)
                for denial_prob in probabilities
            ]
        )

    try:
        return data.total(evaluate_block)
    finally:
        broadcast_groves.destroy()
        if isinstance(groves, GroveFiles):
            filesystem.remove_dir(data.spark, groves.folder)


def refit_forest(data: TrainingSet, settings: ForestSettings) -> GroveModel:
    """Train a forest with the given settings on all folds."""
    groves = _grow_groves(data, [settings], NO_FOLD)
    convert_thresholds = partial(_bins_to_thresholds, bins=data.bins)
    if not isinstance(groves, GroveFiles):
        return GroveModel(list(map(convert_thresholds, groves)), settings.trees)
    files = GroveFiles.create(data.spark, len(groves))
    grove_ids = data.spark.sparkContext.range(len(groves))
    grove_ids.foreach(
        lambda grove_id: files.write(grove_id, convert_thresholds(groves[grove_id]))
    )
    filesystem.remove_dir(data.spark, groves.folder)
    return GroveModel(files, settings.trees)
