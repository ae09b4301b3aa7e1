"""Level-wise training of many tree ensembles at once, with one pass per level over shared, pre-binned rows.

Each task builds partial histograms, which are shuffled by tree. Only the best splits are collected to the driver.
"""

import math
import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

from bagframe.models import tallies
from bagframe.models.blocks import (
    BLOCK_STORAGE,
    Block,
    FitSpec,
    to_numpy,
    to_blocks,
    by_stratum,
)
from bagframe.models.splits import (
    NUM_BINS,
    LevelTask,
    LevelSplits,
    Tree,
    is_boosted,
    leaf_probabilities,
    compute_margins,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUPPORTED_PARAMS = {
    *(
        "numTrees",
        "maxIter",
        "stepSize",
        "maxDepth",
        "minInstancesPerNode",
        "minInfoGain",
    ),
    *("featureSubsetStrategy", "subsamplingRate", "bootstrap", "seed"),
}

# All histograms of a level are built at once, which takes too much memory for deeper trees.
MAX_SUPPORTED_DEPTH = 12

# Approximate sample size for computing bin edges, twice that of Spark ML. Trees are still trained on all rows.
BIN_EDGE_SAMPLE_ROWS = 20_000

# Trees are added to a pass until it reaches the histogram limit (about 130 MB per task) or the tree limit.
PASS_HISTOGRAMS, PASS_TREES = 250_000, 100

# Boosting persists the row margins after this many trees. Trees added since then are re-applied in every pass.
MAX_PENDING_TREES = 6


def supports_params(params: Mapping[str, object]) -> bool:
    """Return whether this trainer supports all of the given hyperparameters."""
    is_fraction = re.fullmatch(
        r"0?\.\d+|1\.0", str(params.get("featureSubsetStrategy"))
    )
    return (
        bool(is_fraction)
        and params.keys() <= SUPPORTED_PARAMS
        and 1 <= params.get("maxDepth", 0) <= MAX_SUPPORTED_DEPTH
    )


def _edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges: one bin per distinct value if they fit, otherwise roughly equal-frequency bins.

    Counts are capped so that a dominant value does not use up most of the bins.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= NUM_BINS:
        return midpoints
    cum_counts = np.minimum(counts, len(values) / NUM_BINS).cumsum()
    return np.unique(
        midpoints.take(
            np.searchsorted(
                cum_counts, cum_counts[-1] * np.arange(1, NUM_BINS) / NUM_BINS
            ),
            mode="clip",
        )
    )


def _bin_features(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin indices as an array of shape (n_features, n_rows)."""
    columns = zip(np.ascontiguousarray(features.T), edges, strict=True)
    return np.stack(
        [
            (column > thresholds[:, None]).sum(axis=0, dtype=np.uint8)
            for column, thresholds in columns
        ]
    )


@dataclass(frozen=True)
class Ensemble:
    """A trained random forest or gradient-boosted model."""

    fit: FitSpec
    edges: Sequence[np.ndarray]
    trees: Sequence[Tree]

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return _bin_features(features, self.edges)

    def probabilities(self, bins: np.ndarray) -> np.ndarray:
        total = sum(tree.values.take(tree.nodes(bins), axis=0) for tree in self.trees)
        return (
            (1 + np.tanh(total) * [-1, 1]) / 2
            if is_boosted(self.fit)
            else total / total.sum(axis=1, keepdims=True)
        )


def _find_best_splits(
    blocks: RDD, tasks: Sequence[LevelTask]
) -> dict[int, tuple[LevelSplits, np.ndarray]]:
    """Find the best splits for each level task in one pass, keyed by the task's index."""

    def build_histograms(partition: Iterable[Block]) -> Iterator[tuple]:
        for task_idx, histograms in enumerate(tallies.totals(tasks, partition)):
            nonempty_mask = histograms[0] > 0
            yield task_idx, (
                nonempty_mask,
                histograms.reshape(len(histograms), -1).compress(
                    nonempty_mask.ravel(), axis=1
                ),
            )

    def merge_and_find_splits(partial_histograms: Iterable[tuple]) -> Iterator[tuple]:
        merged = {}
        for task_idx, (nonempty_mask, nonempty_stats) in partial_histograms:
            if task_idx not in merged:
                merged[task_idx] = np.zeros((len(nonempty_stats), *nonempty_mask.shape))
            indices = np.flatnonzero(nonempty_mask)
            for histogram, stats in zip(merged[task_idx], nonempty_stats):
                histogram.ravel()[indices] += stats
        return (
            (task_idx, tasks[task_idx].best_splits(histogram))
            for task_idx, histogram in merged.items()
        )

    n_histograms = sum(math.prod(task.shape) for task in tasks)
    n_partitions = math.ceil(
        blocks.getNumPartitions() * min(1, 4 * n_histograms / PASS_HISTOGRAMS)
    )
    splits_rdd = (
        blocks.mapPartitions(build_histograms)
        .partitionBy(n_partitions, int)
        .mapPartitions(merge_and_find_splits)
    )
    splits_by_task = splits_rdd.collectAsMap()
    splits_rdd.cleanShuffleDependencies()
    return splits_by_task


def _dequeue_pass_tasks(queue: deque[LevelTask]) -> list[LevelTask]:
    batch, n_histograms = [], 0
    while queue and n_histograms < PASS_HISTOGRAMS and len(batch) < PASS_TREES:
        batch.append(queue.popleft())
        n_histograms += math.prod(batch[-1].shape)
    return batch


def _update_margins(
    boosted: Sequence[LevelTask], unneeded: set[str], block: Block
) -> Block:
    margins = {
        task.fit.name: compute_margins(block, task.fit, task.recent)
        for task in boosted
        if task.fit.learns_from(block)
    }
    return {
        name: values for name, values in block.items() if name not in unneeded
    } | margins


def _train_trees(
    blocks: RDD, initial_tasks: Sequence[LevelTask]
) -> dict[str, list[Tree]]:
    """Train all trees and return them keyed by fit name. Unpersists ``blocks`` on exit."""
    queue, trees_by_fit, cached_rdds = (
        deque(initial_tasks),
        {task.fit.name: [] for task in initial_tasks},
        [blocks],
    )
    try:
        while queue:
            if any(len(task.recent) >= MAX_PENDING_TREES for task in queue):
                boosted = [task for task in queue if is_boosted(task.fit)]
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(partial(_update_margins, boosted, set(trees_by_fit)))
                    .persist(BLOCK_STORAGE)
                )
                queue = deque(replace(task, recent=()) for task in queue)
            tasks = _dequeue_pass_tasks(queue)
            for task_idx, (level, values) in sorted(
                _find_best_splits(cached_rdds[-1], tasks).items()
            ):
                task, fit = tasks[task_idx], tasks[task_idx].fit
                tree = replace(task.tree, levels=(*task.tree.levels, level))
                if (
                    len(tree.levels) < fit.settings["maxDepth"]
                    and (level[1] < NUM_BINS).any()
                ):
                    queue.append(replace(task, tree=tree))
                    continue
                tree = replace(
                    tree,
                    values=values if is_boosted(fit) else leaf_probabilities(values),
                )
                trees_by_fit[fit.name].append(tree)
                if is_boosted(fit) and tree.number + 1 < fit.settings["maxIter"]:
                    queue.append(
                        replace(
                            task,
                            tree=Tree(tree.number + 1),
                            recent=(*task.recent, tree),
                        )
                    )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees_by_fit


def train(df: DataFrame, n_rows: int, fits: Sequence[FitSpec]) -> list[Ensemble]:
    """Train forests and boosted models on about ``n_rows`` rows with ``y``, ``fold`` and the fits' columns.

    Row sampling is derived from ``ticket``, a 32-bit hash of the row key, so the trees do not depend on partitioning
    or row order. Bin edges are computed without labels and shared by all folds.
    """
    feature_cols = sorted({fit.features for fit in fits})
    sample = (
        df.filter(
            f"pmod(xxhash64(ticket), {math.ceil(n_rows / BIN_EDGE_SAMPLE_ROWS)}) = 0"
        )
        .select(feature_cols)
        .toArrow()
    )
    edges = {
        name: list(map(_edges, to_numpy(sample[name].combine_chunks()).T))
        for name in feature_cols
    }

    def bin_block(block: Block) -> Block:
        return block | {
            name: np.ascontiguousarray(_bin_features(block[name], edges[name]).T)
            for name in feature_cols
        }

    initial_tasks = [
        LevelTask(fit, len(edges[fit.features]), Tree(tree_idx))
        for fit in fits
        for tree_idx in range(1 if is_boosted(fit) else fit.settings["numTrees"])
    ]
    # Trees with the same index share nodes, so schedule them in the same pass.
    initial_tasks.sort(key=lambda task: task.tree.number)
    # Each partition emits its own histograms for every node, so use at most one partition per core.
    blocks = to_blocks(df, bin_block, df.sparkSession.sparkContext.defaultParallelism)
    stratified_blocks = blocks.mapPartitions(
        partial(by_stratum, weights=sorted({fit.weight for fit in fits}))
    )
    trees_by_fit = _train_trees(stratified_blocks.persist(BLOCK_STORAGE), initial_tasks)
    return [Ensemble(fit, edges[fit.features], trees_by_fit[fit.name]) for fit in fits]
