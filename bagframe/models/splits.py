"""Decision trees on binned features, with split selection from histograms by node, feature and bin.

Follows Spark ML: Gini gain on bootstrap samples for random forests, variance reduction on the log loss gradient for
boosting, and a new random subset of candidate features for every node.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from bagframe.models.blocks import Block, FitSpec

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_BINS = 32

# Values are quantised to multiples of 1 / QUANTIZATION_SCALE, so their sums are exact regardless of summation order.
QUANTIZATION_SCALE = 2.0**20

# Up to this many nodes per level, evaluating every split on all rows is faster than looking up each row's split.
SMALL_LEVEL_MAX_NODES = 16

# The split feature and threshold (the last bin that goes left) of each node in a level. Leaves use ``NUM_BINS``.
LevelSplits = tuple[np.ndarray, np.ndarray]


def is_boosted(fit: FitSpec) -> bool:
    return "stepSize" in fit.settings


@dataclass(frozen=True)
class Tree:
    """A tree stored by level, where node i has children 2i and 2i + 1. Once trained, ``values`` holds leaf values."""

    number: int
    levels: Sequence[LevelSplits] = ()
    values: np.ndarray | None = None

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """Return the node that each row reaches below the last level. ``bins`` has shape ``(n_features, n_rows)``."""
        n_rows = bins.shape[1]
        nodes = np.zeros(n_rows, np.uint8)
        for features, thresholds in self.levels:
            if len(features) == 1:
                goes_right = bins[features[0]] > thresholds[0]
            elif len(features) <= SMALL_LEVEL_MAX_NODES:
                node_mask = nodes == np.arange(len(features), dtype=np.uint8)[:, None]
                goes_right = (node_mask & (bins[features] > thresholds[:, None])).any(
                    axis=0
                )
            else:
                nodes = nodes.astype(np.intp, copy=False)
                goes_right = bins.take(
                    (features * n_rows).take(nodes) + np.arange(n_rows)
                ) > thresholds.take(nodes)
            nodes = nodes + nodes + goes_right.view(np.uint8)
        return nodes


def compute_margins(block: Block, fit: FitSpec, trees: Sequence[Tree]) -> np.ndarray:
    """Return the block's cached margins for a boosted fit, if any, plus the predictions of ``trees``."""
    margins = (
        block[fit.name]
        if fit.name in block
        else np.zeros(len(block["ticket"]), np.float32)
    )
    for tree in trees:
        margins = margins + tree.values.astype(np.float32).take(
            tree.nodes(block[fit.features])
        )
    return margins


@dataclass(frozen=True)
class LevelTask:
    """The next tree level to train. ``recent`` holds earlier boosted trees not yet included in the cached margins."""

    fit: FitSpec
    n_features: int
    tree: Tree
    recent: Sequence[Tree] = ()

    @property
    def shape(self) -> tuple[int, int, int]:
        """The number of candidate features per node, nodes, and separately aggregated outcomes."""
        n_candidates = math.ceil(
            float(self.fit.settings["featureSubsetStrategy"]) * self.n_features
        )
        return (
            n_candidates,
            2 ** len(self.tree.levels),
            1 if is_boosted(self.fit) else max(self.fit.targets) + 1,
        )

    def random(self, stream_id: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.fit.settings["seed"] % 2**64, self.tree.number, stream_id]
        )

    def candidates(self) -> np.ndarray:
        """Return the candidate split features for each node."""
        n_candidates, n_nodes, _ = self.shape
        return (
            self.random(n_nodes)
            .random((n_nodes, self.n_features))
            .argsort()[:, :n_candidates]
        )

    def best_splits(self, histograms: np.ndarray) -> tuple[LevelSplits, np.ndarray]:
        """Return the best splits given the histograms of all rows, and each child's boosting step or class weights."""
        settings, (_, n_nodes, n_outcomes) = self.fit.settings, self.shape
        left = histograms.cumsum(axis=3)
        child_stats = np.stack([left, left[..., -1:] - left], axis=1).reshape(
            len(histograms), 2, n_nodes, -1
        )
        weights = child_stats[1 : 1 + n_outcomes].sum(axis=0)
        means = child_stats[-n_outcomes:] / np.maximum(weights, 1 / QUANTIZATION_SCALE)
        weight_fractions = weights / np.maximum(
            weights.sum(axis=0), 1 / QUANTIZATION_SCALE
        )
        gains = weight_fractions.prod(axis=0) * ((means[:, 0] - means[:, 1]) ** 2).sum(
            axis=0
        )
        gains[
            (child_stats[0].min(axis=0) < settings["minInstancesPerNode"])
            | (gains < settings["minInfoGain"])
        ] = 0
        if self.tree.levels:
            gains[np.repeat(self.tree.levels[-1][1] == NUM_BINS, 2)] = 0

        nodes = np.arange(n_nodes)
        is_split = gains.max(axis=1) > 0
        best = np.where(is_split, gains.argmax(axis=1), NUM_BINS - 1)
        splits = self.candidates()[nodes, best // NUM_BINS], np.where(
            is_split, best % NUM_BINS, NUM_BINS
        ).astype(np.uint8)
        values = (
            means * (settings["stepSize"] if self.tree.number else 1)
            if is_boosted(self.fit)
            else child_stats[1:]
        )
        return splits, values[:, :, nodes, best].T.reshape(2 * n_nodes, n_outcomes)


def leaf_probabilities(weights: np.ndarray) -> np.ndarray:
    """Return the class probabilities of a tree's deepest nodes, merging sibling leaves that predict the same class."""
    merged_weights = weights
    is_leaf = np.ones(len(weights), bool)
    while len(weights) > 1:
        left, right = weights[::2], weights[1::2]
        can_merge = (left.argmax(axis=1) == right.argmax(axis=1)) | ~right.any(axis=1)
        weights = left + right
        is_leaf = is_leaf[::2] & is_leaf[1::2] & can_merge
        span = len(merged_weights) // len(weights)
        merged_weights = np.where(
            is_leaf.repeat(span)[:, None], weights.repeat(span, axis=0), merged_weights
        )
    return merged_weights / np.maximum(
        merged_weights.sum(axis=1, keepdims=True), 1 / QUANTIZATION_SCALE
    )
