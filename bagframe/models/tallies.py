"""Per-partition histogram aggregation by node, candidate feature and bin, for each tree being trained."""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

from bagframe.models.blocks import Block, FitSpec, batch_blocks
from bagframe.models.splits import (
    NUM_BINS,
    SMALL_LEVEL_MAX_NODES,
    QUANTIZATION_SCALE,
    LevelTask,
    is_boosted,
    compute_margins,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Forest nodes are processed one at a time, so blocks are batched to this many bytes to give each node enough rows.
FOREST_BYTES = 150_000_000

# A node's rows are aggregated in chunks that fit in the CPU cache.
PIECE_ROWS = 4_096


def _group_by[T](
    items: Iterable[T], key: Callable[[T], Hashable]
) -> dict[Hashable, list[T]]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _quantize(values: np.ndarray) -> np.ndarray:
    return (np.rint(values * QUANTIZATION_SCALE) / QUANTIZATION_SCALE).astype(float)


def _sample_count_table(fit: FitSpec) -> np.ndarray:
    """Build a lookup table of how many times a row is sampled, for each of 65,536 equally likely hash buckets."""
    rate = fit.settings["subsamplingRate"]
    quantiles = (np.arange(2**16) + 0.5) / 2**16
    if is_boosted(fit) or not fit.settings["bootstrap"]:
        return (quantiles < rate).astype(np.uint8)
    poisson_cdf = np.cumsum(
        [math.exp(-rate) * rate**count / math.factorial(count) for count in range(16)]
    )
    return np.searchsorted(poisson_cdf, quantiles).astype(np.uint8)


def _make_row_sampler(task: LevelTask) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps row hashes (the ``ticket`` column) to each row's sample count for the tree."""
    counts = _sample_count_table(task.fit)
    hash_multiplier = task.random(0).integers(2**32, dtype=np.uint32) | 1
    if (counts == 1).all():
        return lambda row_hashes: np.ones(len(row_hashes), np.uint8)
    return lambda row_hashes: counts.take(
        row_hashes.view(np.uint32) * hash_multiplier >> 16
    )


class BoostingHistogram:
    """Histograms for one level of a boosted tree. Counts and residuals are packed into complex numbers for summing.

    Rows that share a weight are aggregated separately, so their total weight can be derived from their count. For
    levels with few nodes, features are aggregated in pairs.
    """

    def __init__(self, task: LevelTask):
        n_candidates, n_nodes, _ = task.shape
        self.growth = task
        self._draws = _make_row_sampler(task)
        self._width = 2 if n_nodes <= SMALL_LEVEL_MAX_NODES else 1
        self._candidates = np.pad(
            task.candidates(), ((0, 0), (0, n_candidates % self._width))
        )
        shape = math.ceil(n_candidates / self._width), n_nodes * NUM_BINS**self._width
        self._sums_by_weight = defaultdict(lambda: np.zeros(shape, complex))
        self._unshared_weights = np.zeros(shape)

    def add(self, block: Block) -> None:
        fit, tree = self.growth.fit, self.growth.tree
        if not fit.learns_from(block):
            return
        counts = self._draws(block["ticket"])
        weights = block[fit.weight]
        sign = np.float32(2 * fit.targets[block["y"][0]] - 1)
        residuals = (
            2 * (sign - np.tanh(compute_margins(block, fit, self.growth.recent)))
            if tree.number
            else sign
        )
        packed = np.empty(len(counts), complex)
        packed.real, packed.imag = counts, _quantize(weights * residuals * counts)
        if len(weights) == 1:
            updates = [(self._sums_by_weight[_quantize(weights).item()], packed)]
        else:
            updates = [
                (self._sums_by_weight[0], packed),
                (self._unshared_weights, counts * _quantize(weights)),
            ]
        for group_index, cell_indices in enumerate(self._cells(block[fit.features])):
            for sums, increments in updates:
                np.add.at(sums[group_index], cell_indices.astype(np.intp), increments)

    def _cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's flat histogram index, encoding its node and bins, for each feature or feature pair."""
        nodes = self.growth.tree.nodes(bins)
        if self._width == 1:
            return nodes.astype(np.intp) * NUM_BINS + np.take_along_axis(
                bins, self._candidates[nodes].T, axis=0
            )
        candidate_bins = bins[self._candidates[0]]
        for node, candidates in enumerate(self._candidates[1:], start=1):
            xor_diff = bins[candidates]
            xor_diff ^= candidate_bins
            xor_diff &= -(nodes == node).view(np.uint8)
            candidate_bins ^= xor_diff
        cell_indices = candidate_bins[::2] + nodes * np.uint16(NUM_BINS)
        cell_indices *= NUM_BINS
        cell_indices += candidate_bins[1::2]
        return cell_indices

    def totals(self) -> np.ndarray:
        """Return the count, weight and weighted residual histograms, each indexed by node, candidate and bin."""
        n_candidates, n_nodes, _ = self.growth.shape

        def unpack_pairs(sums: np.ndarray) -> np.ndarray:
            sums = sums.reshape(-1, n_nodes, *[NUM_BINS] * self._width)
            if self._width == 2:
                sums = np.stack([sums.sum(axis=3), sums.sum(axis=2)], axis=1).reshape(
                    -1, n_nodes, NUM_BINS
                )
            return sums[:n_candidates].swapaxes(0, 1)

        totals = np.zeros((3, n_nodes, n_candidates, NUM_BINS))
        totals[1] = unpack_pairs(self._unshared_weights)
        for weight, paired_sums in self._sums_by_weight.items():
            sums = unpack_pairs(paired_sums)
            totals += [sums.real, weight * sums.real, sums.imag]
        return totals


class ForestHistogram:
    """Histograms for one level of a random forest tree, populated by ``ForestBatch``."""

    def __init__(self, task: LevelTask):
        n_candidates, n_nodes, n_outcomes = task.shape
        self.growth = task
        self.sums = np.zeros((1 + n_outcomes, n_nodes, n_candidates * NUM_BINS))
        self.splits = [
            list(zip(features.tolist(), thresholds.tolist()))
            for features, thresholds in task.tree.levels
        ]

    def family(self) -> Hashable:
        """Return a grouping key for trees that sample the same rows and features, regardless of fold and weights."""
        fit, tree = self.growth.fit, self.growth.tree
        sampling_params = (
            "seed",
            "featureSubsetStrategy",
            "subsamplingRate",
            "bootstrap",
        )
        return (
            tree.number,
            len(tree.levels),
            *(fit.settings[name] for name in sampling_params),
        )

    def totals(self) -> np.ndarray:
        """Return the count and per-class weight histograms, each indexed by node, candidate and bin."""
        return self.sums.reshape(*self.sums.shape[:2], -1, NUM_BINS)


class ForestBatch:
    """Concatenated blocks with a single features column, used to build forest histograms for the given fits.

    A node is aggregated once for all trees in a family (see ``ForestHistogram.family``) that reach it by the same
    splits. Rows are aggregated by stratum (fold, class and shared weights), from which each fit's totals are derived.
    """

    def __init__(self, blocks: Sequence[Block], features: str, fits: Iterable[FitSpec]):
        fits = {fit.name: fit for fit in fits}.values()
        weight_cols = sorted({fit.weight for fit in fits})
        shared_cols = [
            name
            for name in weight_cols
            if all(len(block[name]) == 1 for block in blocks)
        ]
        strata = _group_by(
            blocks,
            lambda block: tuple(
                block[name].item() for name in ("fold", "y", *shared_cols)
            ),
        ).values()
        blocks = [block for stratum in strata for block in stratum]
        stratum_sizes = [
            sum(len(block["ticket"]) for block in stratum) for stratum in strata
        ]

        def concat_column(name: str) -> np.ndarray:
            return np.concatenate(
                [np.broadcast_to(block[name], len(block["ticket"])) for block in blocks]
            )

        def compute_factors(fit: FitSpec) -> np.ndarray:
            """Return what one row of each stratum contributes to the fit's count and per-class weights."""
            factors = np.zeros((2 + max(fit.targets), len(strata)))
            for stratum_index, (block, *_) in enumerate(strata):
                if fit.learns_from(block):
                    weight = (
                        _quantize(block[fit.weight]).item()
                        if fit.weight in shared_cols
                        else 1
                    )
                    factors[[0, 1 + fit.targets[block["y"][0]]], stratum_index] = (
                        1,
                        weight,
                    )
            return factors

        self._by_feature = np.concatenate([block[features] for block in blocks], axis=1)
        self._by_row = np.ascontiguousarray(self._by_feature.T)
        self._tickets = concat_column("ticket")
        self._n_strata = len(strata)
        self._strata = np.arange(
            len(strata), dtype=np.min_scalar_type(len(strata))
        ).repeat(stratum_sizes)
        self._unshared_weights = {
            name: _quantize(concat_column(name))
            for name in weight_cols
            if name not in shared_cols
        }
        self._factors = {fit.name: compute_factors(fit) for fit in fits}

    def add_to(self, family: Sequence[ForestHistogram]) -> None:
        sample_counts = _make_row_sampler(family[0].growth)(self._tickets)
        candidates = family[0].growth.candidates()
        for node, rows, histograms in self._nodes(
            family, np.flatnonzero(sample_counts > 0)
        ):
            row_counts = sample_counts.take(rows).astype(np.int32)
            bin_counts = self._histograms(rows, candidates[node], row_counts)
            bin_weights = {
                name: self._histograms(
                    rows,
                    candidates[node],
                    row_counts * self._unshared_weights[name].take(rows),
                )
                for name in self._unshared_weights.keys()
                & {histogram.growth.fit.weight for histogram in histograms}
            }
            for histogram in histograms:
                fit = histogram.growth.fit
                increments = self._factors[fit.name] @ bin_counts
                if fit.weight in bin_weights:
                    increments[1:] = (
                        self._factors[fit.name][1:] @ bin_weights[fit.weight]
                    )
                histogram.sums[:, node] += increments

    def _nodes(
        self,
        histograms: Sequence[ForestHistogram],
        rows: np.ndarray,
        depth: int = 0,
        node: int = 0,
    ) -> Iterator[tuple[int, np.ndarray, Sequence[ForestHistogram]]]:
        """Yield each distinct node to split in this subtree, its row indices and the histograms of trees sharing it."""
        if depth == len(histograms[0].splits):
            yield node, rows, histograms
            return
        for (feature, threshold), group in _group_by(
            histograms, lambda hist: hist.splits[depth][node]
        ).items():
            goes_right = self._by_feature[feature].take(rows) > threshold
            for child, child_mask in enumerate(
                [~goes_right, goes_right], start=2 * node
            ):
                if len(child_rows := rows.compress(child_mask)):
                    yield from self._nodes(group, child_rows, depth + 1, child)

    def _histograms(
        self, rows: np.ndarray, candidates: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Sum the rows' ``values`` by stratum, candidate feature and bin."""
        width = len(candidates) * NUM_BINS
        sums = np.zeros(self._n_strata * width, values.dtype)
        offsets = np.arange(0, width, NUM_BINS, dtype=np.min_scalar_type(len(sums)))[
            :, None
        ]
        for start in range(0, len(rows), PIECE_ROWS):
            chunk = slice(start, start + PIECE_ROWS)
            indices = (
                offsets + self._strata.take(rows[chunk]).astype(offsets.dtype) * width
            )
            indices += self._by_row.take(rows[chunk], axis=0).T[candidates]
            np.add.at(
                sums,
                indices.ravel().astype(np.intp),
                values[None, chunk].repeat(len(candidates), axis=0).ravel(),
            )
        return sums.reshape(self._n_strata, width).astype(float)


def totals(tasks: Sequence[LevelTask], blocks: Iterable[Block]) -> Iterator[np.ndarray]:
    """Compute the histograms for each level task. The blocks must be split ``by_stratum``."""
    histograms = [
        (BoostingHistogram if is_boosted(task.fit) else ForestHistogram)(task)
        for task in tasks
    ]
    histograms_by_type = _group_by(histograms, type)
    forest_groups = _group_by(
        histograms_by_type[ForestHistogram], lambda hist: hist.growth.fit.features
    )
    for batch in batch_blocks(blocks, FOREST_BYTES if forest_groups else 0):
        for block in batch:
            for histogram in histograms_by_type[BoostingHistogram]:
                histogram.add(block)
        for features, group in forest_groups.items():
            forest_batch = ForestBatch(
                batch, features, (histogram.growth.fit for histogram in group)
            )
            for family in _group_by(group, ForestHistogram.family).values():
                forest_batch.add_to(family)
            del forest_batch
    return (histogram.totals() for histogram in histograms)
