"""Tests for the per-task histograms used in tree training, against a row-by-row reference."""

import numpy as np
import pytest

from bagframe.models import blocks, tallies
from bagframe.models.blocks import LEFT_OUT, Block, FitSpec, by_stratum
from bagframe.models.splits import NUM_BINS, LevelTask, Tree, is_boosted

N_ROWS, N_FEATURES = 600, 10
FOREST_PARAMS = {
    "seed": 3,
    "featureSubsetStrategy": "0.3",
    "subsamplingRate": 1.0,
    "bootstrap": True,
}
BOOSTED_PARAMS = {
    "seed": 3,
    "featureSubsetStrategy": "0.3",
    "subsamplingRate": 0.6,
    "stepSize": 0.5,
}


def make_random_block(n_weights: int) -> Block:
    rng = np.random.default_rng(0)
    return {
        "ticket": rng.integers(-(2**31), 2**31, N_ROWS, np.int32),
        "fold": rng.integers(5, size=N_ROWS, dtype=np.int8),
        "y": rng.integers(3, size=N_ROWS, dtype=np.int8),
        "weight": (1 + rng.integers(n_weights, size=N_ROWS) / 64).astype(np.float32),
        "features": rng.integers(NUM_BINS, size=(N_ROWS, N_FEATURES), dtype=np.uint8),
    }


def make_random_tree(depth: int, seed: int = 0) -> Tree:
    rng = np.random.default_rng(seed)
    level_sizes = 2 ** np.arange(depth)
    return Tree(
        0,
        [
            (
                rng.integers(N_FEATURES, size=n),
                rng.integers(8, NUM_BINS + 1, n, np.uint8),
            )
            for n in level_sizes
        ],
    )


def brute_force_totals(task: LevelTask, block: Block) -> np.ndarray:
    fit, candidates, (n_candidates, n_nodes, n_outcomes) = (
        task.fit,
        task.candidates(),
        task.shape,
    )
    totals = np.zeros(
        (1 + n_outcomes + is_boosted(fit), n_nodes, n_candidates, NUM_BINS)
    )
    sample_counts = tallies._make_row_sampler(task)(block["ticket"])
    for count, fold, y, weight, bins in zip(
        sample_counts, block["fold"], block["y"], block["weight"], block["features"]
    ):
        if fold == fit.fold or (target := fit.targets[y]) == LEFT_OUT:
            continue
        node = 0
        for feature, split_bin in task.tree.levels:
            node = 2 * node + int(bins[feature[node]] > split_bin[node])
        target_stats = (
            [1, 2 * target - 1] if is_boosted(fit) else np.eye(n_outcomes)[target]
        )
        for candidate_idx, feature in enumerate(candidates[node]):
            totals[:, node, candidate_idx, bins[feature]] += count * np.array(
                [1, *(weight * stat for stat in target_stats)]
            )
    return totals


def assert_totals(tasks: list[LevelTask], block: Block) -> None:
    for task, actual in zip(
        tasks, tallies.totals(tasks, by_stratum([block], ["weight"])), strict=True
    ):
        assert np.array_equal(actual, brute_force_totals(task, block))


def test_stratum_stores_fold_class_and_weight_once():
    block = make_random_block(n_weights=2)
    strata = list(by_stratum([block], ["weight"]))
    assert len(strata) == 30 and {
        len(stratum[name]) for stratum in strata for name in ("fold", "y", "weight")
    } == {1}
    assert sorted(np.concatenate([stratum["ticket"] for stratum in strata])) == sorted(
        block["ticket"]
    )


@pytest.mark.parametrize("n_weights", [1, 3, 500])
@pytest.mark.parametrize("depth", [0, 2, 4, 6, 9])
def test_stratified_totals_match_brute_force(monkeypatch, n_weights, depth):
    monkeypatch.setattr(blocks, "STRATUM_ROWS", 25)
    monkeypatch.setattr(tallies, "FOREST_BYTES", 4_000)
    monkeypatch.setattr(tallies, "PIECE_ROWS", 50)
    fit_configs = [
        (BOOSTED_PARAMS, (1, 0, 0)),
        (BOOSTED_PARAMS, (LEFT_OUT, 0, 1)),
        (FOREST_PARAMS, (0, 1, 2)),
        (FOREST_PARAMS, (LEFT_OUT, 0, 1)),
    ]
    fits = [
        FitSpec(f"fit_{fold}", params, fold=fold, targets=targets)
        for fold, (params, targets) in enumerate(fit_configs)
    ]
    assert_totals(
        [LevelTask(fit, N_FEATURES, make_random_tree(depth, fit.fold)) for fit in fits],
        make_random_block(n_weights),
    )


def test_node_shared_by_multiple_forests_is_aggregated_once(monkeypatch):
    original_histograms = tallies.ForestBatch._histograms
    aggregated_rows = []

    def spy_histograms(
        batch: tallies.ForestBatch, row_indices: np.ndarray, *args: np.ndarray
    ) -> np.ndarray:
        aggregated_rows.extend(row_indices)
        return original_histograms(batch, row_indices, *args)

    monkeypatch.setattr(tallies.ForestBatch, "_histograms", spy_histograms)
    fits = [
        FitSpec(f"fit_{fold}", FOREST_PARAMS | {"bootstrap": False}, fold=fold)
        for fold in range(5)
    ]
    assert_totals(
        [LevelTask(fit, N_FEATURES, make_random_tree(3)) for fit in fits],
        make_random_block(n_weights=3),
    )
    assert sorted(aggregated_rows) == list(range(N_ROWS))
