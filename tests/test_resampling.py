"""Tests for nearest-neighbor search and resampling jobs against a brute-force reference."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from bagframe.plans.resampling import (
    adasyn_bags,
    minority_bag_neighbours,
    smote_bags,
    undersample_bags,
)
from tests.helpers import get_household_labels, read_input

HOUSEHOLD_SCHEMA = "bag_id bigint, y int, vector array<double>"


def find_nearest_neighbors(
    vectors: dict[int, np.ndarray], query_id: int, k: int = 3
) -> list[tuple[float, int]]:
    distances = {
        key: float(np.sqrt(np.square(vector - vectors[query_id]).sum()))
        for key, vector in vectors.items()
    }
    return sorted(
        (distance, key) for key, distance in distances.items() if key != query_id
    )[:k]


@pytest.fixture(scope="module")
def households(sample_dir) -> list[dict[int, np.ndarray]]:
    """Return the sample's household feature vectors, indexed by class and then by bag_id."""
    members = pd.read_parquet(f"{sample_dir}/survey_train.parquet").groupby("bag_id")
    columns = [members.size()]
    for name in ("education_num", "hours_per_week", "year_of_birth"):
        columns += [
            members[name].mean(),
            members[name].std(),
            members[name].max() - members[name].min(),
        ]
    for name in ("capital_gain", "capital_loss", "net_capital_asset"):
        columns += [members[name].mean(), members[name].max()]
    vectors = pd.concat(columns, axis=1).fillna(0)
    labels = get_household_labels(read_input(sample_dir, "survey_train"))
    return [
        {
            bag_id: vectors.loc[bag_id].to_numpy()
            for bag_id, y in labels.items()
            if y == label
        }
        for label in range(3)
    ]


def test_minority_neighbors_match_brute_force(spark, sample_dir, households):
    minority = min(households, key=len)
    neighbor_rows = minority_bag_neighbours(spark, sample_dir).collect()
    assert len(
        {(row.bag_id, row.neighbour_bag_id) for row in neighbor_rows}
    ) == 3 * len(minority)
    for row in neighbor_rows:
        assert row.distance == pytest.approx(
            find_nearest_neighbors(minority, row.bag_id)[row.neighbour_rank - 1][0]
        )
        assert row.distance == pytest.approx(
            np.linalg.norm(minority[row.bag_id] - minority[row.neighbour_bag_id])
        )


def test_undersampling_keeps_whole_households(spark, awkward_dir, tmp_path, as_if_huge):
    persons = read_input(awkward_dir, "survey_train")
    labels = get_household_labels(persons)
    selection = undersample_bags(spark, awkward_dir, str(tmp_path)).collect()
    assert {row.bag_id: row.y for row in selection} == labels
    sampled_ids = {row.bag_id for row in selection if row.kept}
    minority_size = min(Counter(labels.values()).values())
    assert Counter(labels[bag_id] for bag_id in sampled_ids) == dict.fromkeys(
        range(3), minority_size
    )
    output_df = pd.read_parquet(tmp_path / "persons")
    assert sorted(output_df.row_id) == sorted(
        person["row_id"] for person in persons if person["bag_id"] in sampled_ids
    )


def test_smote_balances_classes_by_interpolating_between_neighbors(
    spark, sample_dir, households, tmp_path, as_if_huge
):
    synthetic = smote_bags(spark, sample_dir, str(tmp_path)).collect()
    majority_size = max(map(len, households))
    for y, class_vectors in enumerate(households):
        assert sorted(row.seq for row in synthetic if row.y == y) == list(
            range(1, majority_size - len(class_vectors) + 1)
        )
    for row in synthetic:
        class_vectors = households[row.y]
        origin = class_vectors[row.bag_id]
        neighbor = class_vectors[row.neighbour_bag_id]
        assert row.neighbour_bag_id in [
            bag_id for _, bag_id in find_nearest_neighbors(class_vectors, row.bag_id)
        ]
        assert 0 <= row.gap <= 1 and row.features == pytest.approx(
            origin + row.gap * (neighbor - origin)
        )
    assert np.mean([row.gap for row in synthetic]) == pytest.approx(0.5, abs=0.1)
    assert (
        pd.read_parquet(tmp_path / "households").y.value_counts().tolist()
        == [majority_size] * 3
    )


def test_adasyn_oversamples_in_proportion_to_other_class_neighbors(
    spark, sample_dir, households, tmp_path
):
    minority = min(households, key=len)
    all_vectors = {
        key: vector
        for class_vectors in households
        for key, vector in class_vectors.items()
    }
    other_class_counts = {
        bag_id: sum(
            neighbor_id not in minority
            for _, neighbor_id in find_nearest_neighbors(all_vectors, bag_id)
        )
        for bag_id in minority
    }
    n_to_generate = max(map(len, households)) - len(minority)
    quotas = adasyn_bags(spark, sample_dir, str(tmp_path)).collect()
    assert {row.bag_id: row.foreign_neighbours for row in quotas} == other_class_counts
    assert sum(row.n_synthetic for row in quotas) == n_to_generate
    assert all(
        abs(
            row.n_synthetic
            - n_to_generate
            * other_class_counts[row.bag_id]
            / sum(other_class_counts.values())
        )
        < 1
        for row in quotas
    )
    output_df = pd.read_parquet(tmp_path / "synthetic")
    assert Counter(output_df.bag_id) == Counter(
        {row.bag_id: row.n_synthetic for row in quotas}
    )
    assert (
        set(output_df.neighbour_bag_id) <= set(minority)
        and not (output_df.bag_id == output_df.neighbour_bag_id).any()
    )
