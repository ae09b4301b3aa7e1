"""Tests for fold assignment invariants, for strategies where more than one assignment is valid."""

from collections import Counter, defaultdict

from pyspark.sql.functions import desc, expr

from bagframe.operators.encoding import OutOfFoldEncoder
from bagframe.operators.folds import hashed_fold, stratified_folds
from bagframe.plans.folds import stable_group_folds, stratified_group_folds
from bagframe.sources.tables import read_train
from tests.helpers import assert_same_rows, get_household_labels, read_input


def test_stratified_folds_balance_class_and_household_size(
    spark, awkward_dir, either_size
):
    persons = read_input(awkward_dir, "survey_train")
    sizes = Counter(person["bag_id"] for person in persons)
    labels = get_household_labels(persons)
    households = stratified_group_folds(spark, awkward_dir).collect()
    assert {row.bag_id: (row.n_rows, row.y) for row in households} == {
        bag_id: (size, labels.get(bag_id))
        for bag_id, size in sizes.items()
        if bag_id is not None
    }
    fold_counts = defaultdict(lambda: [0] * 5)
    for row in households:
        fold_counts[row.y][row.fold] += 1
        fold_counts[row.y, row.n_rows][row.fold] += 1
    assert all(max(counts) - min(counts) <= 1 for counts in fold_counts.values())


def test_stratified_folds_ignore_row_order(spark, awkward_dir):
    persons_df = read_train(spark, awkward_dir)
    assert_same_rows(
        stratified_folds(persons_df.orderBy(desc("occupation")).repartition(5)),
        stratified_folds(persons_df),
    )


def test_hashed_folds_depend_only_on_household_id(spark, awkward_dir, sample_dir):
    folds_by_household = defaultdict(set)
    for data_dir in (awkward_dir, sample_dir):
        persons = stable_group_folds(spark, data_dir).collect()
        assert len(persons) == len(read_input(data_dir, "survey_train"))
        for person in persons:
            folds_by_household[person.bag_id].add(person.fold)
    assert folds_by_household.pop(None) == {None}
    assert all(
        len(folds) == 1 and folds <= set(range(5))
        for folds in folds_by_household.values()
    )


def test_hashed_folds_are_balanced_for_strided_ids(spark):
    counts = (
        spark.range(10_000)
        .selectExpr("5 * id as bag_id")
        .groupBy(hashed_fold())
        .count()
        .collect()
    )
    assert len(counts) == 5 and all(
        abs(count / 10_000 - 0.2) < 0.02 for _, count in counts
    )


def test_out_of_fold_encoding_has_no_target_leakage(spark):
    df = spark.range(200).selectExpr(
        "id as row_id", "int(id % 5) as fold", "id % 7 as kind", "int(id % 3) as y"
    )
    relabelled_df = df.withColumn("y", expr("if(fold = 2, 0, y)"))
    before, after = (
        OutOfFoldEncoder(input_df, ["kind"])
        .attach(input_df)
        .orderBy("row_id")
        .collect()
        for input_df in (df, relabelled_df)
    )
    assert [row.kind_target_enc[2] for row in before] == [
        row.kind_target_enc[2] for row in after
    ]
    assert [row.kind_target_enc[1] for row in before] != [
        row.kind_target_enc[1] for row in after
    ]
