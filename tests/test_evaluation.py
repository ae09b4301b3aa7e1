"""Tests for metrics and decision rules on hand-computed examples, and for evaluation job output files."""

import pytest
from pyspark.errors import SparkRuntimeException

from bagframe.evaluation import metrics
from bagframe.functions.classes import argmax_class, softmax, two_stage_class
from bagframe.operators.columns import assert_rows
from bagframe.plans.evaluation import prediction_table, submission_from_scores
from bagframe.sources.tables import create_local_dataframe
from tests.helpers import read_csv_folder


def test_f1_is_zero_for_class_never_predicted(spark):
    scores = metrics.score(
        create_local_dataframe(
            spark, [(0, 0), (1, 1), (2, 1)], "y_true int, y_pred int"
        )
    ).first()
    assert [scores[name] for name in metrics.F1_COLUMNS] == pytest.approx(
        [1, 2 / 3, 0, 5 / 9]
    )


def test_argmax_breaks_ties_by_lowest_class(spark):
    rows = [(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (0.1, 0.2, 0.7), (0.9, None, 0.1)]
    classes = (
        create_local_dataframe(spark, rows, "p0 double, p1 double, p2 double")
        .select(argmax_class())
        .collect()
    )
    assert [row[0] for row in classes] == [0, 1, 2, None]


def test_second_stage_applies_only_below_threshold(spark):
    rows = [(0.4, None), (0.39, 0.5), (0.39, 0.49), (0.39, None), (None, 0.9)]
    classes = (
        create_local_dataframe(spark, rows, "p_lower double, p_upper double")
        .select(two_stage_class(0.4))
        .collect()
    )
    assert [row[0] for row in classes] == [0, 2, 1, None, None]


@pytest.mark.parametrize(
    ("job", "folder", "columns"),
    [
        (submission_from_scores, "submission", ["bag_id", "label"]),
        (prediction_table, "predictions_csv", ["*"]),
    ],
)
def test_results_are_written_as_csv_with_header(
    spark, awkward_dir, tmp_path, job, folder, columns
):
    rows = job(spark, awkward_dir, str(tmp_path)).select(*columns).collect()
    expected = [
        [
            (name, "" if value is None else str(value))
            for name, value in row.asDict().items()
        ]
        for row in rows
    ]
    assert sorted(
        list(record.items()) for record in read_csv_folder(tmp_path / folder)
    ) == sorted(expected)


@pytest.mark.parametrize("label", [7, None])
def test_assert_rows_raises_on_invalid_row(spark, label):
    df = create_local_dataframe(spark, [(0,), (label,)], "label int")
    with pytest.raises(SparkRuntimeException, match="no class"):
        assert_rows(df, df.label.isin(0, 1, 2), "no class").collect()


def test_softmax_handles_extreme_and_null_scores(spark):
    logits_df = create_local_dataframe(
        spark,
        [(1000.0, 1000.0, -1000.0), (0.0, None, 1.0)],
        "a double, b double, c double",
    )
    assert logits_df.select(softmax(logits_df.columns)).collect() == [
        (0.5, 0.5, 0.0),
        (None, None, None),
    ]
