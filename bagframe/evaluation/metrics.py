"""F1 metrics, all derived from a 3x3 confusion matrix aggregated per group.

Macro F1 is the unweighted mean over all three classes, unlike the support-weighted F1 of Spark's own evaluator.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, stddev_pop

from bagframe.domain import CLASS_CODES, CLASSES
from bagframe.functions.classes import argmax_class
from bagframe.operators.ordering import report_rank

F1_COLUMNS = (*(f"f1_{name}" for name in CLASSES), "macro_f1")

# Gains are measured against the baseline (the first production model). A new model must exceed the targets.
BASELINE_MACRO_F1 = 0.710
BASELINE_LOWER_F1 = 0.567
TARGET_MACRO_F1, TARGET_LOWER_F1 = 0.72, 0.6

# Maximum standard deviation of macro F1 across folds for a model to count as stable.
STABLE_STD_THRESHOLD = 0.02

VALID_LABEL_CONDITION = f"y_true in {CLASS_CODES}"


def _confusion_cell_sql(true: int | str, predicted: int | str) -> str:
    return f"confusion[{len(CLASSES)} * {true} + {predicted}]"


def _true_count_sql(code: int | str) -> str:
    return f"({' + '.join(_confusion_cell_sql(code, predicted) for predicted in CLASS_CODES)})"


def _predicted_count_sql(code: int | str) -> str:
    return f"({' + '.join(_confusion_cell_sql(true, code) for true in CLASS_CODES)})"


def _f1_sql(code: int | str) -> str:
    return f"zeroifnull(try_divide(2 * {_confusion_cell_sql(code, code)}, {_true_count_sql(code)} + {_predicted_count_sql(code)}))"


def get_valid_predictions(scores: DataFrame) -> DataFrame:
    """Keep rows with a valid label and all three probabilities, and add the argmax class as ``y_pred``."""
    valid_df = scores.filter(
        f"{VALID_LABEL_CONDITION} and p0 is not null and p1 is not null and p2 is not null"
    )
    return valid_df.withColumn("y_pred", argmax_class())


def confusion() -> Column:
    """Aggregate ``y_true`` and ``y_pred`` into a flattened confusion matrix, ordered by true then predicted class."""
    cells = (
        f"count_if(y_true = {true} and y_pred = {predicted})"
        for true in CLASS_CODES
        for predicted in CLASS_CODES
    )
    return expr(f"array({', '.join(cells)}) as confusion")


def score(
    predictions: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``confusion``, ``n_rows``, ``class_rows``, per-class F1 (0 if undefined) and ``macro_f1`` per group."""
    support_exprs = [_true_count_sql(code) for code in CLASS_CODES]
    return (
        predictions.groupBy(*by)
        .agg(confusion(), *extra_aggs)
        .selectExpr(
            "*",
            f"{' + '.join(support_exprs)} as n_rows",
            f"array({', '.join(support_exprs)}) as class_rows",
            *(f"{_f1_sql(code)} as f1_{name}" for code, name in enumerate(CLASSES)),
            f"({' + '.join(map(_f1_sql, CLASS_CODES))}) / {len(CLASSES)} as macro_f1",
        )
    )


def with_best_flag(
    metrics_df: DataFrame, *tie_breakers: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Flag the row with the highest macro F1 as ``is_best``. Scores equal to nine decimal places are ties."""
    return metrics_df.withColumn(
        "is_best",
        report_rank(F.round("macro_f1", 9).desc(), *tie_breakers, within=within) == 1,
    )


def with_baseline_gains(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.selectExpr(
        "*",
        f"macro_f1 - {BASELINE_MACRO_F1}D as macro_gain",
        f"f1_lower - {BASELINE_LOWER_F1}D as lower_gain",
    )


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1, and the difference between each class's F1 and the macro F1."""
    return (
        score(predictions, by)
        .selectExpr("*", f"explode(array{CLASS_CODES}) as y")
        .selectExpr(
            *by,
            "y",
            f"{_true_count_sql('y')} as n_true",
            f"{_predicted_count_sql('y')} as n_predicted",
            f"{_confusion_cell_sql('y', 'y')} as n_correct",
            "zeroifnull(try_divide(n_correct, n_predicted)) as precision",
            "zeroifnull(try_divide(n_correct, n_true)) as recall",
            f"{_f1_sql('y')} as f1",
            "macro_f1",
            "f1 - macro_f1 as gap_from_mean",
        )
    )


def confusion_cells(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix in long format, one row per cell, including zero counts."""
    return (
        score(predictions, by)
        .selectExpr(*by, "confusion", "posexplode(confusion) as (cell, n_rows)")
        .selectExpr(
            *by,
            f"int(cell div {len(CLASSES)}) as y_true",
            f"cell % {len(CLASSES)} as y_pred",
            "n_rows",
            f"try_divide(n_rows, {_true_count_sql('y_true')}) as share_of_true",
        )
    )


def compute_fold_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-fold F1, plus the mean and population standard deviation of macro F1 across each group's folds."""
    group_window = Window.partitionBy(*by)
    return (
        score(predictions.filter("fold is not null"), [*by, "fold"])
        .select(
            *by,
            "fold",
            "n_rows",
            *F1_COLUMNS,
            avg("macro_f1").over(group_window).alias("mean_macro_f1"),
            stddev_pop("macro_f1").over(group_window).alias("std_macro_f1"),
        )
        .withColumn("is_stable", col("std_macro_f1") <= STABLE_STD_THRESHOLD)
    )
