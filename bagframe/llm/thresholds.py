"""Per-group calibration of decision thresholds on held-out examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

THRESHOLD_STEPS = 100
DEFAULT_THRESHOLD = 0.5


def calibrate_thresholds(
    examples: DataFrame, group_col: str, beta: float = 1.0, min_examples: int = 20
) -> DataFrame:
    """Return each group's ``threshold`` on ``score``, in steps of 0.01, that maximises F-beta against ``label``.

    A ``beta`` above 1 favours recall. Ties go to the threshold closest to 0.5. Groups with fewer than
    ``min_examples`` of either label are omitted. Only one histogram per group is shuffled.
    """
    step = floor(col("score") * THRESHOLD_STEPS).alias("step")
    bins = examples.groupBy(group_col, step).agg(
        F.sum("label").alias("positives"), count("*").alias("n")
    )
    histograms = bins.groupBy(group_col).agg(
        collect_list(struct("step", "positives", "n")).alias("bins"),
        F.sum("positives").alias("all_positives"),
        F.sum(col("n") - col("positives")).alias("all_negatives"),
    )
    true_positives, predicted_positives = (
        expr(
            f"aggregate(filter(bins, bin -> bin.step >= cut), 0L, (total, bin) -> total + bin.{count_field})"
        )
        for count_field in ("positives", "n")
    )
    f_beta = (
        (1 + beta**2)
        * true_positives
        / (beta**2 * col("all_positives") + predicted_positives)
    )
    sort_key = struct(
        f_beta, -F.abs(col("cut") - THRESHOLD_STEPS * DEFAULT_THRESHOLD), "cut"
    )
    return (
        histograms.filter(
            least("all_positives", "all_negatives") >= max(min_examples, 1)
        )
        .withColumn("cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .groupBy(group_col)
        .agg((max_by("cut", sort_key) / THRESHOLD_STEPS).alias("threshold"))
    )
