"""Per-person sample weights and their effect on class balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from bagframe.domain import PROBABILITY_COLUMNS
from bagframe.evaluation.metrics import get_valid_predictions
from bagframe.functions import weights
from bagframe.functions.classes import class_code
from bagframe.operators.counts import class_sizes
from bagframe.sources.tables import read_table, read_train

WEIGHT_VARIANTS = ("uniform", "balanced", "class_only", "class_signal", "amplified")


def sample_weight_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled person's sample weight under five weighting schemes.

    The schemes range from uniform weights to strongly upweighting informative rows of the ``lower`` class.
    """
    persons = (
        read_train(spark, data_dir)
        .withColumn("y", class_code())
        .filter("y is not null")
    )
    schemes = {
        "balanced": weights.balanced_weight(class_sizes(persons)),
        **weights.build_weighting_schemes(),
    }
    return persons.withColumn("signal_bonus", weights.signal_bonus()).select(
        "row_id",
        "bag_id",
        "y",
        *(schemes[name].alias(name) for name in WEIGHT_VARIANTS),
    )


def weight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective size (sum of weights) of each class under each weighting scheme."""
    return (
        sample_weight_variants(spark, data_dir)
        .unpivot("y", list(WEIGHT_VARIANTS), "variant", "weight")
        .groupBy("variant", "y")
        .agg(
            count("*").alias("n_rows"),
            F.sum("weight").alias("effective_rows"),
            expr("sum(weight) / sum(sum(weight)) over (partition by variant)").alias(
                "effective_share"
            ),
            F.min("weight").alias("min_weight"),
            F.max("weight").alias("max_weight"),
        )
    )


def focal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focal loss weight of each valid holdout prediction, with the weighted gradient and Hessian."""
    return (
        get_valid_predictions(read_table(spark, data_dir, "holdout_scores"))
        .withColumn("clipped", array(*map(weights.clipped, PROBABILITY_COLUMNS)))
        .withColumn("p_true", weights.true_class_probability("y_true"))
        .withColumn("focal_weight", weights.focal_weight(col("p_true")))
        .selectExpr(
            *("row_id", "model", "y_true", "p_true", "focal_weight"),
            "transform(clipped, (p, code) -> focal_weight * (p - int(code = y_true))) as gradient",
            "transform(clipped, p -> focal_weight * p * (1 - p)) as hessian",
        )
    )
