"""Sample weights that upweight the lower class, which is the hardest to predict."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, greatest, least, lit, log, when

from bagframe.domain import (
    DEGREE_EDUCATION_NUM,
    FULL_TIME_HOURS,
    LOWER,
    PROBABILITY_COLUMNS,
)
from bagframe.functions.classes import by_class

# Class weights (lower, middle, upper) for the person models and the household model.
PERSON_CLASS_WEIGHTS = (1.5, 0.7, 0.8)
HOUSEHOLD_CLASS_WEIGHTS = (1.6, 0.7, 0.7)

# Tuning candidates: the default weights, two with a higher lower-class weight, and one with a reduced one.
CANDIDATE_CLASS_WEIGHTS = (
    PERSON_CLASS_WEIGHTS,
    (1.8, 0.6, 0.7),
    (2.0, 0.5, 0.6),
    (1.3, 0.8, 0.9),
)

# Conditions that are rare in the lower class, mapped to the weight multiplier for lower-class rows that match.
SIGNAL_FACTORS = {
    "capital_gain > 0": 2.0,
    f"education_num >= {DEGREE_EDUCATION_NUM}": 1.8,
    f"capital_gain > 0 and hours_per_week >= {FULL_TIME_HOURS}": 1.5,
}
AMPLIFY_ABOVE, AMPLIFY_BY = 2.0, 1.5

# Focal loss exponent, and the margin used to clip probabilities away from 0 and 1.
FOCAL_GAMMA = 2
PROBABILITY_EPSILON = 1e-6


def signal_bonus() -> Column:
    """Return the product of the matching ``SIGNAL_FACTORS`` for lower-class rows, and 1 for all other rows."""
    factors = (
        f"if(y = {LOWER} and {condition}, {factor}D, 1D)"
        for condition, factor in SIGNAL_FACTORS.items()
    )
    return expr(" * ".join(factors))


def balanced_weight(class_sizes: Sequence[int]) -> Column:
    """Return a sample weight that gives each non-empty class the same total weight and sums to the row count."""
    n_classes = sum(size > 0 for size in class_sizes)
    return by_class(
        [sum(class_sizes) / (n_classes * size) if size else 0.0 for size in class_sizes]
    )


def build_weighting_schemes(
    class_weights: Sequence[float] = PERSON_CLASS_WEIGHTS,
) -> dict[str, Column]:
    """Build four weighting schemes of increasing strength. Requires the ``y`` and ``signal_bonus`` columns."""
    class_only = by_class(class_weights)
    class_signal = class_only * col("signal_bonus")
    return {
        "uniform": lit(1.0),
        "class_only": class_only,
        "class_signal": class_signal,
        "amplified": when(
            class_signal > AMPLIFY_ABOVE, class_signal * AMPLIFY_BY
        ).otherwise(class_signal),
    }


def clipped(probability: Column | str) -> Column:
    """Clip a probability to ``[PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON]``."""
    return least(
        greatest(probability, lit(PROBABILITY_EPSILON)), lit(1 - PROBABILITY_EPSILON)
    )


def true_class_probability(label_col: str) -> Column:
    """Return the clipped probability of the class whose index is in ``label_col``."""
    return clipped(get(array(*PROBABILITY_COLUMNS), label_col))


def focal_weight(p_true: Column) -> Column:
    """Return the focal weight: near 1 for badly misclassified rows, near 0 for confident correct predictions."""
    return F.pow(1 - p_true, FOCAL_GAMMA)


def focal_loss(p_true: Column) -> Column:
    return -focal_weight(p_true) * log(p_true)
