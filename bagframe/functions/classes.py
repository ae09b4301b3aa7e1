"""Class label encoding and decision rules for converting scores to a predicted class."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, expr, get, greatest, lit, when

from bagframe.domain import CLASSES, LOWER, MIDDLE, PROBABILITY_COLUMNS, UPPER

SECOND_STAGE_THRESHOLD = 0.5


def ordinal_code(column: str, levels: Sequence[str]) -> Column:
    """Encode a string column as its index in ``levels``, or null if there is no exact match."""
    branches = " ".join(
        f"when '{level}' then {code}" for code, level in enumerate(levels)
    )
    return expr(f"case {column} {branches} end")


def class_code(label: str = "label") -> Column:
    """Encode a label as 0, 1 or 2, or null if it does not exactly match a class name."""
    return ordinal_code(label, CLASSES)


def by_class(values: Sequence, code: Column | str = "y") -> Column:
    """Look up the element of ``values`` indexed by the class code."""
    return get(lit(list(values)), code)


def class_counts(code: str = "y") -> list[Column]:
    """Build the per-class count aggregates ``n_lower``, ``n_middle`` and ``n_upper``."""
    return [
        expr(f"count_if({code} = {y}) as n_{name}") for y, name in enumerate(CLASSES)
    ]


def class_shares(total: str = "n_lower + n_middle + n_upper") -> list[Column]:
    """Compute ``<class>_share`` from the ``class_counts`` columns. Shares are null when the total is 0."""
    return [expr(f"try_divide(n_{name}, {total}) as {name}_share") for name in CLASSES]


def argmax_class(
    scores: Sequence[str] = PROBABILITY_COLUMNS, tolerance: float = 0.0
) -> Column:
    """Return the lowest class whose score is within ``tolerance`` of the maximum, or null if any score is null."""
    lower, middle, upper = scores
    cutoff = f"greatest({lower}, {middle}, {upper}) - {tolerance!r}D"
    return expr(
        f"""case when {lower} + {middle} + {upper} is null then null
                 when {lower} >= {cutoff} then {LOWER} when {middle} >= {cutoff} then {MIDDLE} else {UPPER} end"""
    )


def thresholded_class(t0_pct: str = "t0_pct", t1_pct: str = "t1_pct") -> Column:
    """Return the class with the highest probability-to-threshold ratio. The three thresholds sum to 100."""
    percentages = (t0_pct, t1_pct, f"(100 - {t0_pct} - {t1_pct})")
    return argmax_class(
        [
            f"{p} / ({pct} / 100 + 1e-10)"
            for p, pct in zip(PROBABILITY_COLUMNS, percentages)
        ]
    )


def two_stage_class(threshold: Column | float) -> Column:
    """Predict lower if ``p_lower >= threshold``, otherwise upper or middle based on ``p_upper``.

    The result is null if a required probability is null.
    """
    second_stage = expr(
        f"case when p_upper >= {SECOND_STAGE_THRESHOLD}D then {UPPER} when p_upper is not null then {MIDDLE} end"
    )
    return when(col("p_lower") >= threshold, LOWER).when(
        col("p_lower").isNotNull(), second_stage
    )


def softmax(raw_scores: Sequence[str]) -> list[Column]:
    """Compute ``p0``, ``p1`` and ``p2`` with a numerically stable softmax. All are null if any raw score is null."""
    exp_scores = [exp(col(score) - greatest(*raw_scores)) for score in raw_scores]
    return [
        (exp_score / sum(exp_scores)).alias(name)
        for exp_score, name in zip(exp_scores, PROBABILITY_COLUMNS, strict=True)
    ]
