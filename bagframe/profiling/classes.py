"""Class distribution reports: overall, by category and by education tier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, expr

from bagframe.domain import EDUCATION_TIERS
from bagframe.functions.classes import (
    class_code,
    class_counts,
    class_shares,
    ordinal_code,
)
from bagframe.operators.columns import text_columns
from bagframe.operators.counts import with_global_aggregates
from bagframe.operators.encoding import category_counts
from bagframe.operators.ordering import top_k_per_group
from bagframe.sources.workspace import checkpoint

# Columns with more than MANY_CATEGORIES categories report only the SHOWN_CATEGORIES most frequent ones.
MANY_CATEGORIES, SHOWN_CATEGORIES = 15, 10


def balance(persons: DataFrame) -> DataFrame:
    """Count rows and households per raw label, and flag the minority and majority among the valid classes."""
    label_counts = (
        persons.filter("label is not null")
        .groupBy("label")
        .agg(count("*").alias("n_rows"), count_distinct("bag_id").alias("n_bags"))
        .withColumn("is_class", class_code().isNotNull())
    )
    return with_global_aggregates(
        label_counts,
        labelled=F.sum("n_rows"),
        minority=expr("min(if(is_class, struct(n_rows, label), null)).label"),
        majority=expr("min(if(is_class, struct(-n_rows, label), null)).label"),
        majority_rows=expr("max(if(is_class, n_rows, null))"),
    ).selectExpr(
        "label",
        "n_rows",
        "n_bags",
        "100 * n_rows / labelled as pct",
        "label <=> minority as is_minority",
        "label <=> majority as is_majority",
        "if(is_class, majority_rows / n_rows, null) as imbalance_ratio",
    )


def shares_by_category(persons: DataFrame) -> DataFrame:
    """Return class shares per category of each string column.

    High-cardinality columns are limited to their most frequent categories.
    """
    encoded = persons.withColumn("y", class_code())
    counts = checkpoint(
        category_counts(encoded, text_columns(persons), *class_counts()).filter(
            "category is not null"
        )
    )
    cardinalities = counts.groupBy("feature").agg(count("*").alias("n_categories"))
    return (
        top_k_per_group(
            counts, ["feature"], [desc("n_rows"), "category"], MANY_CATEGORIES
        )
        .join(cardinalities, "feature")
        .filter(f"n_categories <= {MANY_CATEGORIES} or rank <= {SHOWN_CATEGORIES}")
        .withColumn("n_rows", expr("n_lower + n_middle + n_upper"))
        .filter("n_rows > 0")
        .select("feature", "category", "n_categories", "n_rows", *class_shares())
    )


def shares_by_education_tier(persons: DataFrame) -> DataFrame:
    """Return class counts and shares for each education tier."""
    return (
        persons.withColumns(
            {
                "y": class_code(),
                "tier_order": ordinal_code("education_tier", EDUCATION_TIERS),
            }
        )
        .filter("y is not null and tier_order is not null")
        .groupBy("education_tier", "tier_order")
        .agg(*class_counts())
        .select("*", *class_shares())
    )
