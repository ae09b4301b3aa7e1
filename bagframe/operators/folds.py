"""Grouped cross-validation folds that keep each household in a single fold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from bagframe.domain import N_FOLDS, SEED
from bagframe.functions.aggregates import household_class
from bagframe.functions.classes import class_counts, class_shares
from bagframe.operators.joins import join_lookup
from bagframe.operators.ordering import SortOrder, with_position

NO_FOLD = -1


def household_sizes(persons_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``n_rows`` and any extra aggregates per household."""
    return (
        persons_df.filter("bag_id is not null")
        .groupBy("bag_id")
        .agg(count("*").alias("n_rows"), *extra_aggs)
    )


def assign_folds_round_robin(
    households_df: DataFrame, strata: SortOrder = ()
) -> DataFrame:
    """Add ``fold`` by assigning households round-robin, largest (``n_rows``) first.

    Households are sorted by stratum and then by size, so the folds are balanced on both.
    """
    ranked_df = with_position(households_df, [*strata, desc("n_rows"), "bag_id"])
    return ranked_df.withColumn("fold", expr(f"int(position % {N_FOLDS})")).drop(
        "position"
    )


def balanced_folds(persons_df: DataFrame) -> DataFrame:
    """Assign folds whose row counts differ by at most the size of the largest household."""
    return assign_folds_round_robin(household_sizes(persons_df))


def stratified_folds(persons_df: DataFrame) -> DataFrame:
    """Assign folds stratified by class and household size. Unlabelled households form their own stratum."""
    return assign_folds_round_robin(
        household_sizes(persons_df, household_class()), strata=["y"]
    )


def with_balanced_fold(persons_df: DataFrame) -> DataFrame:
    """Add the household's balanced ``fold`` to each person, dropping persons without a household."""
    folds_df = balanced_folds(persons_df).select("bag_id", "fold")
    return join_lookup(
        persons_df.filter("bag_id is not null"), folds_df, ["bag_id"], how="inner"
    )


def hashed_fold(seed: int = SEED) -> Column:
    """Derive the fold from a hash of the household id, which needs no shuffle and is stable as data is added."""
    return expr(
        f"if(bag_id is null, null, int(pmod(xxhash64({seed}, bag_id), {N_FOLDS})))"
    )


def audit_folds(scores_df: DataFrame) -> DataFrame:
    """Report the size, class distribution and number of households leaking across folds, per model and fold."""
    households_df = (
        scores_df.fillna(NO_FOLD, ["fold"])
        .groupBy("model", "bag_id", "fold")
        .agg(count("*").alias("n_rows"), *class_counts("y_true"))
        .withColumn("n_folds", count("*").over(Window.partitionBy("model", "bag_id")))
    )
    return (
        households_df.groupBy("model", "fold")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_lower", "n_middle", "n_upper")
            ),
            count("bag_id").alias("n_bags"),
            expr("count_if(bag_id is not null and n_folds > 1) as split_bags"),
        )
        .withColumn("is_clean", expr("split_bags = 0"))
        .select(
            "model",
            "fold",
            "n_rows",
            "n_bags",
            "split_bags",
            "is_clean",
            *class_shares(),
        )
    )
