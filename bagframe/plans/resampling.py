"""Class balancing jobs that resample at the household level, so household members stay together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bagframe.features.households import (
    CAPITAL_MEASURES,
    aggregate_households,
    statistic_names,
)
from bagframe.functions.aggregates import household_class
from bagframe.operators import resampling
from bagframe.operators.counts import class_sizes
from bagframe.operators.folds import household_sizes
from bagframe.operators.joins import join_lookup
from bagframe.sources.sinks import write_table, write_tables
from bagframe.sources.tables import read_train
from bagframe.sources.workspace import checkpoint, resolve_output_dir

# Features used to measure household similarity, in vector order. They are not scaled.
SIMILARITY_STATISTICS = (
    "n_rows",
    *statistic_names(("education", "hours", "birth_year"), ("mean", "std", "range")),
    *statistic_names(CAPITAL_MEASURES, ("mean", "max")),
)


def build_household_vectors(persons: DataFrame) -> DataFrame:
    """Return ``bag_id``, ``y`` and the feature ``vector`` of each labelled household, filling null features with 0."""
    households = aggregate_households(
        persons, SIMILARITY_STATISTICS, [household_class()]
    ).filter("y is not null")
    features_sql = ", ".join(
        f"zeroifnull(double({name}))" for name in SIMILARITY_STATISTICS
    )
    return checkpoint(
        households.selectExpr("bag_id", "y", f"array({features_sql}) as vector")
    )


def undersample_bags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Undersample to an equal number of households per class and write the sampled households' members.

    Returns every labelled household, with a ``kept`` flag marking those sampled.
    """
    output_dir = resolve_output_dir(spark, output_dir, "undersampled")
    persons = read_train(spark, data_dir)
    households = checkpoint(
        household_sizes(persons, household_class()).filter("y is not null")
    )
    selection = resampling.undersample(households).select(
        "bag_id", "y", "n_rows", "kept"
    )
    members = join_lookup(
        persons, selection.filter("kept").select("bag_id"), ["bag_id"], how="left_semi"
    )
    write_table(members.selectExpr(*persons.columns), output_dir, "persons")
    return selection


def minority_bag_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest same-class neighbours of each minority-class household."""
    households = build_household_vectors(read_train(spark, data_dir))
    minority_class = resampling.minority_class(class_sizes(households))
    return resampling.neighbours_in_class(households.filter(col("y") == minority_class))


def smote_bags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample households with SMOTE, write the balanced table, and return only the synthetic rows."""
    original = build_household_vectors(read_train(spark, data_dir))
    synthetic = resampling.smote(original).withColumn("is_synthetic", lit(True))
    balanced = synthetic.unionByName(
        original.withColumn("is_synthetic", lit(False)), allowMissingColumns=True
    )
    output_dir = resolve_output_dir(spark, output_dir, "smote")
    written = write_table(
        balanced.withColumnRenamed("vector", "features"), output_dir, "households"
    )
    return written.filter("is_synthetic").drop("is_synthetic")


def adasyn_bags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the minority class with ADASYN, write the results, and return each source household's sample quota.

    Households with more neighbours from other classes get larger quotas.
    """
    quotas, synthetic = resampling.adasyn(
        build_household_vectors(read_train(spark, data_dir))
    )
    output_dir = resolve_output_dir(spark, output_dir, "adasyn")
    write_tables(
        output_dir,
        quotas=quotas,
        synthetic=synthetic.withColumnRenamed("vector", "features"),
    )
    return quotas
