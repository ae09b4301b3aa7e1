"""Attach group aggregates to every row, using a salted join to handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, pmod, xxhash64

from bagframe.settings import IntSetting

# Maximum number of tasks that the rows of one group are distributed across.
SALT_BUCKETS = IntSetting("spark.bagframe.llm.salts", 1_024)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    aggregates: Sequence[Column] = (),
    refine: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Aggregate by ``keys`` and join the result back, like a window aggregate but without forcing a group into one task.

    Rows are salted by a hash of ``salt_cols``. Each group's aggregate is replicated only for the salts it contains,
    so hot keys need not be detected up front and small groups add no overhead. ``refine`` may add columns to the
    aggregated groups or filter them, which also drops their rows. Keys must not be null. The input is read twice.
    """
    salt = pmod(xxhash64(*salt_cols), SALT_BUCKETS.get(df.sparkSession)).cast("int")
    salted = df.withColumn("_salt", salt)
    groups = refine(
        salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"), *aggregates)
    )
    return salted.join(
        groups.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")
