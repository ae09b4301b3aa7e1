"""Many-to-one lookup joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from bagframe.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from bagframe.sources.workspace import checkpoint

SALT_COLUMN = "_salt"
SALT_BUCKETS_COLUMN = "_pieces"

# Caps the size of the broadcast hot-key list (two numbers per key). A key that does not make the list holds less
# than 1 / MAX_HOT_KEYS of the rows and is processed unsalted, like any other key.
MAX_HOT_KEYS = 100_000
MAX_SALT_BUCKETS = 100_000

# Joins a DataFrame to a lookup table whose size has already been estimated.
Join = Callable[[DataFrame], DataFrame]


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row: 8 bytes per field, plus the contents of strings and numeric arrays."""
    terms = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            terms.append(f"coalesce(8 * array_size(`{field.name}`) + 16, 0)")
    return expr(" + ".join(terms))


@dataclass(frozen=True)
class LookupTable:
    """A materialised table with one or a few rows per join key, and an upper bound on its size in bytes."""

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def measure(cls, lookup_df: DataFrame, keys: Sequence[str]) -> "LookupTable":
        """Checkpoint the lookup table and estimate its size in bytes."""
        materialised_df = checkpoint(lookup_df)
        return cls(
            materialised_df,
            keys,
            materialised_df.agg(F.sum(estimate_row_bytes(materialised_df))).first()[0]
            or 0,
        )

    def join(
        self, df: DataFrame, *, row_key: str = "row_id", how: str = "left"
    ) -> DataFrame:
        """Join ``df`` to the table, using a broadcast join if the table is small and a salted shuffle join otherwise.

        ``row_key`` is a column that distinguishes rows with the same join key. ``how`` is ``left``, ``inner``,
        ``left_semi`` or ``left_anti``.
        """
        return self.join_for(df, row_key=row_key, how=how)(df)

    def join_for(
        self, keys_df: DataFrame, *, row_key: str = "row_id", how: str = "left"
    ) -> Join:
        """Return a reusable ``join`` for DataFrames with the same keys as ``keys_df``, detecting hot keys only once."""
        if self.n_bytes <= BROADCAST_BYTES.get(keys_df.sparkSession):
            return lambda df: df.join(broadcast(self.table), list(self.keys), how)
        hot_keys = HotKeys(keys_df, self.keys)
        salted_keys = [*self.keys, SALT_COLUMN]
        return (
            lambda df: hot_keys.scatter(df, row_key)
            .join(hot_keys.replicate(self.table), salted_keys, how)
            .drop(SALT_COLUMN)
        )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    row_key: str = "row_id",
    how: str = "left",
) -> DataFrame:
    """Estimate the size of ``lookup_df`` and join ``df`` to it. See ``LookupTable.join``."""
    return LookupTable.measure(lookup_df, keys).join(df, row_key=row_key, how=how)


class HotKeys:
    """Detects and salts skewed keys, including null, that have too many rows for a single task.

    Keys are tracked by hash. A collision salts a non-skewed key unnecessarily, but consistently on both join sides.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        threshold = HOT_KEY_ROWS.get(df.sparkSession)
        self._key_hash = xxhash64(*keys).alias("_key_hash")
        hot_counts_df = (
            df.groupBy(self._key_hash).count().filter(col("count") > threshold)
        )
        n_buckets = least(ceil(col("count") / threshold), lit(MAX_SALT_BUCKETS))
        self._listed = checkpoint(
            hot_counts_df.orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
            .select("_key_hash", n_buckets.alias(SALT_BUCKETS_COLUMN))
        )

    def any(self) -> bool:
        return not self._listed.isEmpty()

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        joined_df = df.select("*", self._key_hash).join(
            broadcast(self._listed), "_key_hash", "left"
        )
        return joined_df.drop("_key_hash").fillna(1, [SALT_BUCKETS_COLUMN])

    def scatter(self, df: DataFrame, row_key: str) -> DataFrame:
        """Add a salt to each row. It is a hash of ``row_key``, so task retries are deterministic."""
        return (
            self._with_pieces(df)
            .withColumn(SALT_COLUMN, pmod(xxhash64(row_key), SALT_BUCKETS_COLUMN))
            .drop(SALT_BUCKETS_COLUMN)
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = sequence(lit(0).cast("long"), col(SALT_BUCKETS_COLUMN) - 1)
        return (
            self._with_pieces(lookup_df)
            .withColumn(SALT_COLUMN, explode(salts))
            .drop(SALT_BUCKETS_COLUMN)
        )

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the DataFrame into rows with non-skewed keys and rows with hot keys."""
        annotated_df = self._with_pieces(df)
        return annotated_df.filter(col(SALT_BUCKETS_COLUMN) == 1).drop(
            SALT_BUCKETS_COLUMN
        ), annotated_df.filter(col(SALT_BUCKETS_COLUMN) > 1).drop(SALT_BUCKETS_COLUMN)
