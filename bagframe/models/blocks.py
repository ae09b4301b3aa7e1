"""Training data as cached blocks of NumPy arrays, so that multiple fits can share one pass over the data."""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from bagframe.domain import CLASS_CODES

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A few thousand rows, stored as one array per column. A feature column is a matrix.
Block = dict[str, np.ndarray]

# Blocks are already bytes, so serialising them again would only add overhead to every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

LEFT_OUT = -1

# The number of bytes a task sorts into strata at a time, and the maximum number of rows per resulting block.
SORTED_BYTES, STRATUM_ROWS = 100_000_000, 32_768

# If stratifying by weight would produce more strata than this, weights are stored per row instead.
MOST_STRATA = 64


@dataclass(frozen=True)
class FitSpec:
    """The specification of one model fit: its Spark ML settings, input columns and held-out fold.

    ``targets`` maps each class to its training target, or to ``LEFT_OUT`` to exclude it.
    """

    name: str
    settings: Mapping[str, object]
    features: str = "features"
    weight: str = "weight"
    fold: int | None = None
    targets: Sequence[int] = CLASS_CODES

    def rows(self, block: Block) -> np.ndarray:
        """Return the indices of the training rows in the block."""
        train_mask = (
            np.ones(len(block["y"]), bool)
            if self.fold is None
            else block["fold"] != self.fold
        )
        for code, target in enumerate(self.targets):
            if target == LEFT_OUT:
                train_mask &= block["y"] != code
        return np.flatnonzero(train_mask)

    def learns_from(self, block: Block) -> bool:
        """Return whether to train on a block whose rows all have the same fold and class."""
        return (
            block["fold"].item() != self.fold
            and self.targets[block["y"].item()] != LEFT_OUT
        )


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a vector, or a list column to a matrix. Like Spark ML, reject NaN and infinity."""
    is_matrix = isinstance(column, pa.ListArray | pa.LargeListArray)
    values = (
        column.flatten().fill_null(0).to_numpy().reshape(len(column), -1)
        if is_matrix
        else column.to_numpy()
    )
    if not np.isfinite(values).all():
        raise ValueError("Features and weights must not be NaN or infinite")
    return values


def batch_blocks(blocks: Iterable[Block], n_bytes: int) -> Iterator[list[Block]]:
    """Group consecutive blocks into batches, yielding each as soon as it reaches ``n_bytes``."""
    batch, batch_bytes = [], 0
    for block in blocks:
        batch.append(block)
        batch_bytes += sum(values.nbytes for values in block.values())
        if batch_bytes >= n_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _group_equal_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups rows with equal values in all columns, and the group boundaries."""
    order = np.lexsort(columns)
    return order, 1 + np.flatnonzero(
        np.any([np.diff(column.take(order)) != 0 for column in columns], axis=0)
    )


def by_stratum(blocks: Iterable[Block], weights: Sequence[str]) -> Iterator[Block]:
    """Regroup rows into blocks of a single fold and class, so that a fit uses either all of a block or none of it.

    Rows are also stratified by weight if the weights have low cardinality. Any of these columns that is constant
    within a block is stored as a single value. Matrices are transposed to one row per feature.
    """
    for batch in batch_blocks(blocks, SORTED_BYTES):
        merged = {
            name: np.concatenate([block[name] for block in batch]) for name in batch[0]
        }
        order, boundaries = _group_equal_rows(
            [merged[name] for name in ("fold", "y", *weights)]
        )
        if len(boundaries) >= MOST_STRATA:
            order, boundaries = _group_equal_rows([merged["fold"], merged["y"]])
        for stratum in np.split(order, boundaries):
            for row_indices in np.array_split(
                stratum, math.ceil(len(stratum) / STRATUM_ROWS)
            ):
                block = {
                    name: np.ascontiguousarray(values.take(row_indices, axis=0).T)
                    for name, values in merged.items()
                }
                constant_cols = [
                    name
                    for name in ("fold", "y", *weights)
                    if (block[name] == block[name][0]).all()
                ]
                yield block | {name: block[name][:1].copy() for name in constant_cols}


def to_blocks(
    df: DataFrame,
    prepare: Callable[[Block], Block] = dict,
    partitions: int | None = None,
) -> RDD:
    """Convert a DataFrame to an RDD of blocks, evenly repartitioned if ``partitions`` is given."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = prepare(
                {name: to_numpy(batch[name]) for name in batch.column_names}
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    serialized_df = df.mapInArrow(serialize_batches, "block binary")
    serialized_df = (
        serialized_df.repartition(partitions) if partitions else serialized_df
    )
    return serialized_df.rdd.map(lambda row: pickle.loads(row.block))


def to_cached_blocks(df: DataFrame) -> RDD:
    """Convert a DataFrame to a persisted RDD of blocks. The caller must unpersist it."""
    return to_blocks(df).persist(BLOCK_STORAGE)
