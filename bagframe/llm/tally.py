"""Corpus-wide aggregation of text windows, shuffled as packed binary messages instead of individual rows.

Documents are partitioned into blocks of a few megabytes, and the hash range into the same number of buckets. Each
block pre-aggregates its entries and sends one packed request to each bucket. The bucket aggregates its requests and
returns totals in request order, so messages need no document ids or positions. A block sends each hash only once,
which prevents bucket skew from a passage that appears in a large share of the documents.

Blocks and buckets are grouped by key, so a retried task produces identical messages. Messages shrink as the number
of blocks grows, down to one entry each at several terabytes; a larger block size delays this.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from bagframe.llm.arrays import (
    KeyGroups,
    to_binary_array,
    from_binary_array,
    find_run_starts,
)
from bagframe.llm.workers import add_library_to_worker_path
from bagframe.settings import IntSetting

# Target bytes of text per block. A task needs about twenty times this much memory.
BLOCK_BYTES = IntSetting("spark.bagframe.llm.blockBytes", 6 << 20)

# Lower bound on block size when a small corpus is split further to give every task a block.
MIN_BLOCK_BYTES = 64 << 10

MAX_COUNT = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class Aggregator:
    """An aggregation spec: the label and value dtypes, and a function that reduces each run of values in an array."""

    label_type: type
    value_type: type
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _saturating_sum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.add.reduceat(values, starts, dtype=np.int64), MAX_COUNT
    ).astype(values.dtype)


def _reduce_min(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, starts)


# For prefiltering. 32-bit label collisions inflate about one count in 4,000; counts are never too low below MAX_COUNT.
COUNT_AGGREGATOR = Aggregator(np.uint32, np.uint16, _saturating_sum)

# For final decisions. Two entries collide only if they share both a bucket and a 64-bit label.
MIN_AGGREGATOR = Aggregator(np.uint64, np.int64, _reduce_min)


class Entries(NamedTuple):
    """Entries to aggregate. The upper 32 bits of a hash select the bucket, and the label is the key within it."""

    hashes: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @classmethod
    def to_count(cls, hashes: np.ndarray) -> "Entries":
        return cls(
            hashes,
            hashes.astype(COUNT_AGGREGATOR.label_type),
            np.ones(len(hashes), COUNT_AGGREGATOR.value_type),
        )


class Block(Protocol):
    """An operator's parsed representation of the rows in one block."""

    entries: Entries

    def conclude(self, totals: np.ndarray) -> pa.Table:
        """Return the block's result, given the corpus-wide aggregate for each of its entries."""


def _plan_tasks_and_blocks(spark: SparkSession, n_bytes: int) -> tuple[int, int]:
    n_tasks = max(
        1,
        min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            n_bytes // MIN_BLOCK_BYTES,
        ),
    )
    return n_tasks, n_tasks * max(
        1, math.ceil(n_bytes / n_tasks / BLOCK_BYTES.get(spark))
    )


def aggregate_blocks(
    df: DataFrame,
    n_bytes: int,
    aggregator: Aggregator,
    read_block: Callable[[pa.Table], Block],
    schema: str,
) -> DataFrame:
    """Return all block results with the given schema. ``df`` holds ``n_bytes`` of text and is partitioned by ``doc``."""
    add_library_to_worker_path(df.sparkSession)
    n_tasks, n_blocks = _plan_tasks_and_blocks(df.sparkSession, n_bytes)

    def build_requests(block: pa.Table) -> pa.Table:
        hashes, labels, values = read_block(block).entries
        groups = KeyGroups(hashes)
        distinct_indices = groups.members()
        buckets = ((hashes[distinct_indices] >> 32) * n_blocks >> 32).astype(np.int32)
        offsets = np.append(find_run_starts(buckets), len(buckets))
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]],
                "sender": pa.repeat(block["block"][0], len(offsets) - 1),
                "labels": to_binary_array(labels[distinct_indices], offsets),
                "subtotals": to_binary_array(
                    groups.total(values, aggregator.combine), offsets
                ),
            }
        )

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        labels, offsets = from_binary_array(requests["labels"], aggregator.label_type)
        subtotals, _ = from_binary_array(requests["subtotals"], aggregator.value_type)
        groups = KeyGroups(labels)
        totals = to_binary_array(
            groups.hand_out(groups.total(subtotals, aggregator.combine)), offsets
        )
        return requests.select(["bucket", "sender"]).append_column("totals", totals)

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        parsed_block = read_block(block)
        totals, _ = from_binary_array(
            responses.sort_by("bucket")["totals"], aggregator.value_type
        )
        return parsed_block.conclude(
            KeyGroups(parsed_block.entries.hashes).hand_out(totals)
        )

    def group_round_robin(input_df: DataFrame, id_col: str) -> GroupedData:
        """Assign groups to partitions by id, since hash partitioning so few groups would cause heavy skew."""
        return input_df.repartitionById(n_tasks, id_col).groupBy(id_col)

    # The plan reads these blocks twice, but Spark shuffles them only once.
    blocks = group_round_robin(
        df.withColumn("block", pmod(xxhash64("doc"), n_blocks).cast("int")), "block"
    )
    requests_df = blocks.applyInArrow(
        build_requests, "bucket int, sender int, labels binary, subtotals binary"
    )
    responses_df = group_round_robin(requests_df, "bucket").applyInArrow(
        aggregate_bucket, "bucket int, sender int, totals binary"
    )
    return blocks.cogroup(group_round_robin(responses_df, "sender")).applyInArrow(
        finalize_block, schema
    )
