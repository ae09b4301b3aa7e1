"""Bloom filter cascade for exact membership tests over a known universe of keys (Larisch et al., 2017).

The first filter holds the listed keys. The second holds the first filter's false positives from the universe, the
third holds the listed keys that are false positives of the second, and so on until a filter has no false positives.
A key is listed if it passes an odd number of filters before being rejected or reaching the end of the cascade.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, explode, expr, lit

from bagframe.llm.arrays import to_list_array, lengths_to_offsets
from bagframe.llm.words import PADDING, hash_slices, mix64, to_utf8_bytes
from bagframe.llm.workers import text_udf
from bagframe.sources.workspace import Scratch

WORD_BITS = 64


def _bit_positions(keys: pa.Array, n_bits: int, n_probes: int, seed: int) -> np.ndarray:
    encoded = to_utf8_bytes(keys)
    lengths = np.fromiter(map(len, encoded), np.int64)
    hashes = hash_slices(
        b"".join([*encoded, PADDING]), lengths_to_offsets(lengths)[:-1], lengths, seed
    )
    return (
        mix64(hashes[:, None] + np.arange(n_probes, dtype=np.uint64)) % n_bits
    ).astype(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray
    n_probes: int
    seed: int

    @classmethod
    def build(
        cls, keys_df: DataFrame, n_keys: int, bits_per_key: int, seed: int
    ) -> "BloomFilter":
        """Build a filter from the keys. Bits are aggregated in Spark, so the driver only collects 64-bit words."""
        words = np.zeros(math.ceil(n_keys * bits_per_key / WORD_BITS), np.int64)
        n_bits = len(words) * WORD_BITS
        n_probes = max(1, round(bits_per_key * math.log(2)))

        def bit_positions(batch: pa.Array) -> pa.Array:
            return to_list_array(
                _bit_positions(batch, n_bits, n_probes, seed).ravel(),
                np.arange(len(batch) + 1) * n_probes,
            )

        nonzero_words = (
            keys_df.select(
                explode(text_udf(bit_positions, "array<long>")("key")).alias("bit")
            )
            .groupBy(expr(f"bit div {WORD_BITS} as word"))
            .agg(expr(f"bit_or(shiftleft(1L, int(bit % {WORD_BITS}))) as bits"))
            .toArrow()
        )
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words, n_probes, seed)

    def admits(self, keys: pa.Array) -> np.ndarray:
        word, bit = np.divmod(
            _bit_positions(keys, len(self.words) * WORD_BITS, self.n_probes, self.seed),
            WORD_BITS,
        )
        return (self.words[word] >> bit & 1).all(axis=1)

    def admitted(self, keys_df: DataFrame) -> DataFrame:
        broadcast_filter = keys_df.sparkSession.sparkContext.broadcast(self)

        def might_contain(batch: pa.Array) -> pa.Array:
            return pa.array(broadcast_filter.value.admits(batch))

        return keys_df.filter(text_udf(might_contain, "boolean")("key"))


def _subtract_keys(keys_df: DataFrame, listed_df: DataFrame) -> DataFrame:
    flagged_df = keys_df.withColumn("is_listed", lit(False)).union(
        listed_df.withColumn("is_listed", lit(True))
    )
    return (
        flagged_df.groupBy("key")
        .agg(bool_or("is_listed").alias("is_listed"))
        .filter("not is_listed")
        .select("key")
    )


@dataclass(frozen=True)
class BloomCascade:
    levels: Sequence[BloomFilter]

    @classmethod
    def build(
        cls, listed_df: DataFrame, universe_df: DataFrame, bits_per_key: int = 12
    ) -> "BloomCascade":
        """Build a cascade that encodes which keys are listed. Both inputs have a single string column, ``key``.

        The universe is scanned once and may contain duplicates. Only the few keys that pass the first filter
        are shuffled.
        """
        levels = []
        include_df = listed_df
        exclude_df = universe_df
        with Scratch(listed_df.sparkSession) as scratch:
            while n_keys := include_df.count():
                levels.append(
                    BloomFilter.build(
                        include_df, n_keys, bits_per_key, seed=len(levels)
                    )
                )
                matched_df = levels[-1].admitted(exclude_df)
                false_positives_df = (
                    _subtract_keys(matched_df, listed_df)
                    if exclude_df is universe_df
                    else matched_df
                )
                include_df, exclude_df = scratch.store(false_positives_df), include_df
        return cls(levels)

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test membership. Exact for listed keys and keys in the universe; other keys may be false positives."""
        is_listed = np.zeros(len(keys), bool)
        pending = np.arange(len(keys))
        for level in self.levels:
            pending = pending[level.admits(keys.take(pending))]
            is_listed[pending] = ~is_listed[pending]
        return is_listed
