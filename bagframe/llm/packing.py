"""Sequence packing by dataset decomposition (Pouransari et al., 2024), using power-of-two sequence lengths.

Each document is chunked by the binary decomposition of its token count, and chunks of equal length form a bucket from
which batches are sampled. No padding is needed, no tokens are dropped, and no sequence crosses a document boundary.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_count, col, pmod, row_number, shiftleft, xxhash64

from bagframe.llm.arrays import to_binary_array, lengths_to_offsets
from bagframe.llm.tokens import encoder_for
from bagframe.llm.workers import add_library_to_worker_path, iter_text_slices

CHUNK_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"

# Larger than usual, because every slice is matched against the worker's entire word cache.
SLICE_BYTES = 4 << 20

# Bit offset of the bucket within a sequence id.
BUCKET_SHIFT = 48


def power_of_two_chunks(
    n_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length in token order: full-length chunks, then decreasing lengths."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = n_tokens[:, None] // lengths
    counts[:, 1:] %= 2
    doc_indices, length_indices = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
    )
    return doc_indices, lengths[length_indices]


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into power-of-two chunks of at most ``max_length``.

    Each chunk has ``doc_id``, ``start`` (its token offset), ``length``, ``ids`` (little-endian uint32) and
    ``doc_tokens``. Other columns are dropped. A null or empty text yields only ``end_id``. Every row is packed,
    including duplicates and rows with a null id.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two")
    add_library_to_worker_path(documents.sparkSession)
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_offsets = encoder_for(tokenizer_json.value).encode(batch["text"])
        n_tokens = np.diff(doc_offsets) + 1
        doc_indices, lengths = power_of_two_chunks(n_tokens, max_length)
        chunk_offsets = lengths_to_offsets(lengths)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1] - lengths_to_offsets(n_tokens)[doc_indices],
                "length": lengths,
                "ids": to_binary_array(
                    np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False),
                    chunk_offsets,
                ),
                "doc_tokens": n_tokens[doc_indices],
            }
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                chunk_batch(batch[row_slice])
                for row_slice in iter_text_slices(batch["text"], SLICE_BYTES)
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        chunk_partition, CHUNK_SCHEMA
    )


def bucket_chunks(chunks: DataFrame, num_shards: int = 4096) -> DataFrame:
    """Turn each chunk into a sequence by adding its ``bucket`` (log2 of its length) and a unique ``sequence_id``.

    Sorting by this id groups the sequences by bucket, in pseudorandom order within each. Buckets are numbered in
    ``num_shards`` shards, so even the largest is spread across the cluster. The ids are deterministic but have gaps.
    """
    shard_window = Window.partitionBy("bucket", "_shard").orderBy(
        "_draw", "doc_id", "start"
    )
    id_in_bucket = (
        row_number().over(shard_window).cast("long") - 1
    ) * num_shards + col("_shard")
    return (
        chunks.withColumns(
            {"bucket": bit_count(col("length") - 1), "_draw": xxhash64("*")}
        )
        .withColumn("_shard", pmod("_draw", num_shards))
        .withColumn(
            "sequence_id",
            shiftleft(col("bucket").cast("long"), BUCKET_SHIFT) + id_in_bucket,
        )
        .drop("_draw", "_shard")
    )


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Pack documents into training sequences. Write them partitioned by ``bucket`` to read one length at a time."""
    return bucket_chunks(
        tokenize_and_chunk(documents, tokenizer_file, end_id, max_length)
    )
