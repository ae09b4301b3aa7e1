"""Text fingerprints and text/span comparisons based on polynomial prefix hashes.

A fingerprint holds the text's length and hash, plus prefix and suffix hashes at evenly spaced checkpoints.
Comparing two fingerprints tests equality and estimates the common prefix and suffix lengths without the original texts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, zeroifnull

from bagframe.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from bagframe.llm.corpus import unwrap_row, wrap_row
from bagframe.llm.prefix_hashes import PrefixHashes, search_match_lengths
from bagframe.llm.workers import text_udf

# Exclusive upper bound on the prefix/suffix hash pairs per fingerprint, which limits it to 512 hex digits.
N_CHECKPOINTS = 16
FINGERPRINT_DTYPE = np.dtype(">u8")

# Building the prefix hash arrays takes about 40 bytes of memory per character.
SLICE_BYTES = 256 << 10


def _checkpoint_spacing(lengths: np.ndarray) -> np.ndarray:
    """Return the checkpoint spacing, a power of two so that a longer text's checkpoints align with a shorter one's."""
    return 1 << np.frexp(lengths // N_CHECKPOINTS)[1].astype(np.int64)


def _fingerprint(texts: pa.Array) -> pa.Array:
    """Hex-encode each text as a (length, hash) pair followed by a (prefix hash, suffix hash) pair per checkpoint."""
    hashes = PrefixHashes(texts)
    rows = np.arange(len(texts))
    spacing = _checkpoint_spacing(hashes.lengths)
    n_pairs = hashes.lengths // spacing + 1
    offsets = lengths_to_offsets(n_pairs)
    pair_rows = np.repeat(rows, n_pairs)
    checkpoints = concat_ranges(np.zeros_like(n_pairs), n_pairs) * spacing[pair_rows]
    pairs = np.stack(
        [
            hashes.span(pair_rows, 0, checkpoints),
            hashes.span(
                pair_rows, hashes.lengths[pair_rows] - checkpoints, checkpoints
            ),
        ],
        1,
    )
    pairs[offsets[:-1], 0], pairs[offsets[:-1], 1] = hashes.lengths, hashes.span(
        rows, 0, hashes.lengths
    )
    pairs = pairs.astype(FINGERPRINT_DTYPE)
    return pa.array(
        [pairs[start:end].tobytes().hex() for start, end in zip(offsets, offsets[1:])],
        pa.string(),
    )


class _Checkpoints:
    def __init__(self, fingerprints: pa.Array):
        self._pairs = np.frombuffer(
            bytes.fromhex("".join(fingerprints.to_pylist())), FINGERPRINT_DTYPE
        ).reshape(-1, 2)
        self._firsts = lengths_to_offsets(pc.binary_length(fingerprints).to_numpy())[
            :-1
        ] // (4 * FINGERPRINT_DTYPE.itemsize)
        self.lengths, self.hashes = self._pairs[self._firsts].astype(np.int64).T
        self.spacing = _checkpoint_spacing(self.lengths)

    def at(self, rows: np.ndarray, lengths: np.ndarray, side: int) -> np.ndarray:
        return self._pairs[self._firsts[rows] + lengths // self.spacing[rows], side]


def _likeness(fingerprints: pa.Array, others: pa.Array) -> pa.Array:
    empty_fingerprint = _fingerprint(pa.array([""]))[0].as_py()
    left = _Checkpoints(fingerprints.fill_null(empty_fingerprint))
    right = _Checkpoints(others.fill_null(empty_fingerprint))
    step = np.maximum(left.spacing, right.spacing)
    min_lengths = np.minimum(left.lengths, right.lengths)
    max_lengths = np.maximum(left.lengths, right.lengths)

    def find_match_lengths(side: int) -> np.ndarray:
        def hashes_match(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
            return left.at(rows, steps * step[rows], side) == right.at(
                rows, steps * step[rows], side
            )

        return step * search_match_lengths(min_lengths // step, hashes_match)

    overlap = np.minimum(
        find_match_lengths(0) + find_match_lengths(1),
        np.minimum(min_lengths, max_lengths - 1),
    )
    is_equal = (min_lengths == max_lengths) & (left.hashes == right.hashes)
    return pa.array(np.where(is_equal, 1.0, overlap / np.maximum(max_lengths, 1)))


def _common_extensions(texts: pa.Array, others: pa.Array, starts: pa.Array) -> pa.Array:
    left = PrefixHashes(texts)
    right = PrefixHashes(others)
    counts = pc.list_value_length(starts).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(texts)), counts)
    left_starts, right_starts = (
        field.fill_null(-1).to_numpy().astype(np.int64)
        for field in starts.flatten().flatten()
    )
    max_lengths = np.minimum(
        left.lengths[rows] - left_starts, right.lengths[rows] - right_starts
    )

    def hashes_match(idx: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return left.span(rows[idx], left_starts[idx], lengths) == right.span(
            rows[idx], right_starts[idx], lengths
        )

    search_limits = np.where((left_starts >= 0) & (right_starts >= 0), max_lengths, 0)
    return to_list_array(
        search_match_lengths(search_limits, hashes_match), lengths_to_offsets(counts)
    )


def _span_hashes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    hashes = PrefixHashes(texts)
    counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(texts)), counts)
    starts, ends = (
        field.fill_null(0).to_numpy().clip(0, hashes.lengths[rows])
        for field in spans.flatten().flatten()
    )
    return to_list_array(
        hashes.span(rows, starts, np.maximum(ends - starts, 0)).view(np.int64),
        lengths_to_offsets(counts),
    )


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic hex fingerprint of the text. Null is treated as the empty string."""
    return text_udf(_fingerprint, "string", SLICE_BYTES)(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by their common prefix and suffix.

    The result is a lower bound and is 1 only for equal texts. The prefix and suffix lengths are each rounded down
    by at most an eighth of the longer text. Null is treated as the fingerprint of the empty string.
    """
    return text_udf(_likeness, "double")(left, right)


def span_hashes(text: Column | str, spans: Column | str) -> Column:
    """Hash each (start, end) span, given in code points. Equal substrings have equal hashes, even across texts.

    Spans are clipped to the text. A null position is treated as 0 and a null array as empty.
    """
    return text_udf(_span_hashes, "array<long>", SLICE_BYTES)(text, spans)


def common_extension_lengths(
    text: Column | str, other_text: Column | str, starts: Column | str
) -> Column:
    """Return the longest common extension, in code points, for each (start in ``text``, start in ``other_text``) pair.

    Each length is found by binary search over the prefix hashes. It is 0 if either start is null or out of bounds.
    """
    return text_udf(_common_extensions, "array<long>", SLICE_BYTES)(
        text, other_text, starts
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add ``n_chars`` and the ``fingerprint`` of ``text`` to each row, without a shuffle. Null text counts as empty."""
    n_chars = zeroifnull(length("row.text")).cast("long")
    return unwrap_row(
        wrap_row(documents), n_chars=n_chars, fingerprint=fingerprint("row.text")
    )
