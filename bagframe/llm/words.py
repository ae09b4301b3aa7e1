"""Vectorised word tokenization, and hashing of words and word windows (n-grams)."""

import hashlib
import string

import numpy as np
import pyarrow as pa

from bagframe.llm.arrays import lengths_to_offsets, concat_ranges

SPACE = ord(" ")
UINT64_BYTES = 8
PADDING = b" " * UINT64_BYTES
IS_ASCII_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])

# Slices up to this many bytes use vectorised hashing, eight bytes per step; longer ones are hashed individually.
SHORT_SLICE_BYTES = 64
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(UINT64_BYTES + 1)], np.uint64
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


def build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps ASCII separators to spaces and optionally lower-cases A to Z."""
    table = bytes(SPACE if chr(code) in separators else code for code in range(256))
    return table.lower() if fold_case else table


WHITESPACE_TABLE = build_translation_table(string.whitespace, fold_case=False)
WHITESPACE_LOWERCASE_TABLE = build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC_LOWERCASE_TABLE = build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), fold_case=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= FIRST_MULTIPLIER
    values ^= values >> 27
    values *= SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_slices(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each slice of ``data``, which must end in ``PADDING``. Seeds give independent hashes."""
    uint64_view = np.ndarray(len(data) - UINT64_BYTES + 1, "<u8", data, strides=1)
    length_seeds = mix64(
        np.arange(SHORT_SLICE_BYTES + 1, dtype=np.uint64)
        + np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    )
    hashes = mix64(
        length_seeds.take(lengths, mode="clip")
        ^ (uint64_view[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )
    pending = np.flatnonzero(lengths > UINT64_BYTES)
    for offset in range(UINT64_BYTES, SHORT_SLICE_BYTES, UINT64_BYTES):
        remaining_bytes = lengths[pending] - offset
        chunks = uint64_view[starts[pending] + offset] & LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining_bytes > UINT64_BYTES]
    for i in pending:
        digest = hashlib.blake2b(
            data[starts[i] : starts[i] + lengths[i]],
            digest_size=8,
            salt=seed.to_bytes(8),
        )
        hashes[i] = int.from_bytes(digest.digest())
    return hashes


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` hashes along the first axis, indexed by window start."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        covered += step
    return hashes


def _split_trailing_punctuation(
    data: np.ndarray, edges: np.ndarray, punctuation: bytes
) -> np.ndarray:
    last_positions = edges[1::2] - 1
    split_indices = np.flatnonzero(
        np.isin(data[last_positions], list(punctuation))
        & IS_ASCII_ALPHANUMERIC[data[last_positions - 1]]
    )
    return np.insert(
        edges,
        np.repeat(2 * split_indices + 1, 2),
        np.repeat(last_positions[split_indices], 2),
    )


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. ``bounds`` holds the word offsets of each text.

    A word-final ``punctuation`` character that follows an ASCII letter or digit is split into a separate word.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, rule: bytes, punctuation: bytes = b""
    ):
        encoded = to_utf8_bytes(texts)
        self.data = b" ".join([b"", *encoded, PADDING]).translate(rule)
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        if punctuation:
            self._edges = _split_trailing_punctuation(
                np.frombuffer(self.data, np.uint8), self._edges, punctuation
            )
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.text_starts = 1 + lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64) + 1
        )
        self.bounds = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.bounds)

    def hashes(
        self, indices: np.ndarray | slice = slice(None), seed: int = 0
    ) -> np.ndarray:
        return hash_slices(
            self.data,
            self.starts[indices],
            self.ends[indices] - self.starts[indices],
            seed,
        )

    def hashes_of_windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute ``window_hashes`` at the given starts only, without hashing words outside those windows."""
        word_indices = np.arange(length)[:, None] + starts
        return window_hashes(
            self.hashes(word_indices.ravel()).reshape(word_indices.shape), length
        )[0]

    def window_counts(self, length: int) -> np.ndarray:
        return np.maximum(self.counts - length + 1, 0)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], self.window_counts(length))

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, indices, "right") - 1

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the given words as a binary array."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), max(len(self._edges) - 1, 0), buffers
        ).take(2 * indices)
