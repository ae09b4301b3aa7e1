"""Wu-Manber (1994) multi-pattern search over words instead of characters.

A cursor inspects only the block of words at the end of its window, and the shift table gives the distance to skip.
On a zero shift, the patterns ending in that block are filtered by their prefix block and verified word by word.
Many cursors advance at once, each through its own lane of the text, so every step is a vectorised operation.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bagframe.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from bagframe.llm.words import TokenizedTexts

MAX_BLOCK_WORDS = 3
LANE_STEPS = 4

# Minimum number of shift table slots per pattern block, so that most slots allow the maximum shift.
SLOTS_PER_BLOCK = 4


class PatternSet:
    """An index of the distinct sequences of ``length`` words at the given starts, and the source texts of each."""

    def __init__(self, words: TokenizedTexts, starts: np.ndarray, length: int):
        self.length = length
        self._block = min(MAX_BLOCK_WORDS, (length + 1) // 2)
        encoded = self._spell(words, starts).dictionary_encode()
        self._patterns = encoded.dictionary
        pattern_ids = encoded.indices.to_numpy()
        starts = starts[np.argsort(pattern_ids, kind="stable")]
        self._holders = words.text_of(starts)
        self._holder_bounds = lengths_to_offsets(np.bincount(pattern_ids))
        starts = starts[self._holder_bounds[:-1]]

        max_shift = length - self._block + 1
        self._slot_bits = (SLOTS_PER_BLOCK * len(starts) * max_shift).bit_length()
        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self._shifts[self._slots(words, starts + offset)] = max_shift - 1 - offset

        keys = self._bucket_keys(words, starts)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def _spell(self, words: TokenizedTexts, starts: np.ndarray) -> pa.Array:
        window_words = words.spelled((starts[:, None] + np.arange(self.length)).ravel())
        windows = to_list_array(window_words, np.arange(len(starts) + 1) * self.length)
        return pc.binary_join(windows, pa.scalar(b" ", window_words.type))

    def _slots(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        return (
            words.hashes_of_windows(starts, self._block) >> (64 - self._slot_bits)
        ).astype(np.int64)

    def _bucket_keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Return keys that sort patterns by suffix hash, then by prefix hash."""
        return self._slots(
            words, starts + self.length - self._block
        ) << self._slot_bits | self._slots(words, starts)

    def _stops(self, words: TokenizedTexts) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        words_per_lane = LANE_STEPS * self.length
        n_lanes = -(-words.window_counts(self.length) // words_per_lane)
        cursors = np.repeat(
            words.bounds[:-1], n_lanes
        ) + words_per_lane * concat_ranges(np.zeros_like(n_lanes), n_lanes)
        limits = np.minimum(
            cursors + words_per_lane,
            np.repeat(words.bounds[1:] - self.length + 1, n_lanes),
        )
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(words, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.sort(np.concatenate(candidates))

    def search(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern id of every match, ordered by position."""
        candidates = self._stops(words)
        keys = self._bucket_keys(words, candidates)
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        starts = np.repeat(candidates, high - low)
        pattern_ids = self._by_bucket[concat_ranges(low, high - low)]
        is_match = pc.equal(
            self._spell(words, starts), self._patterns.take(pattern_ids)
        ).to_numpy(zero_copy_only=False)
        return starts[is_match], pattern_ids[is_match]

    def holders(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the distinct indices of the source texts of the given patterns."""
        pattern_ids = np.unique(pattern_ids)
        low = self._holder_bounds[pattern_ids]
        high = self._holder_bounds[pattern_ids + 1]
        return np.unique(self._holders[concat_ranges(low, high - low)])
