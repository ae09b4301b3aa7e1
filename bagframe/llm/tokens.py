"""Token id encoding from a ``tokenizers`` file, with per-word caching where the tokenizer allows it."""

from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bagframe.llm.arrays import KeyGroups, lengths_to_offsets, concat_ranges
from bagframe.llm.words import WHITESPACE_TABLE, TokenizedTexts

# A worker clears its cache of words and token ids once it exceeds this size.
MEMORY_BYTES = 96 << 20
WORDS_PER_CALL = 256

# Candidate pre-tokenization rules. Splitting off full stops and commas yields a third fewer distinct words.
CUTS = ((WHITESPACE_TABLE, b".,"), (WHITESPACE_TABLE, b""))

# A tokenizer that is sensitive to whitespace or neighbouring words encodes this differently after pre-tokenization.
PROBE = " The CAT's  hat,\tthe 12, 3.\n\n(of the) É \u0301x New York, U.S.\r\nit 's . .\v<|endoftext|>\fetc. Mr. end. "


class Encoder:
    """Produces the same ids as the underlying tokenizer, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([PROBE, *(f"a {token} b{token}." for token in added_tokens)])
        expected_ids = self._encode_whole(probe)[0]
        compatible_rules = (
            rule
            for rule in CUTS
            if np.array_equal(
                self._encode_words(TokenizedTexts(probe, *rule))[0], expected_ids
            )
        )
        self.cut = next(compatible_rules, None)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text has no tokens."""
        return (
            self._encode_words(TokenizedTexts(texts, *self.cut))
            if self.cut
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([self._ids[:0], *ids]), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _forget(self) -> None:
        """Reset the cache, which maps sorted 64-bit word hashes to the offset and count of their token ids."""
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._places, self._counts = np.empty(0, np.int64), np.empty(0, np.int32)

    def _learn(self, hashes: np.ndarray, new_words: pa.Array) -> None:
        ids, counts = [self._ids], [self._counts[:0]]
        for words in batched(
            new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            WORDS_PER_CALL,
        ):
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
            )
        insert_at = np.searchsorted(self._hashes, hashes)
        new_counts = np.concatenate(counts)
        self._places = np.insert(
            self._places,
            insert_at,
            len(self._ids) + lengths_to_offsets(new_counts)[:-1],
        )
        self._hashes, self._counts = np.insert(
            self._hashes, insert_at, hashes
        ), np.insert(self._counts, insert_at, new_counts)
        self._ids = np.concatenate(ids)

    def _encode_words(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        if (
            sum(
                array.nbytes
                for array in (self._hashes, self._ids, self._places, self._counts)
            )
            > MEMORY_BYTES
        ):
            self._forget()
        hashes = words.hashes()
        groups = KeyGroups(hashes)
        distinct_indices = groups.members()
        low, high = (
            np.searchsorted(self._hashes, hashes[distinct_indices], side)
            for side in ("left", "right")
        )
        self._learn(
            hashes[distinct_indices[low == high]],
            words.spelled(distinct_indices[low == high]),
        )
        cache_indices = np.searchsorted(self._hashes, hashes[distinct_indices])
        offsets = groups.hand_out(self._places[cache_indices])
        counts = groups.hand_out(self._counts[cache_indices])
        return (
            self._ids[concat_ranges(offsets, counts)],
            lengths_to_offsets(counts)[words.bounds],
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's cached encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)
