"""Polynomial prefix hashes for computing the hash of any text span in constant time.

If ``P[i]`` is the sum of ``c[k] * B^k`` over the first ``i`` characters, the span from ``i`` to ``j`` has the
position-independent hash ``(P[j] - P[i]) / B^i``. Two prime moduli give a 62-bit hash, which protects against
accidental collisions but not against adversarial input.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from bagframe.llm.arrays import lengths_to_offsets

# The two largest primes below 2^31, each with a base that is greater than any code point.
MODULI_AND_BASES = ((2_147_483_647, 742_938_285), (2_147_483_629, 1_583_458_089))

# Number of characters between modular reductions of the prefix sums. Also the length of the power table.
STRIDE = 1 << 12


def _powers(base: int, modulus: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), modulus) % modulus]
        )
    return powers[:count]


_powers_within_stride = lru_cache(lambda base, modulus: _powers(base, modulus, STRIDE))


class _PrefixArray:
    """The prefix sums ``P`` for one modulus, stored in two levels: across strides and within each stride."""

    def __init__(self, code_points: np.ndarray, modulus: int, base: int):
        self._modulus = modulus
        inverse = pow(base, -1, modulus)
        n_strides = len(code_points)
        self._within = np.zeros_like(code_points, np.uint64)
        terms = code_points * _powers_within_stride(base, modulus)
        np.cumsum(terms[:, :-1], axis=1, out=self._within[:, 1:])
        self._stride_powers = _powers(pow(base, STRIDE, modulus), modulus, n_strides)
        stride_sums = (
            (self._within[:, -1] + terms[:, -1])
            % modulus
            * self._stride_powers
            % modulus
        )
        self._before = (np.cumsum(stride_sums) - stride_sums) % modulus
        self._stride_inverses = _powers(
            pow(inverse, STRIDE, modulus), modulus, n_strides
        )
        self._inverses = _powers_within_stride(inverse, modulus)

    def _prefix(self, ends: np.ndarray) -> np.ndarray:
        stride, offset = np.divmod(ends, STRIDE)
        partial_sum = (
            self._within[stride, offset] % self._modulus * self._stride_powers[stride]
        )
        return (self._before[stride] + partial_sum) % self._modulus

    def span(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        stride, offset = np.divmod(starts, STRIDE)
        inverse = self._stride_inverses[stride] * self._inverses[offset] % self._modulus
        return (
            (self._prefix(ends) + self._modulus - self._prefix(starts))
            * inverse
            % self._modulus
        )


class PrefixHashes:
    """Prefix hashes for a batch of texts. Positions are 0-based code point offsets, and nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        strings = texts.fill_null("").to_pylist()
        self.lengths = np.fromiter(map(len, strings), np.int64)
        self._origins = lengths_to_offsets(self.lengths)
        padding = " " * (STRIDE - self._origins[-1] % STRIDE)
        # Add 1 to each code point so that a trailing NUL also changes the hash of a span.
        code_points = (
            np.frombuffer(
                "".join([*strings, padding]).encode("utf-32-le"), "<u4"
            ).reshape(-1, STRIDE)
            + 1
        )
        self._arrays = [
            _PrefixArray(code_points, modulus, base)
            for modulus, base in MODULI_AND_BASES
        ]

    def span(
        self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the hash of each span. Every span must lie within the text of its row."""
        starts = self._origins[rows] + starts
        high, low = (array.span(starts, starts + lengths) for array in self._arrays)
        return high << 32 | low


def search_match_lengths(
    max_lengths: np.ndarray, is_match: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run a vectorized binary search for the longest match length of each element, up to ``max_lengths``.

    ``is_match`` receives the indices of the active searches and a positive length to test for each.
    """
    low = np.zeros_like(max_lengths)
    high = max_lengths.copy()
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active] + 1) // 2
        matched = is_match(active, mid)
        low[active[matched]], high[active[~matched]] = mid[matched], mid[~matched] - 1
    return low
