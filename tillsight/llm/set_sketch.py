"""SetSketch (Ertl 2021) over word shingles, with a joint estimator for Jaccard similarity.

Each element draws an exponentially distributed value per register. A register stores only
``floor(1 - log_b(minimum))``, clipped to 16 bits, so its levels are exponentially spaced. The sketch of a union is
the register-wise maximum, and the probability that two sets match in a register is at least their similarity.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

_ELEMENTS_PER_STEP = 1024
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Log-likelihood ratio cutoff. A pair at the similarity threshold exceeds it with probability below 1e-7.
_DECISIVE_LOG_RATIO = 16.0


def shingle_set(text: bytes, width: int) -> set[bytes]:
    """Return the distinct shingles of `width` words. A text with fewer words becomes a single shingle.

    Lowercasing and whitespace splitting are ASCII-only.
    """
    words = text.lower().split()
    return set(
        map(b" ".join, zip(*(words[shift:] for shift in range(min(width, len(words))))))
    )


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle in `shingle_set`."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for shift in range(width):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[shift : shift + len(hashes)]
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class SetSketcher:
    """Builds sketches that can be compared and merged with each other."""

    def __init__(self, num_registers: int, seed: int = 0):
        self._multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=num_registers, dtype=np.uint32
            )
            | 1
        )
        self._draws = np.empty((_ELEMENTS_PER_STEP, num_registers), np.uint32)

    def sketch(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the registers for a set of hashed elements. The empty set gives all zeros.

        The uniform-to-exponential transform is monotonic, so it is applied only to each register's minimum draw.
        """
        if not len(hashes):
            return np.zeros(len(self._multipliers), REGISTER)
        elements = (hashes >> np.uint64(32)).astype(np.uint32)[:, None] | 1
        minima = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(elements), _ELEMENTS_PER_STEP):
            chunk = elements[start : start + _ELEMENTS_PER_STEP]
            minima = np.minimum(
                minima,
                np.multiply(
                    chunk, self._multipliers, out=self._draws[: len(chunk)]
                ).min(axis=0),
            )
        levels = np.floor(
            1 - np.log(-np.log1p(minima / -(2.0**32)) / RATE) / np.log(BASE)
        )
        return levels.clip(0, 2**16 - 1).astype(REGISTER)


class JointLikelihood:
    """Likelihood of register comparisons given a Jaccard similarity, vectorized over pairs of non-empty sets."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._higher = np.count_nonzero(left > right, axis=1)
        self._lower = np.count_nonzero(left < right, axis=1)
        self._equal = left.shape[1] - self._higher - self._lower
        self._share = left_sizes / (left_sizes + right_sizes)
        self._ceiling = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        diff_fractions = (
            self._share - (1 - self._share) * similarity,
            1 - self._share - self._share * similarity,
        )
        p_higher, p_lower = (
            -np.log1p(-fraction * (BASE - 1) / BASE) / np.log(BASE)
            for fraction in diff_fractions
        )
        outcomes = (
            (self._higher, p_higher),
            (self._lower, p_lower),
            (self._equal, 1 - p_higher - p_lower),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood similarity, found by bisection on the slope of the concave log-likelihood."""
        midpoint = self._ceiling / 2
        step = self._ceiling / 4
        for _ in range(12):
            is_increasing = self.log_at(midpoint + step / 64) > self.log_at(
                midpoint - step / 64
            )
            midpoint = np.where(is_increasing, midpoint + step, midpoint - step)
            step = step / 2
        return midpoint

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask that is False where the set sizes or a likelihood ratio test rule out the threshold."""
        mle = self.estimate()
        inconclusive = (
            self.log_at(mle) - self.log_at(np.minimum(threshold, self._ceiling))
            < _DECISIVE_LOG_RATIO
        )
        return (self._ceiling >= threshold - 1e-12) & (
            (mle >= threshold) | inconclusive
        )
