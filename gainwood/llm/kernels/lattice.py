"""Multi-pattern matching of short byte strings, using a suffix array."""

from collections.abc import Sequence

import numpy as np

from gainwood.llm.kernels.texts import concat_ranges

# This byte never occurs in valid UTF-8, so no pattern can match across it.
SEPARATOR = 0xFF

# Lattice edges, one per token occurrence: (start offsets, end offsets, token IDs).
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class Patterns:
    """Byte patterns packed into rows of big-endian 64-bit words, which preserves lexicographic order."""

    def __init__(self, patterns: Sequence[bytes]):
        self.lengths = np.array([len(pattern) for pattern in patterns], np.int32)
        self._n_words = -(-int(self.lengths.max()) // 8)
        self._lowest, self._highest = (
            np.frombuffer(
                b"".join(
                    pattern.ljust(8 * self._n_words, pad_byte) for pattern in patterns
                ),
                ">u8",
            )
            .astype(np.uint64)
            .reshape(len(patterns), -1)
            for pad_byte in (b"\x00", b"\xff")
        )

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match.

        The suffixes that start with a pattern form a contiguous range of the suffix array. A binary
        search, vectorized over all patterns, narrows these ranges eight bytes at a time.
        """
        padded = np.append(text, np.full(8 * self._n_words + 8, SEPARATOR, np.uint8))
        words = np.ndarray(len(padded) - 8, ">u8", padded, strides=1).astype(np.uint64)
        suffixes = _suffix_array(words, len(text), self._n_words)
        prefixes = words[suffixes]
        low = prefixes.searchsorted(self._lowest[:, 0])
        high = prefixes.searchsorted(self._highest[:, 0], "right")
        for k in range(1, self._n_words):
            active = np.flatnonzero((self.lengths > 8 * k) & (low < high))
            search_args = (words[8 * k :], suffixes, low[active], high[active])
            low[active] = _bisect(*search_args, np.less, self._lowest[active, k])
            high[active] = _bisect(
                *search_args, np.less_equal, self._highest[active, k]
            )
        return suffixes[concat_ranges(low, high - low)], np.repeat(
            np.arange(len(low), dtype=np.int32), high - low
        )


def _suffix_array(words: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Sort suffixes by their first ``n_words`` words. Only ties are re-sorted by the next word."""
    suffixes = np.argsort(words[:size]).astype(np.int32)
    indices = np.arange(size)
    group_ids = np.zeros(size, np.int64)
    for offset in range(8, 8 * n_words, 8):
        keys = words[suffixes[indices] + (offset - 8)]
        is_group_start = np.ones(len(indices) + 1, bool)
        is_group_start[1:-1] = (group_ids[1:] != group_ids[:-1]) | (
            keys[1:] != keys[:-1]
        )
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        indices = indices[is_tied]
        group_ids = np.cumsum(is_group_start[:-1][is_tied])
        tied_suffixes = suffixes[indices]
        suffixes[indices] = tied_suffixes[
            np.lexsort((words[tied_suffixes + offset], group_ids))
        ]
    return suffixes


def _bisect(
    words: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    compare: np.ufunc,
    keys: np.ndarray,
) -> np.ndarray:
    """Binary search each suffix array range for the first index where ``compare(word, key)`` is false."""
    while (active := low < high).any():
        middle = (low + high) // 2
        go_right = compare(words[suffixes.take(middle, mode="clip")], keys)
        low = np.where(active & go_right, middle + 1, low)
        high = np.where(active & ~go_right, middle, high)
    return low
