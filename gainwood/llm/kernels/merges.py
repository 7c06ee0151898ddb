"""Compatibility checks for adjacent tokens in byte-pair encoding (BPE).

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own concatenated text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
This reduces greedy merging to finding a path through the lattice of token occurrences.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from gainwood.llm.kernels.lattice import Edges

_MEMO_BITS = 20
# Fibonacci hashing: 2^64 divided by the golden ratio spreads keys evenly over the cache.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeRules:
    """The merge steps that build each token from its characters, highest score first and leftmost on ties."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self._size = len(scores)
        shape = (self._size, max(map(len, ids)))
        # For each step: the leftmost symbol, the rightmost symbol, and the score of the next merge.
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._score = np.full(shape, -np.inf, np.float32)
        self.reachable = {
            token: token_id
            for token, token_id in ids.items()
            if self._trace(token, ids, scores)
        }

        merges = sorted(
            (ids[token[:split]] * self._size + ids[token[split:]], scores[token_id])
            for token, token_id in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        )
        self._join_keys = np.array(
            [key for key, _ in merges] + [self._size**2], np.int64
        )
        self._join_scores = np.array(
            [score for _, score in merges] + [-np.inf], np.float32
        )
        self._memo = None

    def relax(
        self, edge_batches: Iterator[Edges], boundaries: np.ndarray
    ) -> np.ndarray:
        """For each position, return the token ending there that is compatible with the token preceding it."""
        last_token = np.full(len(boundaries), -1, np.int32)
        _, ends, ids = next(edge_batches)
        last_token[ends] = ids
        for starts, ends, ids in edge_batches:
            edges = np.flatnonzero(last_token[ends] < 0)
            edges = edges[self._stay_apart(last_token[starts[edges]], ids[edges])]
            last_token[ends[edges]] = ids[edges]
        return last_token

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check whether each token pair's concatenated text encodes to the same two tokens."""
        if self._memo is None:
            self._memo = np.full(2**_MEMO_BITS, -1)
        keys = left_ids.astype(np.int64) * self._size + right_ids
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        # Each cache entry packs a key together with its result, stored in the lowest bit.
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            entries[misses] = (
                new_keys << 1 | self._replay(*np.divmod(new_keys, self._size))
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _trace(
        self, token: str, ids: Mapping[str, int], scores: Sequence[float]
    ) -> bool:
        """Record a token's merge steps and return whether it is reachable by merging its characters."""
        symbols, token_id = list(token), ids[token]
        for step in range(len(token)):
            self._first[token_id, step], self._last[token_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            merged = [left + right for left, right in zip(symbols, symbols[1:])]
            candidates = [
                (-scores[ids[symbol]], position)
                for position, symbol in enumerate(merged)
                if symbol in ids
            ]
            if not candidates:
                break
            cost, position = min(candidates)
            self._score[token_id, step] = -cost
            symbols[position : position + 2] = [merged[position]]
        return len(symbols) == 1

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in score order, returning True where no cross-boundary merge takes priority."""
        first = self._first.ravel()
        last = self._last.ravel()
        score = self._score.ravel()
        is_compatible = np.ones(len(left_ids), bool)
        pairs = np.arange(len(left_ids))
        left = left_ids * self._score.shape[1]
        right = right_ids * self._score.shape[1]
        while len(pairs):
            boundary_key = last[left].astype(np.int64) * self._size + first[right]
            index = self._join_keys.searchsorted(boundary_key)
            boundary_score = np.where(
                self._join_keys[index] == boundary_key,
                self._join_scores[index],
                -np.inf,
            )
            left_score = score[left]
            right_score = score[right]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[pairs[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pairs = pairs[active]
            left = left[active]
            right = right[active]
        return is_compatible
