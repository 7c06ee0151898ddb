"""Viterbi segmentation for unigram models: finding the lattice path with the highest total score."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np

from gainwood.llm.kernels.lattice import Edges


class UnigramScores:
    """Per-piece log probabilities of a unigram model (Kudo, "Subword Regularization", 2018)."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self.reachable = ids
        self._scores = np.array(scores)

    def relax(
        self, edge_batches: Iterable[Edges], is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return the last piece id of the best path ending at each position. Ties prefer the longer piece."""
        best_scores = np.full(len(is_boundary), -np.inf)
        last_ids = np.full(len(is_boundary), -1, np.int32)
        for starts, ends, ids in edge_batches:
            path_scores = (
                np.where(is_boundary[starts], 0, best_scores[starts])
                + self._scores[ids]
            )
            is_better = path_scores > best_scores[ends]
            best_scores[ends[is_better]], last_ids[ends[is_better]] = (
                path_scores[is_better],
                ids[is_better],
            )
        return last_ids
