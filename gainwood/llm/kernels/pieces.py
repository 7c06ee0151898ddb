"""Lattice-based batch encoding of texts to SentencePiece ids, and decoding back to text."""

import re
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gainwood.kernels.arrays import split_by_lengths
from gainwood.llm.kernels.lattice import SEPARATOR, Patterns
from gainwood.llm.kernels.merges import MergeRules
from gainwood.llm.kernels.texts import from_buffer, slice_by_bytes, to_buffer
from gainwood.llm.kernels.unigrams import UnigramScores

# SentencePiece's space marker, and the text that an unknown piece decodes to.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

_SPACE = ord(" ")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """A SentencePiece encoder and decoder for a vocabulary and its segmentation rules.

    ``ids`` maps the normal pieces to their ids, with space markers replaced by plain spaces.
    Out-of-vocabulary characters fall back to ``byte_ids``; without byte fallback, each run of them
    is encoded as a single unknown piece.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        rules: type[MergeRules | UnigramScores],
        byte_ids: Sequence[int],
        unknown_id: int,
        prefix: bool,
        normalize: Callable[[str], str] | None,
    ):
        self._rules = rules(ids, scores)
        pieces = sorted(self._rules.reachable)
        self._patterns = Patterns([piece.encode() for piece in pieces])
        self._pattern_ids = np.array([ids[piece] for piece in pieces], np.int32)
        self._byte_ids = np.array(byte_ids or [unknown_id] * 256, np.int32)
        self._unknown_id = unknown_id
        self._prefix = prefix
        self._normalize = normalize

        surfaces = {index: piece.encode() for piece, index in ids.items()}
        self._spaced = np.array(
            [surfaces.get(index, b"").startswith(b" ") for index in range(len(scores))]
        )
        surfaces |= {index: bytes([byte]) for byte, index in enumerate(byte_ids)} | {
            unknown_id: UNKNOWN_TEXT.encode()
        }
        self._surfaces = pa.array(
            [surfaces.get(index, b"") for index in range(len(scores))], pa.binary()
        )
        self._lengths = pc.binary_length(self._surfaces).to_numpy().copy()
        # In the lattice, an unknown piece's edge spans one byte.
        self._lengths[unknown_id] = 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids.

        Pieces never span words, so each distinct word, including its leading spaces, is encoded only once.
        """
        content, offsets = to_buffer(
            pc.replace_substring(self._normalized(texts), SPACE_MARK, " ")
        )
        is_space = content == _SPACE
        is_word_start = np.zeros(len(content) + 1, bool)
        is_word_start[1:-1] = is_space[1:] > is_space[:-1]
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        words = from_buffer(content, starts).dictionary_encode()
        chunks = [
            self._encode_words(chunk) for chunk in slice_by_bytes(words.dictionary)
        ]
        encoded = (
            pa.chunked_array(chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        token_offsets = encoded.offsets.to_numpy()[starts.searchsorted(offsets)]
        return pa.ListArray.from_arrays(
            token_offsets, encoded.values, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._lengths)), ids, self._unknown_id)
        content, piece_offsets = to_buffer(self._surfaces.take(ids))
        offsets = piece_offsets[
            np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()))
        ]
        texts = from_buffer(content, offsets)
        if self._prefix and len(ids):
            first_ids = ids.take(
                piece_offsets.searchsorted(offsets[:-1], "right") - 1, mode="clip"
            )
            texts = pc.if_else(
                self._spaced[first_ids],
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return pc.if_else(id_lists.is_null(), None, _as_utf8(texts))

    def encode_and_check(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``token_ids`` and a ``round_trip`` flag that is true if they decode to the original."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(self.decode(ids), texts)], ["token_ids", "round_trip"]
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._normalize:
            return pa.array(
                [text and self._normalize(text) for text in texts.to_pylist()],
                texts.type,
            )
        if self._prefix:
            return pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return texts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        content, offsets = to_buffer(words)
        text = np.insert(content, offsets[1:], SEPARATOR)
        ends, ids = self._best_path(*self._edges(text))
        separators = ends.searchsorted(offsets[1:] + np.arange(1, len(offsets)))
        ids[separators] = -1
        keep_mask = ids >= 0
        is_unknown = ids == self._unknown_id
        keep_mask[1:] &= ~(is_unknown[1:] & is_unknown[:-1])
        return split_by_lengths(
            pa.array(ids[keep_mask]),
            np.diff(np.cumsum(keep_mask)[separators], prepend=0),
        )

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each lattice edge's start and id, and a mask of segment boundaries (positions no edge crosses)."""
        starts, patterns = self._patterns.find(text)
        max_ends = np.zeros(len(text), np.int32)
        np.maximum.at(max_ends, starts, starts + self._patterns.lengths[patterns])
        covered_lengths = np.maximum.accumulate(max_ends) - np.arange(
            len(text), dtype=np.int32
        )
        uncovered = np.flatnonzero(covered_lengths <= 0).astype(np.int32)
        ids = np.append(self._pattern_ids[patterns], self._byte_ids[text[uncovered]])
        return np.append(starts, uncovered), ids, np.append(True, covered_lengths <= 1)

    def _best_path(
        self, starts: np.ndarray, ids: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and id of each edge on the best path.

        Edges are sorted by their offset from the preceding segment boundary, so each step relaxes one
        position in all segments at once.
        """
        positions = np.arange(len(is_boundary), dtype=np.int32)
        segment_offsets = positions - np.maximum.accumulate(positions * is_boundary)
        steps = segment_offsets.astype(np.min_scalar_type(segment_offsets.max()))[
            starts
        ]
        order = np.argsort(steps, kind="stable")
        starts, ids, steps = starts[order], ids[order], steps[order]
        bounds = pairwise(
            [0, *(np.flatnonzero(steps[1:] != steps[:-1]) + 1).tolist(), len(steps)]
        )
        ends = starts + self._lengths[ids]
        last_ids = self._rules.relax(
            ((starts[low:high], ends[low:high], ids[low:high]) for low, high in bounds),
            is_boundary,
        )

        on_path = is_boundary.copy()
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            cursors = cursors - self._lengths[last_ids[cursors]]
            cursors = cursors[~is_boundary[cursors]]
            on_path[cursors] = True
        ends = np.flatnonzero(on_path)[1:]
        return ends, last_ids[ends]


def _as_utf8(texts: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(
            [_ESCAPED_BYTE.sub("\ufffd", text) for text in escaped], pa.string()
        )
