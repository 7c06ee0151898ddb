"""Text quality signals: exact word, symbol and repetition counts over whole texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gainwood.llm.kernels.texts import split_words

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Characters that are common in markup, tables and decoration but rare in prose.
_SYMBOL = "[#*$%&|<>]"


def count_signals(texts: pa.Array) -> pa.StructArray:
    """Compute the ``COUNTS`` signals for each text, treating nulls as empty strings."""
    texts = texts.fill_null("")

    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    words, word_text_indices = split_words(texts)
    lines, line_text_indices = _non_blank_lines(texts)
    _, first_occurrences = np.unique(
        _pair_codes(line_text_indices, _codes(lines)), return_index=True
    )
    counts = [
        count_per_text(word_text_indices),
        count_per_text(word_text_indices, pc.utf8_length(words).to_numpy()),
        pc.count_substring_regex(texts, _SYMBOL).cast(pa.int64()),
        count_per_text(line_text_indices),
        count_per_text(np.delete(line_text_indices, first_occurrences)),
        count_per_text(
            word_text_indices[_repeated_trigram_mask(_codes(words), word_text_indices)]
        ),
    ]
    return pa.StructArray.from_arrays(counts, COUNTS)


def _non_blank_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "")
    return (
        lines.filter(is_non_blank),
        line_lists.value_parent_indices().filter(is_non_blank).to_numpy(),
    )


def _repeated_trigram_mask(
    word_codes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    # Codes are scoped to a text, so a trigram that spans two texts never matches another trigram.
    scoped_codes = _pair_codes(text_indices, word_codes)
    trigrams = _pair_codes(
        _pair_codes(scoped_codes[:-2], scoped_codes[1:-1]), scoped_codes[2:]
    )
    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    mask = np.zeros(len(word_codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _codes(pa.array(left.astype(np.int64) << 32 | right))
