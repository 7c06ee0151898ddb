"""Per-class document frequency of words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gainwood.kernels.arrays import to_lists

# A word is a maximal run of Unicode letters and combining marks; everything else is a separator.
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}]+"


def count_words(
    n_classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each batch of ``text`` and ``label``, yield every ``word`` with the ``class_counts`` of rows containing it.

    Texts are split on whitespace first, so the expensive regex runs only once per distinct token.
    """
    for batch in batches:
        tokens_by_row = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        tokens = tokens_by_row.flatten().dictionary_encode()
        words_by_token = pc.split_pattern_regex(
            tokens.dictionary, _WORD_SEPARATOR_PATTERN
        )
        words = words_by_token.flatten().dictionary_encode()
        occurrences = pa.ListArray.from_arrays(
            words_by_token.offsets, words.indices
        ).take(tokens.indices)
        occurrence_rows = (
            pc.list_parent_indices(tokens_by_row)
            .take(pc.list_parent_indices(occurrences))
            .to_numpy()
        )

        word_row_keys = np.sort(
            occurrences.flatten().to_numpy().astype(np.int64) * len(batch)
            + occurrence_rows
        )
        word_idx, row_idx = np.divmod(
            word_row_keys[np.diff(word_row_keys, prepend=-1) > 0], len(batch)
        )
        cell_idx = word_idx * n_classes + batch["label"].to_numpy()[row_idx]
        counts = np.bincount(
            cell_idx, minlength=len(words.dictionary) * n_classes
        ).reshape(-1, n_classes)
        counts_batch = pa.record_batch(
            {"word": words.dictionary, "class_counts": to_lists(counts)}
        )
        yield counts_batch.filter(pc.not_equal(words.dictionary, ""))
