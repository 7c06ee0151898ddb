import string
import unicodedata
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gainwood.kernels.arrays import from_bytes, to_bytes
from gainwood.kernels.words import count_words

# Cased and uncased letters, combining marks, whitespace variants, and characters whose bytes look like whitespace.
CHARACTERS = "aAzZÉéİß語𝒜\u0301\u093e\ufe0f \t\n\u00a0\u2003\u0085àą\u200d😀1_'<\0"
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: str) -> set[str]:
    runs = groupby(
        text.translate(TO_LOWER), key=lambda char: unicodedata.category(char)[0] in "LM"
    )
    return {"".join(run) for is_word, run in runs if is_word}


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.text(CHARACTERS, max_size=20), st.integers(0, 2)),
        min_size=1,
        max_size=8,
    )
)
def test_words_are_counted_once_per_row(rows):
    (batch,) = count_words(
        3, [pa.record_batch(list(zip(*rows)), names=["text", "label"])]
    )
    actual = {
        (row["word"], label): n
        for row in batch.to_pylist()
        for label, n in enumerate(row["class_counts"])
        if n
    }
    assert actual == Counter(
        (word, label) for text, label in rows for word in extract_words(text)
    )


def test_array_serialization_round_trips_at_every_integer_width():
    arrays = [
        np.array([[0, max_value]]) for max_value in (0, 255, 256, 2**32, 2**63 - 1)
    ]
    assert [array.tolist() for array in from_bytes(to_bytes(*arrays))] == [
        array.tolist() for array in arrays
    ]
