"""Utilities for Arrow text arrays: slicing, buffer conversion, word splitting and hashing."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2**19
BATCH_BYTES = 4_000_000

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Fixed per-row overhead, so that slices of very short texts are also bounded.
_ROW_BYTES = 8


def text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
):
    """Create an Arrow UDF that applies the kernel to one slice of whole texts at a time to bound memory use.

    At Spark's default batch size, documents use hundreds of megabytes of off-heap memory per task.
    This sets a smaller batch size on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(
        _BATCH_BYTES_CONFIG_KEY, conf.get(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, slice_by_bytes(batch, slice_bytes))
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``, excluding their first text. Lists are sized by item count."""
    lengths = (
        texts.value_lengths()
        if pa.types.is_nested(texts.type)
        else pc.binary_length(texts)
    )
    return (
        texts[span]
        for span in spans_by_size(
            lengths.fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
        )
    )


def spans_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive spans whose total size, excluding the first item, is at most ``limit``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffer(content: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    return (
        words.filter(is_non_empty),
        word_lists.value_parent_indices().filter(is_non_empty).to_numpy(),
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
