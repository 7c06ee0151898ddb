"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from gainwood.kernels.arrays import to_lists
from gainwood.llm.kernels.texts import hash_uint64, split_words

# The sorted distinct shingle hashes of a text and their occurrence counts.
Bag = tuple[np.ndarray, np.ndarray]

# The SplitMix64 increment: 2^64 divided by the golden ratio.
_SEED_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
# Round similarities so that floating-point summation order cannot affect comparisons at the threshold.
_DECIMALS = 12


def shingle_bags(texts: pa.Array, width: int) -> Iterator[Bag]:
    """Yield the bag of ``width``-word shingles for each text. A shorter text produces a single shingle."""
    words, text_indices = split_words(texts)
    words = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words)) + width * text_indices] = hashes[
        words.indices.to_numpy()
    ]
    windows = padded[:-width]
    for shift in range(1, width):
        windows = windows * _SEED_INCREMENT + padded[shift : shift - width]
    start = 0
    for n_words in np.bincount(text_indices, minlength=len(texts)).tolist():
        yield np.unique(
            windows[start : start + max(n_words - width + 1, 1)], return_counts=True
        )
        start += n_words + width


def prob_minhash(bag: Bag, n_registers: int) -> np.ndarray:
    """Compute a signature holding the earliest-arriving shingle per register (Ertl, "ProbMinHash", 2020).

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a
    random register. A shingle is pruned once its arrival time exceeds every register's minimum, so a
    long text costs about one draw per shingle regardless of signature size. The probability that two
    signatures match in a register equals the probability Jaccard similarity of their bags.
    """
    shingles, weights = bag
    min_times = np.full(n_registers, np.inf)
    signature = np.zeros(n_registers, np.uint64)
    last_times = np.zeros(len(shingles))
    draw_offset = 0
    batch_size = 6 * n_registers
    while len(shingles):
        n_draws = -(-batch_size // len(shingles))
        bits = hash_uint64(
            shingles
            + np.arange(draw_offset, draw_offset + n_draws, dtype=np.uint64)[:, None]
            * _SEED_INCREMENT
        ).view(np.int64)
        intervals = -np.log(((bits & (2**40 - 1)) + 0.5) / 2**40)
        times = (last_times + np.cumsum(intervals, axis=0) / weights).ravel()
        registers = ((bits >> 40 & (2**24 - 1)) * n_registers >> 24).ravel()
        np.minimum.at(min_times, registers, times)
        min_indices = np.flatnonzero(times == min_times[registers])
        signature[registers[min_indices]] = shingles[min_indices % len(shingles)]

        last_times = times[-len(shingles) :]
        is_active = last_times < min_times.max()
        shingles = shingles[is_active]
        weights = weights[is_active]
        last_times = last_times[is_active]
        draw_offset = draw_offset + n_draws
        batch_size = 3 * n_registers
    return signature


def band_hashes(
    texts: pa.Array, width: int, n_bands: int, band_size: int
) -> pa.ListArray:
    """Compute the LSH band hashes of each text's signature. Each hash also depends on the band index."""
    n_registers = n_bands * band_size
    signatures = np.stack(
        [prob_minhash(bag, n_registers) for bag in shingle_bags(texts, width)]
    )
    registers = hash_uint64(
        signatures ^ hash_uint64(np.arange(1, n_registers + 1, dtype=np.uint64))
    ).view(np.int64)
    return to_lists(registers.reshape(len(texts), n_bands, band_size).sum(axis=2))


def probability_jaccard(left: Bag, right: Bag) -> float:
    """Compute the probability Jaccard similarity of two bags (Moulton and Jiang, 2018).

    This is the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared shingles ``i``.
    Without repeated shingles it equals the Jaccard similarity of the two sets.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # After sorting by x / y, the maximum is the y term before shingle i and the x term from i onward.
    x_suffix_sums = left[1].sum() - np.cumsum(x) + x
    y_prefix_sums = right[1].sum() - y.sum() + np.cumsum(y) - y
    return round(float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y))), _DECIMALS)


def similarity_upper_bounds(
    bags: Sequence[Bag], probes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield upper bounds on each probe's similarity to every bag. A bound is exact if neither repeats a shingle.

    Shingle ``i`` contributes at most ``max(x_i, y_i)`` divided by the sum of one text's total weight
    and the other's unshared weight.
    """
    sizes = np.array([len(shingles) for shingles, _ in bags])
    n_repeats = np.array([weights.sum() for _, weights in bags]) - sizes
    distinct, codes = np.unique(
        np.concatenate([shingles for shingles, _ in bags]), return_inverse=True
    )
    starts = np.cumsum(sizes) - sizes
    for probe in probes:
        in_probe = np.zeros(len(distinct), bool)
        in_probe[codes[starts[probe] : starts[probe] + sizes[probe]]] = True
        n_shared = np.add.reduceat(in_probe[codes], starts, dtype=np.int64)
        yield (n_shared + n_repeats + n_repeats[probe]) / (
            sizes + sizes[probe] - n_shared + n_repeats.clip(min=n_repeats[probe])
        )


def find_tile_edges(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return edges (``a``, ``b``) connecting each ``probe`` row's component to those of similar non-probe rows.

    Each row has a ``text`` and the ``root`` of its connected component. Two components are merged at
    most once, so a tile produces fewer edges than it has rows.
    """
    bags = list(shingle_bags(tile["text"].combine_chunks(), width))
    roots = tile["root"].to_numpy().copy()
    is_probe = tile["probe"].to_numpy()
    probes, edges = np.flatnonzero(is_probe), []
    for probe, upper_bounds in zip(probes, similarity_upper_bounds(bags, probes)):
        for candidate in np.flatnonzero(
            (upper_bounds.round(_DECIMALS) >= threshold)
            & (roots != roots[probe])
            & ~is_probe
        ):
            if (
                roots[candidate] != roots[probe]
                and probability_jaccard(bags[probe], bags[candidate]) >= threshold
            ):
                edges.append((roots[probe], roots[candidate]))
                roots[roots == roots[candidate]] = roots[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
