import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gainwood.llm import near_dedup
from gainwood.llm.components import ConnectedComponents
from gainwood.llm.kernels.minhash import (
    prob_minhash,
    probability_jaccard,
    shingle_bags,
    similarity_upper_bounds,
)
from gainwood.llm.near_dedup import NearDedup
from gainwood.sources.scratch import Scratch
from tests.compare import assert_rows
from tests.llm.documents import (
    collect,
    make_documents_df,
    edge_case_rows,
    random_text,
    make_row,
    split_words,
)


def shingles(text: str | None, width: int) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def reference_similarity(x: Counter, y: Counter) -> float:
    return sum(
        1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x.keys() | y.keys())
        for i in x.keys() & y.keys()
    )


def reference_connected_components(
    n_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def edited(text: str, rng: random.Random) -> str:
    words = text.split()
    words[rng.randrange(len(words))] = f"typo{rng.random()}"
    return " ".join(words)


@settings(deadline=None)
@given(*[st.none() | st.text("ab \n", max_size=40)] * 2)
def test_similarity_matches_reference_and_respects_upper_bound(left, right):
    bags = list(shingle_bags(pa.array([left, right], pa.string()), 2))
    assert probability_jaccard(*bags) == pytest.approx(
        reference_similarity(shingles(left, 2), shingles(right, 2))
    )
    assert (
        probability_jaccard(*bags)
        <= next(similarity_upper_bounds(bags, [0]))[1] + 1e-12
    )


@pytest.mark.parametrize("n_shingles", [3, 50, 20_000])
def test_signatures_estimate_weighted_similarity(n_shingles):
    rng = np.random.default_rng(n_shingles)
    elements = np.sort(rng.integers(0, 2**64, n_shingles, np.uint64))
    # Both bags contain the same shingles and differ only in their weights.
    bags = [(elements, rng.integers(1, 10, n_shingles) ** 2) for _ in range(2)]
    left, right = (prob_minhash(bag, 4096) for bag in bags)
    assert probability_jaccard(*bags) < 0.9
    assert np.mean(left == right) == pytest.approx(probability_jaccard(*bags), abs=0.03)


def test_early_termination_does_not_change_signature():
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 2**64, 5000, np.uint64)
    weights = rng.integers(1, 50, 5000)
    signature = prob_minhash((elements, weights), 64)
    in_signature = np.isin(elements, signature)
    assert (
        prob_minhash((elements[in_signature], weights[in_signature]), 64) == signature
    ).all()


def test_connected_components_merge_long_chains_incrementally(spark):
    path = random.Random(1).sample(range(24), 24)
    edges = [edge for i, edge in enumerate(zip(path, path[1:])) if i != 15]
    with Scratch(spark) as scratch:
        components = ConnectedComponents(scratch)
        for batch in (edges[::2], edges[1::2]):
            components.link(
                spark.createDataFrame(
                    pa.table(list(map(list, zip(*batch))), ["a", "b"])
                )
            )
        assert_rows(
            components.label(spark.range(25).toDF("node"), "node"),
            enumerate(reference_connected_components(25, edges)),
        )


def test_clusters_match_brute_force_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_BYTES", 3000)
    rng = random.Random(3)
    texts = [random_text(seed, 45) for seed in range(6)] + [
        "go " * 40 + "on",
        "go " * 45,
        "two words",
        "two  words",
        "two",
    ]
    # Editing one of 45 words puts similarity just above or below 0.8, so some variants cluster transitively and others split off.
    for _ in range(120):
        texts.append(
            edited(rng.choice([text for text in texts if len(text) > 200]), rng)
        )
    # These share exactly eight of ten shingles.
    texts += [random_text(77, 14), random_text(77, 12)]
    rows = [
        make_row(doc_id, text) for doc_id, text in enumerate(texts)
    ] + edge_case_rows()
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    bags = [shingles(text, 5) for _, text, *_ in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if round(reference_similarity(bags[a], bags[b]), 9) >= 0.8
    ]
    roots = reference_connected_components(len(rows), edges)
    assert 30 < len(set(roots)) < len(rows) - 30

    actual = collect(
        NearDedup().classes(
            make_documents_df(spark, rows[::-1], clashing=["kept", "class_id", "node"])
        )
    )
    expected = Counter(
        (*rows[i][:2], rows[root][0], roots.count(root), i == root)
        for i, root in enumerate(roots)
    )
    assert (
        Counter((*doc[:2], doc.class_id, doc.class_size, doc.kept) for doc in actual)
        == expected
    )
