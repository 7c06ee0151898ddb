"""Tests for the quality and toxicity classifiers. All insults and low-quality text are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gainwood.llm.classification import SampleLimits, sample_examples
from gainwood.llm.kernels import subwords
from gainwood.llm.kernels.convnet import CHUNK_BYTES, ByteConvNet
from gainwood.llm.quality_classifier import QualityClassifier
from gainwood.llm.toxicity import ToxicityClassifier
from tests.llm.documents import (
    collect,
    make_documents_df,
    edge_case_rows,
    random_text,
    make_row,
)

INSULTS = ("nincompoop", "blockhead", "fuzzwhiffer")
VOCABULARY = random_text(0, 300).split()


def make_chat_text(seed: int, *extra_words: str) -> str:
    rng = random.Random(seed)
    words = [*rng.choices(VOCABULARY, k=40), *extra_words]
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, label_col: str, labels: list[tuple]):
    ids, values = zip(*labels)
    return spark.createDataFrame(
        pa.table({"doc_id": list(ids), label_col: list(values)})
    )


@pytest.fixture
def network() -> ByteConvNet:
    rng = np.random.default_rng(0)
    untrained = ByteConvNet.random(rng, width=4, depth=3, n_filters=5, n_hidden=4)
    return ByteConvNet(
        *(rng.normal(0, 0.5, parameter.shape) for parameter in untrained)
    )


def test_convnet_matches_naive_sliding_window(network):
    content = random_text(1, 100).encode()
    starts = [
        *range(0, len(content) - CHUNK_BYTES, CHUNK_BYTES - 3),
        len(content) - CHUNK_BYTES,
    ]
    features = []
    for chunk in (content[start : start + CHUNK_BYTES] for start in starts):
        windows = [
            network.embeddings[list(chunk[offset : offset + 4])].ravel()
            for offset in range(CHUNK_BYTES - 3)
        ]
        features.append(
            np.maximum(
                (windows @ network.filters).max(axis=0) @ network.hidden
                + network.hidden_bias,
                0,
            )
        )
    logit = (
        np.append(np.mean(features, axis=0), np.max(features, axis=0)) @ network.output
        + network.output_bias[0]
    )
    assert network.score(pa.array(["x", content.decode(), ""]))[
        1
    ].as_py() == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_finite_differences(network):
    texts = pa.array([random_text(1, 60), "short", "", random_text(2, 30)])
    labels = np.array([1, 0, 0, 1])

    def loss(model: ByteConvNet) -> float:
        return -np.log(np.abs(1 - labels - model.score(texts).to_numpy())).mean()

    for name, gradient in network.gradients(texts, labels)._asdict().items():
        step = np.random.default_rng(1).normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_subword_bag_trains_both_layers_and_applies_softmax_to_mean_embeddings():
    texts = pa.array([make_chat_text(1), make_chat_text(2, "Blockhead!"), "é 語"])
    labels = np.array([0, 1, 0])
    untrained, model = (
        subwords.SubwordBag.fit(texts, labels, 0.25, np.random.default_rng(0), steps)
        for steps in (0, 3)
    )
    assert model.embeddings.any() and (model.classifier != untrained.classifier).all()
    vectors = dict(zip(model.buckets.tolist(), model.embeddings))
    for text, score in zip(
        texts.to_pylist(), subwords.score(texts, model.evidence(), model.prior_log_odds)
    ):
        bag = [
            vectors[bucket]
            for word in text.split()
            for bucket in subwords.SubwordBags(pa.array([word])).buckets.tolist()
        ]
        odds = np.exp(np.mean(bag, axis=0) @ model.classifier) * [0.75, 0.25]
        assert score.as_py() == pytest.approx(odds[1] / odds.sum(), rel=1e-3)


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs = make_documents_df(
        spark,
        [make_row(n, f"{n:010}") for n in range(100)]
        + [make_row(None, "no id"), make_row(100, "x" * 1000)],
    )
    invalid_labels = [(None, 1), (90, None), (91, 7), (92, 0), (92, 1), (500, 1)]
    labels = make_labels_df(
        spark,
        "good",
        [*((n, int(n < 3)) for n in range(80)), (0, 1), (100, 1), *invalid_labels],
    )
    examples = sample_examples(
        docs,
        labels,
        "good",
        SampleLimits(max_rows=20, max_bytes=160, max_text_bytes=80),
        seed=1,
    )
    assert sorted(examples.labels) == [0] * 8 + [1] * 3
    for text, label in zip(examples.texts.to_pylist(), examples.labels):
        assert int(text) < 80 and (int(text) < 3) == label
    assert examples.prior == pytest.approx(5 / 83)
    assert (
        len(
            sample_examples(
                docs, labels, "good", SampleLimits(max_rows=6, max_bytes=10**6), seed=1
            ).labels
        )
        == 6
    )


def test_quality_classifier_detects_trailing_noise(spark):
    def make_noisy_text(seed: int, n_words: int) -> str:
        return random_text(seed, n_words) + " $$$ ###" * 20

    train_rows = [
        make_row(n, random_text(n, 20 + 9 * n) if n % 2 else make_noisy_text(n, 9 * n))
        for n in range(60)
    ]
    labels = make_labels_df(spark, "quality", [(n, n % 2) for n in range(60)])
    classifier = QualityClassifier.fit(
        make_documents_df(spark, train_rows), labels, n_steps=60
    )
    test_rows = [
        make_row(100, random_text(100, 5000)),
        make_row(101, make_noisy_text(100, 5000)),
        *edge_case_rows(),
    ]
    scored_docs = collect(
        classifier.score(
            make_documents_df(spark, test_rows, clashing=["score", "predicted"])
        )
    )
    assert [doc.predicted for doc in scored_docs[:2]] == [1, 0]
    assert_valid_scores(scored_docs, test_rows)


def test_toxicity_classifier_detects_unseen_misspellings(spark):
    train_rows = [
        make_row(
            n,
            (
                make_chat_text(n, *[INSULTS[n % 3]] * 2)
                if n % 4 == 0
                else make_chat_text(n)
            ),
        )
        for n in range(400)
    ]
    labels = make_labels_df(spark, "toxic", [(n, n % 4 == 0) for n in range(400)])
    classifier = ToxicityClassifier.fit(make_documents_df(spark, train_rows), labels)
    misspelled = [
        make_row(n, make_chat_text(n, "nincompooop", "BLOCKHED!", "fuzwhiffer"))
        for n in range(500, 520)
    ]
    test_rows = [
        *misspelled,
        *(make_row(n, make_chat_text(n)) for n in range(500, 520)),
        *edge_case_rows(),
    ]
    scored_docs = collect(
        classifier.score(
            make_documents_df(spark, test_rows, clashing=["score", "predicted"])
        )
    )
    assert [doc.predicted for doc in scored_docs] == [1] * 20 + [0] * (
        len(test_rows) - 20
    )
    assert_valid_scores(scored_docs, test_rows)


def assert_valid_scores(scored_docs: list, input_rows: list[tuple]) -> None:
    assert [doc[:5] for doc in scored_docs] == input_rows
    assert all(
        0 <= doc.score <= 1 and doc.predicted == (doc.score >= 0.5)
        for doc in scored_docs
    )
    score_by_text = {doc.text or "": doc.score for doc in scored_docs}
    assert all(
        doc.score == pytest.approx(score_by_text[doc.text or ""], rel=1e-4)
        for doc in scored_docs
    )
