"""Document quality scoring with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.llm.classification import SampleLimits, sample_examples, with_scores
from gainwood.llm.kernels.convnet import ByteConvNet


@dataclass(frozen=True)
class QualityClassifier:
    """Convolutional classifier over overlapping byte chunks. It is language-agnostic and needs no tokenizer."""

    network: ByteConvNet

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        target: str = "quality",
        limits: SampleLimits = SampleLimits(max_rows=4000, max_bytes=2**24),
        n_steps: int = 300,
        seed: int = DEFAULT_SEED,
    ) -> "QualityClassifier":
        """Train on the full texts selected by ``sample_examples``, subject to ``limits``.

        With no training examples, the classifier scores every text 0.5.
        """
        examples = sample_examples(docs, labels, target, limits, seed)
        rng = np.random.default_rng(seed)
        network = ByteConvNet.random(rng)
        network.fit(examples.texts, examples.labels, rng, n_steps)
        return cls(network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``) to each row.

        Scoring uses only the text, without truncation, and needs no shuffle. Null text is scored as an
        empty string, duplicate rows get the same score, and empty input returns an empty result.
        """
        return with_scores(docs, self.network.score)
