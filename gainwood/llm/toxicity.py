"""Document toxicity scoring with averaged subword embeddings."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.llm.classification import SampleLimits, sample_examples, with_scores
from gainwood.llm.kernels import subwords


@dataclass(frozen=True)
class ToxicityClassifier:
    """Softmax classifier over a text's mean subword embedding. Shared n-grams make it robust to misspellings."""

    model: subwords.SubwordBag

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        target: str = "toxic",
        limits: SampleLimits = SampleLimits(max_rows=3000, max_bytes=12_000_000),
        n_steps: int = 100,
        seed: int = DEFAULT_SEED,
    ) -> "ToxicityClassifier":
        """Train on the full texts selected by ``sample_examples``, subject to ``limits``.

        With no training examples, the classifier scores every text 0.5.
        """
        examples = sample_examples(docs, labels, target, limits, seed)
        return cls(
            subwords.SubwordBag.fit(*examples, np.random.default_rng(seed), n_steps)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``) to each row.

        Scoring uses only the text, without truncation, and needs no shuffle. Null and empty texts get
        the class prior: the fraction of labelled documents that are toxic. Duplicate rows get the same
        score, and empty input returns an empty result.
        """
        kernel = partial(
            subwords.score,
            evidence=self.model.evidence(),
            prior_log_odds=self.model.prior_log_odds,
        )
        return with_scores(docs, kernel)
