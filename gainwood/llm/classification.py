"""Shared helpers for text classifiers: bounded training samples and score columns."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, make_valid_utf8

from gainwood.functions.sql import quote
from gainwood.llm.corpus import Corpus
from gainwood.llm.kernels.texts import text_udf
from gainwood.operators.frames import extend, summarize
from gainwood.sources.scratch import Scratch


class TrainingExamples(NamedTuple):
    """Untruncated texts and their labels. ``prior`` is the smoothed fraction of all labelled documents with label 1."""

    texts: pa.Array
    labels: np.ndarray
    prior: float


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. Each class is capped at half of the rows and half of the bytes.

    Texts larger than ``max_text_bytes`` are excluded from training but are still scored in full.
    """

    max_rows: int
    max_bytes: int
    max_text_bytes: int = 2**17


def sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits, seed: int
) -> TrainingExamples:
    """Collect a seeded, stratified sample of the labelled documents.

    ``labels`` has ``doc_id`` and the column named by ``label_col``. Labels other than 0 or 1, null ids and
    ids with conflicting labels are ignored; repeated labels are deduplicated. Null text is treated as empty.
    """
    valid_labels = labels.selectExpr(
        "doc_id", f"CAST({quote(label_col)} AS INT) AS label"
    ).filter("label IN (0, 1)")
    deduped_labels = summarize(
        valid_labels, ["doc_id"], label="min(label)", other="max(label)"
    ).filter("label = other")
    corpus = Corpus.of(docs)
    with Scratch(docs.sparkSession) as scratch:
        labelled_df = (
            corpus.select("doc_id")
            .filter("doc_id IS NOT NULL")
            .join(deduped_labels, "doc_id")
        )
        labelled_df = scratch.store(
            labelled_df.selectExpr(
                "row_id", "label", f"xxhash64({seed}L, doc_id) AS draw"
            )
        )
        prior = labelled_df.selectExpr(
            "(count_if(label = 1) + 1) / (count(*) + 2)"
        ).first()[0]
        class_dfs = (
            labelled_df.filter(f"label = {label}").orderBy("draw", "row_id")
            for label in (0, 1)
        )
        negative_df, positive_df = (df.limit(limits.max_rows // 2) for df in class_dfs)
        texts_df = extend(
            corpus.select("make_valid_utf8(coalesce(text, '')) AS text"),
            size="octet_length(text)",
        )
        sampled_df = scratch.store(
            texts_df.join(broadcast(negative_df.union(positive_df)), "row_id")
        )
        sampled_df = sampled_df.filter(f"size <= {limits.max_text_bytes}")
        # The window input is bounded: at most max_rows rows, with sizes but no text.
        cumulative_df = extend(
            sampled_df.drop("text"),
            filled="sum(size) OVER (PARTITION BY label ORDER BY draw, row_id)",
        )
        ids_within_budget = broadcast(
            cumulative_df.filter(f"filled <= {limits.max_bytes // 2}").select("row_id")
        )
        table = (
            sampled_df.join(ids_within_budget, "row_id")
            .select("draw", "text", "label")
            .toArrow()
        )
    table = table.sort_by([("draw", "ascending"), ("text", "ascending")])
    return TrainingExamples(
        table["text"].combine_chunks(), table["label"].to_numpy(), prior
    )


def with_scores(docs: DataFrame, kernel: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Add the kernel's ``score`` for each text and a ``predicted`` label, which is 1 if the score is at least 0.5."""
    score = text_udf(kernel, "DOUBLE")(make_valid_utf8("text"))
    return extend(
        docs.withColumn("score", score), predicted="CAST(score >= 0.5 AS INT)"
    )
