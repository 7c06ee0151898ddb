"""Baseline classifiers to compare with the ID3 tree: naive Bayes and a binary tree on unbucketed numeric features."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.functions.information import argmax_with_tolerance
from gainwood.functions.sql import array, constant, literal, literal_array, quote
from gainwood.operators.counts import count_classes
from gainwood.operators.domains import encode_rows, encoded_target
from gainwood.operators.frames import extend, summarize
from gainwood.sources.workspace import materialize
from gainwood.task import Task

# Classes whose log weights differ by less than this are treated as tied.
_WEIGHT_TOLERANCE = 1e-9


def predict_naive_bayes(
    train_rows: DataFrame, rows: DataFrame, task: Task, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and the naive Bayes ``prediction`` and ``probability`` for each clean row.

    The model is fitted on the clean training rows with add-one smoothing. It holds one count per
    declared value and class, so scoring is a projection. Only classes seen in training can be
    predicted, and ties go to the class that sorts first.
    """
    values = encode_rows(train_rows, task).selectExpr(
        "label", "posexplode(codes) AS (position, code)"
    )
    count_tables = [
        np.zeros((len(attribute.values), len(task.target.values)))
        for attribute in task.attributes
    ]
    for position, code, class_counts in count_classes(
        values, encoded_target(task), ["position", "code"]
    ).collect():
        count_tables[position][code] = class_counts
    class_totals = count_tables[0].sum(axis=0)
    log_likelihoods = [
        np.log((table + 1) / (class_totals + len(table))) for table in count_tables
    ]

    def log_joint(label: int) -> str:
        terms = (
            f"{constant(log_probs[:, label].tolist(), 'ARRAY<DOUBLE>')}[codes[{position}]]"
            for position, log_probs in enumerate(log_likelihoods)
        )
        return f"aggregate({array(terms)}, {literal(math.log(class_totals[label]))}, (_sum, _log) -> _sum + _log)"

    labels = sorted(
        np.flatnonzero(class_totals), key=lambda label: task.target.values[label]
    )
    classes = literal_array(
        [task.target.values[label] for label in labels], task.target.data_type
    )
    passthrough_cols = [quote(name) for name in keep]
    scored = extend(
        encode_rows(rows, task, passthrough_cols),
        _weights=f"CAST({array(map(log_joint, labels))} AS ARRAY<DOUBLE>)",
    )
    return extend(
        scored, _best=argmax_with_tolerance("_weights", _WEIGHT_TOLERANCE)
    ).selectExpr(
        *passthrough_cols,
        f"get({classes}, _best) AS prediction",
        "try_divide(1D, aggregate(_weights, 0D, (_sum, _log) -> _sum + exp(_log - _weights[_best]))) AS probability",
    )


def predict_binary_tree(
    train_rows: DataFrame,
    rows: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    max_depth: int = 5,
    max_bins: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``probability`` and ``prediction`` for a boolean label, using a decision tree with binary numeric splits.

    MLlib trains on deduplicated rows weighted by their counts, so the cost of each pass depends only on
    the number of distinct rows. With no training rows, every probability is 0.5.
    """
    features = array_to_vector(
        expr(array(f"double({quote(name)})" for name in feature_cols))
    ).alias("features")
    weighted = materialize(
        summarize(train_rows, [*feature_cols, label_col], weight="double(count(*))")
    )
    if weighted.isEmpty():
        return extend(rows, probability="0.5D", prediction="true")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    labels = (
        col(quote(label_col)).cast("double").alias("label", metadata=label_metadata)
    )
    classifier = DecisionTreeClassifier(
        weightCol="weight",
        impurity="entropy",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )
    scored = classifier.fit(weighted.select(features, labels, "weight")).transform(
        rows.select("*", features)
    )
    scored = scored.select(
        *map(quote, rows.columns),
        vector_to_array("probability")[1].alias("probability"),
    )
    return extend(scored, prediction="probability >= 0.5D")
