"""Measures of how well scored rows were predicted.

Scored rows have a ``prediction``, null where the model has no answer, and ``is_correct``. A row
without an answer is wrong and stays in every divisor. ``weight`` lets one row stand for many.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gainwood.functions.draws import DEFAULT_SEED, poisson
from gainwood.functions.information import percentage
from gainwood.functions.sql import literal, quote
from gainwood.operators.frames import extend, replicate_rows, aliased_columns, summarize
from gainwood.task import Attribute


def accuracy(
    scored: DataFrame, by: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """``n_rows``, ``n_correct``, ``n_unanswered`` and ``accuracy_pct``, which is null without rows."""
    counted = summarize(scored, by, **_outcome_counts(weight))
    return extend(counted, accuracy_pct=percentage("n_correct", "n_rows"))


def accuracy_cube(
    scored: DataFrame,
    segments: Sequence[str],
    target: Attribute,
    baseline: bool | int | str,
    weight: str = "1L",
) -> DataFrame:
    """``accuracy`` for every subset of the segment columns, against always answering ``baseline``.

    ``rolled_up`` has a bit set for each column that a row sums over, the first column's being the highest.
    """
    is_baseline = f"{target.value_sql()} = {literal(baseline)}"
    measures = aliased_columns(
        rolled_up="grouping_id()",
        **_outcome_counts(weight),
        n_baseline=_count(is_baseline, weight),
    )
    return extend(
        scored.cube(*map(quote, segments)).agg(*measures),
        accuracy_pct=percentage("n_correct", "n_rows"),
        baseline_pct=percentage("n_baseline", "n_rows"),
    )


def binary_metrics(
    scored: DataFrame, target: Attribute, by: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """The four outcomes, accuracy, precision and recall of a boolean target, with true as the positive class."""
    label = quote(target.name)
    counted = summarize(
        scored,
        by,
        n_rows=_count("true", weight),
        true_pos=_count(f"prediction AND {label}", weight),
        false_pos=_count(f"prediction AND NOT {label}", weight),
        true_neg=_count(f"NOT prediction AND NOT {label}", weight),
        false_neg=_count(f"NOT prediction AND {label}", weight),
        n_unanswered=_count("prediction IS NULL", weight),
        _n_positive=_count(label, weight),
    )
    return counted.selectExpr(
        "* EXCEPT (_n_positive)",
        f"{percentage('true_pos + true_neg', 'n_rows')} AS accuracy_pct",
        f"{percentage('true_pos', 'true_pos + false_pos')} AS precision_pct",
        f"{percentage('true_pos', '_n_positive')} AS recall_pct",
    )


def confusion_matrix(scored: DataFrame, target: Attribute) -> DataFrame:
    """``n_rows`` by class and prediction, their ``share`` of the class, and the overall ``accuracy_pct``."""
    pairs = summarize(
        scored,
        [target.name, "prediction"],
        n_rows="count(*)",
        n_correct="count_if(is_correct)",
    )
    # The windows see one row for each pair of classes.
    return pairs.selectExpr(
        "* EXCEPT (n_correct)",
        f"n_rows / sum(n_rows) OVER (PARTITION BY {quote(target.name)}) AS share",
        f"{percentage('sum(n_correct) OVER ()', 'sum(n_rows) OVER ()')} AS accuracy_pct",
    )


def compare_predictions(
    pairs: DataFrame, target: Attribute, by: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """How often ``prediction_a`` and ``prediction_b`` differ, and which of them is right."""
    a_right, b_right = (
        f"(prediction_{side} <=> {target.value_sql()})" for side in "ab"
    )
    return summarize(
        pairs,
        by,
        n_disagree=_count("NOT prediction_a <=> prediction_b", weight),
        both_right=_count(f"{a_right} AND {b_right}", weight),
        only_a_right=_count(f"{a_right} AND NOT {b_right}", weight),
        only_b_right=_count(f"NOT {a_right} AND {b_right}", weight),
        neither_right=_count(f"NOT {a_right} AND NOT {b_right}", weight),
    )


def roc_curve(leaves: DataFrame) -> DataFrame:
    """The ROC curve of a tree, from each leaf's ``score`` and its test rows ``n_positive`` and ``n_negative``.

    There is one ``step`` for each distinct score, from the highest down, so never more than the tree
    has leaves. ``auc`` counts a tie between a positive and a negative row as half.
    """
    steps = summarize(
        leaves, ["score"], n_positive="sum(n_positive)", n_negative="sum(n_negative)"
    )
    downwards = "OVER (ORDER BY score DESC)"
    curve = extend(
        steps.filter("n_positive + n_negative > 0"),
        step=f"row_number() {downwards}",
        true_pos=f"sum(n_positive) {downwards}",
        false_pos=f"sum(n_negative) {downwards}",
    )
    pairs_in_order = "sum(n_negative * (true_pos - n_positive / 2)) OVER ()"
    all_pairs = "double(max(true_pos) OVER ()) * max(false_pos) OVER ()"
    auc = f"try_divide({pairs_in_order}, {all_pairs}) AS auc"
    return curve.selectExpr("step", "score", "true_pos", "false_pos", auc)


def bootstrap_accuracy(
    scored: DataFrame, cluster: str, n_resamples: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Accuracy and its standard error when whole clusters of rows are resampled with replacement.

    Each cluster draws a Poisson(1) weight for each resample. The weighted counts are summed in the
    task that holds the cluster, so only one row per resample leaves it. Returns ``n_clusters``,
    ``n_rows``, ``accuracy_pct`` and ``std_error_pct``.
    """
    clusters = summarize(
        scored, [cluster], size="count(*)", correct="count_if(is_correct)"
    )
    # Resample 0 is the data as it is.
    drawn = extend(
        replicate_rows(clusters, "resample", range(n_resamples + 1)),
        n_drawn=f"IF(resample = 0, 1, {poisson(seed, 'resample', quote(cluster))})",
    )
    resamples = summarize(
        drawn,
        ["resample"],
        n_clusters="sum(n_drawn)",
        n_rows="sum(n_drawn * size)",
        accuracy_pct=percentage("sum(n_drawn * correct)", "sum(n_drawn * size)"),
    )
    return summarize(
        resamples,
        [],
        n_clusters=_count("resample = 0", "n_clusters"),
        n_rows=_count("resample = 0", "n_rows"),
        accuracy_pct="max(accuracy_pct) FILTER (WHERE resample = 0)",
        std_error_pct="stddev_samp(accuracy_pct) FILTER (WHERE resample > 0)",
    )


def _outcome_counts(weight: str) -> dict[str, str]:
    return {
        "n_rows": _count("true", weight),
        "n_correct": _count("is_correct", weight),
        "n_unanswered": _count("prediction IS NULL", weight),
    }


def _count(condition: str, weight: str) -> str:
    return f"coalesce(sum(IF({condition}, {weight}, 0L)), 0L)"
