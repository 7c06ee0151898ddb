"""Experiments that train and evaluate many trees from a single pass over the data.

Each experiment aggregates the rows into cells once, assigns the counts to the training and test sets
of every configuration, and trains all trees together, regardless of the task's width. Results contain
the ``evaluate_trees`` columns plus the configuration columns.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from gainwood.functions.draws import DEFAULT_SEED, draw_bucket
from gainwood.functions.nodes import DEFAULT_THRESHOLD
from gainwood.functions.sql import constant, quote
from gainwood.operators.counts import (
    count_cells,
    count_holdout_cells,
    merge_counts,
    zero_counts_sql,
    with_placeholder_cell,
)
from gainwood.operators.frames import extend, replicate_rows
from gainwood.operators.sampling import keyed_split
from gainwood.operators.small_trees import evaluate_trees, grow_trees
from gainwood.task import Task


def evaluate_thresholds(
    cells: DataFrame, task: Task, thresholds: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Train and evaluate one tree per ``threshold`` and group of hold-out cells."""
    by = ["threshold", *by]
    return evaluate_trees(
        grow_trees(
            replicate_rows(cells, "threshold", thresholds), task, "threshold", by
        ),
        task,
        by,
    )


def ablate_attributes(
    cells: DataFrame, task: Task, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Train and evaluate one tree per subset of ``attributes``, using hold-out cells.

    ``n_lost`` is the drop in correct test predictions relative to the tree that uses all attributes.
    """
    attr_indices = range(len(task.attributes))
    subsets = [
        {
            "attributes": ",".join(task.names[index] for index in allowed),
            "allowed": allowed,
        }
        for size in range(len(attr_indices) + 1)
        for allowed in combinations(attr_indices, size)
    ]
    subsets_expr = constant(
        subsets, "ARRAY<STRUCT<attributes STRING, allowed ARRAY<INT>>>"
    )
    by = ["attributes", "allowed"]
    replicated_cells = with_placeholder_cell(cells, task).selectExpr(
        "*", f"inline({subsets_expr})"
    )
    metrics = evaluate_trees(
        grow_trees(replicated_cells, task, threshold, by, allowed="allowed"), task, by
    )
    # The unpartitioned window processes only one row per subset.
    return metrics.selectExpr(
        "* EXCEPT (allowed)",
        "max_by(n_correct, size(allowed)) OVER () - n_correct AS n_lost",
    )


def cross_validate(
    df: DataFrame,
    task: Task,
    key_col: str,
    thresholds: Sequence[int],
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate one tree per ``threshold`` and ``fold``, trained on the other folds.

    Rows with the same key are assigned to the same fold.
    """
    fold_boundaries = [fold / n_folds for fold in range(1, n_folds)]
    cells = count_cells(
        extend(df, _fold=draw_bucket(quote(key_col), fold_boundaries, seed)),
        task,
        ["_fold"],
    )
    replicated_cells = replicate_rows(
        with_placeholder_cell(cells, task), "fold", range(n_folds)
    )
    holdout_cells = _to_holdout_cells(
        replicated_cells, task, ["fold"], trains="_fold != fold", tests="_fold = fold"
    )
    return evaluate_thresholds(holdout_cells, task, thresholds, ["fold"])


def learning_curve(
    df: DataFrame,
    task: Task,
    key_col: str,
    thresholds: Sequence[int],
    train_pcts: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate one tree per ``threshold`` and ``train_pct``.

    Each tree uses the training rows whose random draw is below that percentage, so the training sets
    are nested. All trees are evaluated on the full test set from ``keyed_split``.
    """
    train_pcts = sorted(train_pcts)
    bucket_expr = draw_bucket(quote(key_col), [pct / 100 for pct in train_pcts], seed)
    cells = count_holdout_cells(
        extend(keyed_split(df, key_col, seed=seed), _band=bucket_expr), task, ["_band"]
    )
    train_pcts_expr = (
        f"posexplode({constant(train_pcts, 'ARRAY<INT>')}) AS (_last_band, train_pct)"
    )
    replicated_cells = with_placeholder_cell(cells, task).selectExpr(
        "*", train_pcts_expr
    )
    replicated_cells = extend(
        replicated_cells,
        class_counts=f"IF(_band <= _last_band, class_counts, {zero_counts_sql(task.target)})",
    )
    holdout_cells = merge_counts(
        replicated_cells, task.target, ["train_pct", *task.names]
    )
    return evaluate_thresholds(holdout_cells, task, thresholds, ["train_pct"])


def backtest_by_year(
    df: DataFrame,
    task: Task,
    event_time_col: str,
    available_time_col: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Evaluate one tree per ``test_year``, trained on rows whose event and availability times precede that year.

    ``event_time_col`` and ``available_time_col`` must name non-null date or timestamp columns.
    """
    event_year = f"year({quote(event_time_col)})"
    available_year = f"year({quote(available_time_col)})"
    dated_df = extend(
        df, _year=event_year, _usable_after=f"greatest({event_year}, {available_year})"
    )
    cells = count_cells(dated_df, task, ["_year", "_usable_after"])
    # The unpartitioned window processes only aggregated cells, a few per pair of years.
    replicated_cells = extend(cells, _years="collect_set(_year) OVER ()").selectExpr(
        "*", "explode(_years) AS test_year"
    )
    holdout_cells = _to_holdout_cells(
        replicated_cells,
        task,
        ["test_year"],
        trains="_usable_after < test_year",
        tests="_year = test_year",
    )
    return evaluate_trees(
        grow_trees(holdout_cells, task, threshold, ["test_year"]), task, ["test_year"]
    )


def _to_holdout_cells(
    cells: DataFrame, task: Task, by: Sequence[str], trains: str, tests: str
) -> DataFrame:
    """Split cells replicated per configuration into hold-out cells using the ``trains`` and ``tests`` predicates."""
    zero_counts = zero_counts_sql(task.target)
    split_cells = extend(
        cells,
        class_counts=f"IF({trains}, class_counts, {zero_counts})",
        test_counts=f"IF({tests}, class_counts, {zero_counts})",
    )
    return merge_counts(split_cells, task.target, [*by, *task.names])
