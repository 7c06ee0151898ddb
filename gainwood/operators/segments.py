"""Compare per-segment trees (e.g. by category or product) with each other and with a global tree.

Each function takes holdout cells aggregated by segment and materializes them, so the source rows
are scanned only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gainwood.functions.information import majority, total
from gainwood.functions.nodes import DEFAULT_THRESHOLD
from gainwood.functions.sql import quote
from gainwood.operators.counts import merge_counts, weighted_rows, with_empty_cells
from gainwood.operators.evaluation import accuracy, accuracy_cube
from gainwood.operators.frames import extend, replicate_rows
from gainwood.operators.model import TreeModel
from gainwood.operators.small_trees import evaluate_trees, grow_trees, predict_cells
from gainwood.sources.workspace import materialize, materialize_rows
from gainwood.task import Task

_BLOCKS = 32


def segment_accuracy(
    cells: DataFrame,
    task: Task,
    segment_cols: Sequence[str],
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the global tree's ``accuracy_cube``, with the training set's majority class as the baseline."""
    cells = materialize(cells)
    model = _train_global_model(cells, task, threshold)
    scored_df = model.predict(_test_rows(cells, task), task.target)
    return accuracy_cube(
        scored_df,
        segment_cols,
        task.target,
        model.tree.root["majority"],
        weight="n_rows",
    )


def compare_segment_to_global(
    cells: DataFrame,
    task: Task,
    segment_col: str,
    threshold: int,
    global_threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return ``evaluate_trees`` metrics for each segment's tree, plus the global tree's ``n_correct_global``."""
    cells = materialize_rows(cells)
    scored_df = _train_global_model(cells, task, global_threshold).predict(
        cells, task.target
    )
    n_correct_sql = f"coalesce(element_at(test_counts, int(array_position({task.target.domain_sql()}, prediction))), 0L)"
    # The window runs over aggregated cells, so its size is bounded regardless of a segment's row count.
    scored_df = extend(
        scored_df,
        n_correct_global=f"sum({n_correct_sql}) OVER (PARTITION BY {quote(segment_col)})",
    )
    group_cols = [segment_col, "n_correct_global"]
    return evaluate_trees(
        grow_trees(scored_df, task, threshold, group_cols), task, group_cols
    )


def transfer_matrix(
    cells: DataFrame, task: Task, segment_col: str, threshold: int
) -> DataFrame:
    """Return the ``accuracy`` of each ``train_segment``'s tree on the test rows of each ``test_segment``.

    Each tree is expanded to one prediction per cell and joined to that cell's test counts, so the cost
    is the result size times the number of cells, independent of the row count. The join key has low
    cardinality, so it is salted: trees are hashed into blocks and the counts are replicated to each block.
    """
    cells = materialize(cells)
    train_cells = with_empty_cells(
        cells.filter(f"{total('class_counts')} > 0"), task, [segment_col]
    )
    train_cells = merge_counts(train_cells, task.target, [segment_col, *task.names])
    attribute_cols = [quote(name) for name in task.names]
    predictions = predict_cells(
        grow_trees(train_cells, task, threshold, [segment_col]), task, [segment_col]
    )
    predictions = predictions.selectExpr(
        f"{quote(segment_col)} AS train_segment", *attribute_cols, "prediction"
    )
    test_df = _test_rows(cells, task).withColumnRenamed(segment_col, "test_segment")
    predictions = extend(predictions, _block=f"pmod(hash(train_segment), {_BLOCKS})")
    joined_df = replicate_rows(test_df, "_block", range(_BLOCKS)).join(
        predictions, ["_block", *task.names]
    )
    scored_df = extend(
        joined_df, is_correct=f"prediction <=> {task.target.value_sql()}"
    )
    return accuracy(scored_df, ["train_segment", "test_segment"], weight="n_rows")


def _train_global_model(cells: DataFrame, task: Task, threshold: int) -> TreeModel:
    nodes = grow_trees(merge_counts(cells, task.target, task.names), task, threshold)
    return TreeModel(
        extend(nodes, majority=majority("class_counts", task.target.domain_sql())),
        columns=["majority"],
    )


def _test_rows(cells: DataFrame, task: Task) -> DataFrame:
    return weighted_rows(cells, task.target, "test_counts").filter("n_rows > 0")
