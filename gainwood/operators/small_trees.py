"""ID3 for tasks with few cells, for any number of trees at once.

Once the rows are counted into cells, everything that one tree can learn from fits in a row of
bounded size. Each such row unfolds into its nodes inside the JVM, so a tree per product needs the
same single scan and two shuffles as one tree for the whole table, and no action.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gainwood.functions.information import majority, percentage, total
from gainwood.functions.nodes import DEFAULT_THRESHOLD, root_node, split_node
from gainwood.functions.sql import array, constant, let, literal_array, quote, struct
from gainwood.operators.counts import (
    MAX_CELLS,
    get_count_columns,
    zero_counts_sql,
    summed_counts_sql,
)
from gainwood.operators.deep_trees import grow_group_trees
from gainwood.operators.frames import extend, summarize
from gainwood.task import Task


def grow_trees(
    cells: DataFrame,
    task: Task,
    threshold: int | str = DEFAULT_THRESHOLD,
    by: Sequence[str] = (),
    allowed: str | None = None,
) -> DataFrame:
    """Grow one tree for every group of cells, counted from clean rows, and return the nodes of all of them.

    ``threshold`` and ``allowed``, the positions of the attributes that a tree may use, can be
    expressions over the ``by`` columns. Besides the node columns, each node has the ``cells`` that
    reach it, with their ``test_counts`` if they came with any. Without ``by``, no cells give one
    empty root.

    A task with too many cells for one row gets the same trees from ``grow_group_trees``, without ``cells``.
    """
    if task.n_cells > MAX_CELLS:
        return grow_group_trees(cells, task, threshold, by, allowed)
    cell = struct(
        _codes=task.codes_sql(),
        **{name: quote(name) for name in [*task.names, *get_count_columns(cells)]},
    )
    trees = summarize(
        cells,
        by,
        _cells=f"collect_list({cell})",
        _counts=summed_counts_sql(task.target),
    )
    keys = [quote(name) for name in by]
    nodes = trees.selectExpr(
        *keys, f"inline({_grow_tree_sql(task, threshold, allowed)})"
    )
    return nodes.selectExpr(*keys, "node.*", "cells")


def predict_cells(nodes: DataFrame, task: Task, by: Sequence[str] = ()) -> DataFrame:
    """The cells that trees were grown from, each with its tree's ``prediction``, null at an empty node."""
    prediction = f"CAST(prediction AS {task.target.data_type}) AS prediction"
    return (
        nodes.filter("kind != 'split'")
        .selectExpr(*map(quote, by), "inline(cells)", prediction)
        .drop("_codes")
    )


def with_test_counts(nodes: DataFrame, task: Task) -> DataFrame:
    """Add the ``test_counts`` of the held-out rows that end at each node."""
    if "test_counts" in nodes.columns:
        return nodes
    return extend(
        nodes,
        test_counts=_sum_cells_sql(
            "IF(kind = 'split', array(), cells)", "test_counts", task
        ),
    )


def evaluate_trees(nodes: DataFrame, task: Task, by: Sequence[str] = ()) -> DataFrame:
    """The shape of every tree grown from hold-out cells, and its accuracy on both sides.

    Rows that reach an empty node count as wrong.
    """
    trees = summarize(
        with_test_counts(nodes, task),
        by,
        n_train="max(n_rows)",
        n_test=f"sum({total('test_counts')})",
        # A maximum of text would turn the hash aggregate into one that sorts.
        _root_position=f"max(IF(depth = 0, array_position({_attribute_names_sql(task)}, split_attribute), NULL))",
        n_nodes="count(*)",
        n_splits="count_if(kind = 'split')",
        n_leaves="count_if(kind = 'leaf')",
        n_empty="count_if(kind = 'empty')",
        max_depth="max(depth)",
        n_train_correct="sum(IF(kind = 'leaf', array_max(class_counts), 0L))",
        n_correct=f"sum(IF(kind = 'leaf', {majority('class_counts', 'test_counts')}, 0L))",
    )
    return trees.selectExpr(
        "* EXCEPT (_root_position)",
        f"element_at({_attribute_names_sql(task)}, int(_root_position)) AS root_attribute",
        f"{percentage('n_train_correct', 'n_train')} AS train_accuracy_pct",
        f"{percentage('n_correct', 'n_test')} AS accuracy_pct",
    )


def _grow_tree_sql(task: Task, threshold: int | str, allowed: str | None) -> str:
    """An array of ``node`` and ``cells`` for the tree of a row's ``_cells`` and ``_counts``.

    It starts as the root alone. Once for each attribute, as a path can be no longer than that, every
    open node in it is replaced by itself with its split, and its children. A root that does not split,
    as in most small groups, skips all that.
    """
    root = struct(
        node=root_node(task, threshold, "_counts", allowed=allowed), cells="_cells"
    )
    is_open = "_at.node.kind = 'split' AND _at.node.split_attribute IS NULL"
    one_level_deeper = f"flatten(transform(_grown, _at -> IF({is_open}, {_split_node_sql(task, threshold)}, array(_at))))"
    grown = f"aggregate(sequence(1, {len(task.attributes)}), _seedling, (_grown, _level) -> {one_level_deeper})"
    return let(
        f"IF(_seedling[0].node.kind = 'split', {grown}, _seedling)",
        _seedling=f"array({root})",
    )


def _split_node_sql(task: Task, threshold: int | str) -> str:
    """Split the open node ``_at.node`` by its cells ``_at.cells``, and hand those on to its children."""
    codes = constant(
        [list(range(len(attribute.values))) for attribute in task.attributes],
        "ARRAY<ARRAY<INT>>",
    )
    branch_counts = _sum_cells_sql(
        _filter_cells_sql("_attribute", "_of"), "class_counts", task
    )
    tables = f"transform({codes}, (_domain, _attribute) -> transform(_domain, _of -> {branch_counts}))"
    member = struct(
        node="_member",
        cells=f"IF(_rank = 0, _at.cells, {_filter_cells_sql('_chosen', '_rank - 1')})",
    )
    return let(
        f"transform(_family, (_member, _rank) -> {member})",
        _family=split_node(task, threshold, "_at.node", tables),
        _chosen=f"int(array_position({_attribute_names_sql(task)}, _family[0].split_attribute)) - 1",
    )


def _filter_cells_sql(attribute: str, code: str) -> str:
    return f"filter(_at.cells, _cell -> _cell._codes[{attribute}] = {code})"


def _sum_cells_sql(cells: str, column: str, task: Task) -> str:
    added = array(
        f"_sums[{index}] + _added.{column}[{index}]"
        for index in range(len(task.target.values))
    )
    return f"aggregate({cells}, {zero_counts_sql(task.target)}, (_sums, _added) -> CAST({added} AS ARRAY<BIGINT>))"


def _attribute_names_sql(task: Task) -> str:
    return literal_array(task.names, "STRING")
