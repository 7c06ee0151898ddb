"""Passes over encoded rows that walk each row down many trees, or down one tree many times.

Encoded rows come from ``encode_rows``. Where nodes are dicts of their columns, callers bound their number.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from gainwood.functions.sql import array, let
from gainwood.kernels.trees import (
    FlatTrees,
    TargetNodes,
    count_swapped_hits,
    count_tables,
    count_votes,
    pack_blocks,
)
from gainwood.operators.counts import merge_counts, zero_counts_sql
from gainwood.operators.frames import summarize
from gainwood.task import Task

# The most counters that a task holds in one pass: 128 MB.
MAX_COUNTERS = 2**24


def to_blocks(
    encoded: DataFrame,
    task: Task,
    n_trees: int = 1,
    weight: str = "1",
    first_tree: str = "0",
) -> DataFrame:
    """Pack rows by the thousand, which makes them small to cache and nearly free to hand to Python again.

    A row counts in ``n_trees`` trees, numbered on from ``first_tree``. ``weight``, a whole number, says
    how often, and may depend on ``tree``, which runs from 0. Each block has its ``n_rows`` and, by
    ``tree``, its ``class_counts``.
    """
    weights = f"transform(sequence(0, {n_trees - 1}), tree -> {weight}) AS weights"
    return encoded.selectExpr(
        "codes", "label", weights, f"{first_tree} AS first_tree"
    ).mapInArrow(
        partial(pack_blocks, len(task.target.values)),
        "block BINARY, n_rows BIGINT, class_counts ARRAY<ARRAY<BIGINT>>",
    )


def plan_passes(
    task: Task, wanted: DataFrame, max_counters: int = MAX_COUNTERS
) -> list[TargetNodes]:
    """The passes that count the nodes of a table of ``node_id``, ``tree`` and ``route``; none if it is empty.

    There is just one, unless the counters of all these nodes would not fit in a task.
    """
    counters_per_node = sum(
        len(attribute.values) for attribute in task.attributes
    ) * len(task.target.values)
    per_pass = max(1, max_counters // max(1, counters_per_node))
    passes = []
    left = wanted.select("node_id", "tree", "route")
    while counters_per_node and len(
        page := left.orderBy("node_id").limit(per_pass).toArrow()
    ):
        passes.append(_build_target_nodes(task, page))
        if len(page) < per_pass:
            break
        left = wanted.select(left.columns).filter(
            f"node_id > {passes[-1].node_ids.max()}L"
        )
    return passes


def count_node_tables(
    blocks: DataFrame, task: Task, nodes: DataFrame, passes: Sequence[TargetNodes]
) -> DataFrame:
    """Add to nodes the contingency ``tables`` that the passes count for them; null where no row arrives.

    These are the AVC-sets of Gehrke, Ramakrishnan and Ganti, "RainForest", VLDB 1998. Rows stay
    where they are. Each task emits the counts that are not zero, which are summed by node and value,
    so even the root's are shared among many reducers.
    """
    schema = "node_id BIGINT, value BIGINT, class_counts ARRAY<BIGINT>"
    counted = reduce(
        DataFrame.union,
        (blocks.mapInArrow(partial(count_tables, one), schema) for one in passes),
    )
    summed = merge_counts(counted, task.target, ["node_id", "value"])
    entries = summed.selectExpr(
        "node_id", "struct(int(value) AS value, class_counts) AS entry"
    )
    both = entries.unionByName(
        nodes.selectExpr("node_id", "struct(*) AS node"), allowMissingColumns=True
    )
    gathered = summarize(
        both,
        ["node_id"],
        node="any_value(node, true)",
        entries="sort_array(collect_list(entry))",
    )
    return gathered.selectExpr(
        "node.*", f"IF(size(entries) > 0, {_dense_tables(task)}, NULL) AS tables"
    )


def count_tree_votes(
    encoded: DataFrame, task: Task, nodes: Sequence[dict]
) -> DataFrame:
    """Replace ``codes`` by ``votes``, the number of trees that predict each class."""
    schema = StructType(
        [*encoded.drop("codes").schema, StructField("votes", ArrayType(LongType()))]
    )
    return encoded.mapInArrow(
        partial(count_votes, _flatten(task, nodes, _predictions(task, nodes))), schema
    )


def count_correct_when_swapped(
    encoded: DataFrame, task: Task, nodes: Sequence[dict]
) -> DataFrame:
    """For each attribute ``position``: ``n_rows``, one tree's ``n_correct``, and its ``n_correct_swapped``
    when that attribute alone is read from the codes in the column ``shuffled``.
    """
    counted = encoded.select("codes", "shuffled", "label").mapInArrow(
        partial(count_swapped_hits, _flatten(task, nodes, _predictions(task, nodes))),
        "position BIGINT, n_rows BIGINT, n_correct BIGINT, n_correct_swapped BIGINT",
    )
    return summarize(
        counted, ["position"], **{name: f"sum({name})" for name in counted.columns[1:]}
    )


def _build_target_nodes(task: Task, nodes: pa.Table) -> TargetNodes:
    """Lay the routes of nodes out as trees. Position 0 stands for everything off these routes."""
    n_values = [len(attribute.values) for attribute in task.attributes]
    tree_ids, trees = np.unique(nodes["tree"].to_numpy(), return_inverse=True)
    attribute, first_branch, outcome = (
        [filler] * (1 + len(tree_ids)) for filler in (-1, 0, -1)
    )
    branches = []
    for slot, (tree, route) in enumerate(
        zip(trees.tolist(), nodes["route"].to_pylist())
    ):
        here = 1 + tree
        for tested, code in zip(route[::2], route[1::2]):
            if attribute[here] < 0:
                attribute[here], first_branch[here] = tested, len(branches)
                branches += [0] * n_values[tested]
            if not branches[branch := first_branch[here] + code]:
                branches[branch] = len(attribute)
                attribute.append(-1)
                first_branch.append(0)
                outcome.append(-1)
            here = branches[branch]
        outcome[here] = slot
    arrays = (
        np.array(values, np.int64)
        for values in (attribute, first_branch, branches, outcome, n_values)
    )
    flat = FlatTrees(np.arange(1, 1 + len(tree_ids)), *arrays, len(task.target.values))
    return TargetNodes(flat, tree_ids, nodes["node_id"].to_numpy())


def _dense_tables(task: Task) -> str:
    """Fill the gaps between sorted ``entries`` with zero counts, and cut the result into a table per attribute."""
    sizes = [len(attribute.values) for attribute in task.attributes]
    zeros = zero_counts_sql(task.target)
    gap = f"array_repeat({zeros}, _entry.value - coalesce(get(entries, _at - 1).value + 1, 0))"
    filled = f"flatten(transform(entries, (_entry, _at) -> concat({gap}, array(_entry.class_counts))))"
    tables = array(
        f"slice(_flat, {first}, {size})"
        for first, size in zip(accumulate(sizes, initial=1), sizes)
    )
    rest = f"array_repeat({zeros}, {sum(sizes) - 1} - element_at(entries, -1).value)"
    return let(tables, _flat=f"concat({filled}, {rest})")


def _predictions(task: Task, nodes: Sequence[dict]) -> dict[int, int]:
    code_of = {text: code for code, text in enumerate(task.target.texts)}
    return {
        node["node_id"]: code_of.get(node["prediction"], -1)
        for node in nodes
        if node["kind"] == "leaf"
    }


def _flatten(
    task: Task, nodes: Sequence[dict], outcomes: Mapping[int, int]
) -> FlatTrees:
    """Lay nodes out as arrays, with outcomes by node id. Position 0 stands for every node that is left out."""
    position = {node["node_id"]: place for place, node in enumerate(nodes, start=1)}
    attribute_of = {name: index for index, name in enumerate(task.names)}
    code_of = [
        {text: code for code, text in enumerate(attribute.texts)}
        for attribute in task.attributes
    ]
    n_values = np.array([len(codes) for codes in code_of])

    splits_on = (
        attribute_of.get(node["split_attribute"], -1) if node["kind"] == "split" else -1
        for node in nodes
    )
    attribute = np.array([-1, *splits_on])
    fan_out = np.where(attribute >= 0, n_values[attribute], 0)
    first_branch = fan_out.cumsum() - fan_out
    branches = np.zeros(fan_out.sum(), np.int64)
    root_ids = []
    for place, node in enumerate(nodes, start=1):
        parent = position.get(node["parent_id"])
        if parent is None:
            root_ids.append(node["node_id"])
        elif (
            attribute[parent] >= 0
            and node["branch_value"] in code_of[attribute[parent]]
        ):
            branches[
                first_branch[parent] + code_of[attribute[parent]][node["branch_value"]]
            ] = place

    roots = np.array([position[root_id] for root_id in sorted(root_ids)] or [0])
    outcome = np.array([-1, *(outcomes.get(node["node_id"], -1) for node in nodes)])
    return FlatTrees(
        roots,
        attribute,
        first_branch,
        branches,
        outcome,
        n_values,
        len(task.target.values),
    )
