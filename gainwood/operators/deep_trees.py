"""ID3 for wide tasks, where the number of cells approaches the number of rows.

Trees are grown breadth first. One pass over the cached rows computes the contingency tables for all
open nodes of all trees. The executors then split those nodes and write the new level as a table. Only
the routes to the open nodes are collected to the driver, to plan the next pass, so a tree may have
any number of nodes.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from gainwood.functions.information import total
from gainwood.functions.nodes import NODE_FIELDS, extend_route, root_node, split_node
from gainwood.functions.sql import quote
from gainwood.operators.counts import (
    merge_counts,
    zero_counts_sql,
    summed_counts_sql,
    weighted_rows,
)
from gainwood.operators.domains import encode_rows
from gainwood.operators.encoded import count_node_tables, plan_passes, to_blocks
from gainwood.operators.frames import extend, create_local_frame, summarize
from gainwood.operators.joins import group_key, lookup_join
from gainwood.operators.model import TreeModel
from gainwood.sources.folders import HadoopFolder
from gainwood.sources.versioned import VersionedTable
from gainwood.sources.workspace import materialize_rows, resolve_work_dir
from gainwood.task import Task

Threshold = int | Callable[[int], int]

_IS_OPEN = "(kind = 'split' AND split_attribute IS NULL)"


def grow_deep_trees(
    encoded_df: DataFrame,
    task: Task,
    threshold: Threshold,
    n_trees: int = 1,
    weight: str = "1",
    progress_dir: str | None = None,
) -> DataFrame:
    """Train trees on encoded rows and return their nodes, each with its ``tree`` index.

    ``weight`` is a row weight expression that may reference ``tree``. ``threshold`` may be a
    function of the row count. Each level is checkpointed to ``progress_dir``, and an interrupted
    run resumes after the last saved level.
    """
    spark = encoded_df.sparkSession
    checkpoint_dir = HadoopFolder(
        spark, resolve_work_dir(spark, "levels", progress_dir)
    )
    with _cached(to_blocks(encoded_df, task, n_trees, weight)) as blocks:
        tree_counts = blocks.selectExpr(
            "n_rows", "posexplode(class_counts) AS (tree, class_counts)"
        )
        totals = summarize(
            tree_counts,
            ["tree"],
            n_rows="sum(n_rows)",
            class_counts=summed_counts_sql(task.target),
        )
        empty_trees = [
            {"tree": n, "n_rows": 0, "class_counts": [0] * len(task.target.values)}
            for n in range(n_trees)
        ]
        trees = [row.asDict() for row in sorted(totals.collect())] or empty_trees
        if callable(threshold):
            threshold = threshold(trees[0]["n_rows"])
        _claim_checkpoint_dir(
            checkpoint_dir,
            json.dumps({"task": repr(task), "threshold": threshold, "trees": trees}),
        )
        roots = _create_roots(
            create_local_frame(spark, trees, "tree INT, class_counts ARRAY<BIGINT>"),
            task,
            threshold,
        )
        return _grow_levels(blocks, task, roots, checkpoint_dir.path)


def grow_group_trees(
    cells: DataFrame,
    task: Task,
    threshold: int | str,
    by: Sequence[str] = (),
    allowed: str | None = None,
) -> DataFrame:
    """Train one tree per group of cells, sharing passes across groups. Arguments are the same as for ``grow_trees``.

    If the cells have ``test_counts``, each node gets the summed counts of the cells whose route ends at it.
    """
    cells = materialize_rows(cells)
    groups = merge_counts(cells.drop("test_counts"), task.target, by)
    groups = materialize_rows(extend(groups, _tree="monotonically_increasing_id()"))
    join_key = group_key(by) if by else "0"
    tree_ids = groups.selectExpr(f"{join_key} AS _group", "_tree")
    cells = lookup_join(
        extend(cells, _group=join_key),
        tree_ids,
        "_group",
        spread_by=group_key(task.names),
    )

    encoded_df = encode_rows(
        weighted_rows(cells, task.target).filter("n_rows > 0"),
        task,
        ["_tree", "n_rows"],
    )
    with _cached(
        to_blocks(encoded_df, task, weight="n_rows", first_tree="_tree")
    ) as blocks:
        roots = _create_roots(groups, task, threshold, allowed, tree="_tree")
        nodes = _grow_levels(
            blocks, task, roots, resolve_work_dir(cells.sparkSession, "levels")
        ).withColumnRenamed("tree", "_tree")
    if "test_counts" in cells.columns:
        routed_df = TreeModel(nodes, by=["_tree"]).route(
            cells.filter("array_max(test_counts) > 0").drop("class_counts")
        )
        nodes = nodes.join(
            merge_counts(routed_df, task.target, ["node_id"]), "node_id", "left"
        )
        nodes = extend(
            nodes, test_counts=f"coalesce(test_counts, {zero_counts_sql(task.target)})"
        )
    return groups.select("_tree", *map(quote, by)).join(nodes, "_tree").drop("_tree")


@contextmanager
def _cached(blocks: DataFrame) -> Iterator[DataFrame]:
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def _claim_checkpoint_dir(folder: HadoopFolder, run_metadata: str) -> None:
    """Record the run metadata in the checkpoint directory, or raise if it belongs to a different run."""
    if not folder.exists("run.json"):
        temp_name = f"_draft-{uuid.uuid4().hex}"
        folder.write_text(temp_name, run_metadata)
        folder.move(temp_name, "run.json")
    elif folder.read_text("run.json") != run_metadata:
        raise ValueError(
            f"{folder.path} holds a tree for other rows or settings; choose another folder"
        )


def _create_roots(
    trees: DataFrame,
    task: Task,
    threshold: int | str,
    allowed: str | None = None,
    tree: str = "tree",
) -> DataFrame:
    """Create a root node from each row's ``class_counts``, using the tree ID as its node ID to keep IDs unique."""
    root_expr = root_node(task, threshold, "class_counts", f"bigint({tree})", allowed)
    return trees.selectExpr(
        f"{tree} AS tree",
        f"{threshold} AS threshold",
        "CAST(array() AS ARRAY<INT>) AS route",
        f"inline(array({root_expr}))",
    )


def _grow_levels(
    blocks: DataFrame, task: Task, roots: DataFrame, folder: str
) -> DataFrame:
    """Split open nodes level by level until none remain, reusing any levels checkpointed in ``folder``."""
    levels = VersionedTable(roots.sparkSession, folder, roots.schema)
    checkpoints = {version.number: version for version in levels.history()}
    level = roots
    for depth in count():
        if depth in checkpoints:
            level = levels.read(checkpoints[depth])
        elif passes := plan_passes(task, level.filter(_IS_OPEN)):
            level = levels.publish(
                _split_open_nodes(
                    count_node_tables(blocks, task, level.filter(_IS_OPEN), passes),
                    task,
                ),
                depth,
            )
        else:
            return (
                roots.unionByName(levels.read_all())
                .filter(f"NOT {_IS_OPEN}")
                .drop("threshold", "route")
            )


def _split_open_nodes(open_nodes: DataFrame, task: Task) -> DataFrame:
    """Split each open node and return the updated nodes along with their children."""
    mismatch_error = "raise_error('the training rows changed between two passes; materialize them first')"
    tables_expr = (
        f"IF({total('flatten(tables[0])')} = node.n_rows, tables, {mismatch_error})"
    )
    exploded_df = extend(
        open_nodes, node=f"struct({', '.join(NODE_FIELDS)})"
    ).selectExpr(
        "*",
        f"posexplode({split_node(task, 'threshold', 'node', tables_expr)}) AS (place, member)",
    )
    route_expr = extend_route("route", "node.unused", "member.unused", "place")
    return exploded_df.selectExpr(
        "tree", "threshold", f"{route_expr} AS route", "member.*"
    )
