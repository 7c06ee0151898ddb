"""Inspect a stored tree on current data: node visits, rules, explanations, pruning and permutation importance.

Rows are routed through the tree and counted by terminal node. All further work uses those counts,
whose size depends only on the size of the tree.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.functions.information import snap_to_zero, percentage
from gainwood.functions.sql import as_text, literal_array, quote
from gainwood.operators.counts import class_counts_sql, count_classes, summed_counts_sql
from gainwood.operators.domains import encode_rows
from gainwood.operators.encoded import count_correct_when_swapped
from gainwood.operators.frames import extend, create_local_frame, spread, summarize
from gainwood.operators.joins import lookup_join
from gainwood.operators.model import TreeModel
from gainwood.operators.sampling import shuffle_codes
from gainwood.sources.workspace import materialize
from gainwood.task import Attribute, Task

_PRUNED_SCHEMA = (
    "node_id BIGINT, parent_id BIGINT, branch_value STRING, kind STRING, split_attribute STRING, prediction STRING, "
    "n_rows BIGINT, n_errors BIGINT, was_pruned BOOLEAN"
)


def count_node_visits(df: DataFrame, model: TreeModel) -> DataFrame:
    """Count the rows that visit (``n_rows``) and stop at (``n_stopped``) each node, including unvisited nodes."""
    terminal_counts = summarize(model.route(df), ["node_id"], n_rows="count(*)").join(
        _node_paths(model), "node_id"
    )
    visits = terminal_counts.selectExpr(
        "node_id AS stop_id", "n_rows", "explode(passed.node_id) AS node_id"
    )
    all_nodes = model.nodes.selectExpr("node_id", "kind", "0L AS n_rows")
    return summarize(
        all_nodes.unionByName(visits, allowMissingColumns=True),
        ["node_id"],
        kind="max(kind)",
        n_rows="sum(n_rows)",
        n_stopped="sum(IF(node_id = stop_id, n_rows, 0L))",
    )


def leaf_rules(df: DataFrame, model: TreeModel, target_col: str) -> DataFrame:
    """Return a ``rule`` for each visited leaf, with its support (``n_rows``), ``confidence`` and ``lift``."""
    conditions = "transform(passed, _move -> concat(_move.attribute, '=', _move.value))"
    rules = (
        _node_paths(model)
        .filter("kind = 'leaf'")
        .selectExpr(
            "node_id",
            "prediction",
            f"array_join({conditions}, ' AND ') AS rule",
            "size(passed) - 1 AS n_conditions",
        )
    )
    labels = model.nodes.select("prediction").dropna().distinct().collect()
    target = Attribute(target_col, tuple(sorted(label for (label,) in labels)))
    node_counts = summarize(
        model.route(df),
        ["node_id"],
        n_rows="count(*)",
        class_counts=class_counts_sql(target),
    )
    # The unpartitioned windows process only one row per node.
    node_counts = extend(
        node_counts,
        n_all="sum(n_rows) OVER ()",
        all_counts=summed_counts_sql(target, over="OVER ()"),
    )
    prediction_index = f"int(array_position({target.domain_sql()}, prediction))"
    return node_counts.join(rules, "node_id").selectExpr(
        *rules.columns,
        "n_rows",
        f"coalesce(element_at(class_counts, {prediction_index}), 0L) AS n_correct",
        "n_correct / n_rows AS confidence",
        f"try_divide(confidence * n_all, element_at(all_counts, {prediction_index})) AS lift",
    )


def explain_predictions(
    df: DataFrame, model: TreeModel, target_col: str, keep: Sequence[str]
) -> DataFrame:
    """Return one row per ``step`` of each prediction's decision path, with its ``attribute``, ``value`` and effect.

    ``share`` is the fraction of labelled rows at the step's destination node whose label equals the final
    ``prediction``, and ``contribution`` is the change in ``share`` from the previous node. A node without
    labelled rows inherits its parent's shares, or 0 at the root. Steps are computed once per leaf.
    """
    routed = model.route(df)
    paths = _node_paths(model)
    labelled = routed.selectExpr("node_id", f"{as_text(target_col)} AS label").filter(
        "label IS NOT NULL"
    )
    terminal_counts = summarize(labelled, ["node_id", "label"], n="count(*)")
    visits = terminal_counts.join(paths, "node_id").selectExpr(
        "explode(passed.node_id) AS node_id", "label", "n"
    )
    label_counts = summarize(
        visits, ["node_id", "label"], n="sum(n)"
    ).withColumnRenamed("label", "prediction")

    steps = paths.filter("prediction IS NOT NULL").selectExpr(
        "node_id AS leaf", "prediction", "posexplode(passed)"
    )
    steps = steps.selectExpr("leaf", "prediction", "pos AS step", "col.*")
    steps = steps.join(
        summarize(visits, ["node_id"], n_all="sum(n)"), "node_id", "left"
    )
    path_window = "OVER (PARTITION BY leaf ORDER BY step)"
    share_sql = f"coalesce(last(coalesce(n, 0) / n_all, true) {path_window}, 0D)"
    steps = extend(
        steps.join(label_counts, ["node_id", "prediction"], "left"), share=share_sql
    )
    steps = extend(steps, change=f"share - lag(share) {path_window}").filter("step > 0")
    step_sql = f"struct(step, attribute, value, prediction, share, {snap_to_zero('change')} AS contribution)"
    leaf_steps = materialize(
        summarize(
            steps, ["leaf"], _steps=f"collect_list({step_sql})"
        ).withColumnRenamed("leaf", "node_id")
    )
    passthrough_cols = [quote(name) for name in keep]
    return lookup_join(
        routed, leaf_steps, "node_id", ", ".join(passthrough_cols)
    ).selectExpr(*passthrough_cols, "inline(_steps)")


def prune_tree(df: DataFrame, model: TreeModel, target: Attribute) -> DataFrame:
    """Return the node table after reduced-error pruning on rows with a declared class.

    Working bottom-up, each visited split is replaced by a majority-class leaf unless that increases
    the error count. Class ties go to the first by name. Adds ``n_rows``, ``n_errors`` and
    ``was_pruned`` to each node. Unvisited branches are left unchanged.
    """
    tree = model.tree
    counts_by_node = defaultdict(Counter)
    for node_id, class_counts in count_classes(
        model.route(df), target, ["node_id"]
    ).collect():
        counts_by_node[node_id].update(dict(zip(target.texts, class_counts)))

    lineages = list(tree.lineages())
    evaluated_nodes = {}
    for *_, node in reversed(lineages):
        label_counts = counts_by_node[node["node_id"]]
        n_errors = label_counts.total() - label_counts[node["prediction"]]
        for child in tree.children(node):
            label_counts.update(counts_by_node[child["node_id"]])
            n_errors += evaluated_nodes[child["node_id"]]["n_errors"]
        evaluated_nodes[node["node_id"]] = _prune_if_no_worse(
            node, label_counts, n_errors
        )

    retained_nodes = [
        evaluated_nodes[node["node_id"]]
        for *ancestors, node in lineages
        if not any(
            evaluated_nodes[ancestor["node_id"]]["was_pruned"] for ancestor in ancestors
        )
    ]
    return create_local_frame(df.sparkSession, retained_nodes, _PRUNED_SCHEMA)


def permutation_importance(
    df: DataFrame, model: TreeModel, task: Task, key_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure the drop in a tree's accuracy when each ``attribute`` is permuted across all clean rows.

    Returns ``accuracy_pct``, ``shuffled_pct`` and their difference, ``importance_pct``. All attributes
    are scored in a single pass. Values of ``key_col`` must be unique.
    """
    permuted = shuffle_codes(
        spread(encode_rows(df, task, [f"{quote(key_col)} AS key"])), task, "key", seed
    )
    correct_counts = count_correct_when_swapped(
        permuted, task, [lineage[-1] for lineage in model.tree.lineages()]
    )
    return correct_counts.selectExpr(
        f"{literal_array(task.names, 'STRING')}[position] AS attribute",
        f"{percentage('n_correct', 'n_rows')} AS accuracy_pct",
        f"{percentage('n_correct_swapped', 'n_rows')} AS shuffled_pct",
        "accuracy_pct - shuffled_pct AS importance_pct",
    )


def _node_paths(model: TreeModel) -> DataFrame:
    """Return each reachable node with ``passed``, the nodes and branch conditions on its path from the root."""
    paths = []
    for root, *descendants in model.tree.lineages():
        steps = [
            {
                "node_id": child["node_id"],
                "attribute": parent["split_attribute"],
                "value": child["branch_value"],
            }
            for parent, child in pairwise([root, *descendants])
        ]
        paths.append(
            [root, *descendants][-1]
            | {"passed": [{"node_id": root["node_id"]}, *steps]}
        )
    path_ddl = "passed ARRAY<STRUCT<node_id BIGINT, attribute STRING, value STRING>>"
    return create_local_frame(
        model.nodes.sparkSession,
        paths,
        f"node_id BIGINT, kind STRING, prediction STRING, {path_ddl}",
    )


def _prune_if_no_worse(node: dict, label_counts: Counter, n_errors: int) -> dict:
    node = node | {
        "n_rows": label_counts.total(),
        "n_errors": n_errors,
        "was_pruned": False,
    }
    if node["kind"] != "split" or not label_counts.total():
        return node
    majority_label = min(label_counts, key=lambda label: (-label_counts[label], label))
    errors_as_leaf = label_counts.total() - label_counts[majority_label]
    if errors_as_leaf > n_errors:
        return node
    leaf = {"kind": "leaf", "split_attribute": None, "prediction": majority_label}
    return node | leaf | {"n_errors": errors_as_leaf, "was_pruned": True}
