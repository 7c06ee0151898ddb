"""Tree traversal strategies for ``TreeModel``: literal lookups and joins.

Both return the ``keep`` columns of the input, plus the ``outcome`` columns and ``depth`` of each
row's terminal node. The ``by`` columns determine which tree a row uses.
"""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from gainwood.functions.sql import array, as_text, constant, let, literal, quote, struct
from gainwood.operators.frames import extend, create_local_frame, summarize
from gainwood.operators.joins import group_key, salted_lookup_join
from gainwood.operators.tree import Tree
from gainwood.sources.workspace import materialize_rows

Level = list[tuple[Tree, dict]]

# Node and input row limits for packing a tree into one row, since a single task processes all rows for that tree.
MAX_PACKED_NODES = 256
MAX_ROWS_PER_PACKED_TREE = 100_000
# Approximate limit on the nodes packed per task, small enough to sort in memory.
NODES_PER_TASK = 500_000


def route_by_lookups(
    rows: DataFrame,
    keep: Sequence[str],
    nodes: DataFrame,
    outcome: Sequence[str],
    by: Sequence[str],
    trees: Mapping[tuple, Tree],
) -> DataFrame:
    """Route rows through ``trees``, the in-memory form of ``nodes``, without a shuffle.

    Nodes are indexed in breadth-first order, and ``_at`` holds each row's current node index. Each
    level is one projection that looks up the next index in inlined literals.
    """
    levels = _levels(trees)
    split_attributes = {
        node["split_attribute"] for level in levels for _, node in level
    }
    attributes = [name for name in rows.columns if name in split_attributes]

    routed = _join_roots(rows, list(trees), nodes, by)
    routed = extend(
        routed, _values=f"CAST({array(map(as_text, attributes))} AS ARRAY<STRING>)"
    )
    level_offset = 0
    for level in levels[:-1]:
        routed = extend(routed, _at=_next_node_number(level, level_offset, attributes))
        level_offset += len(level)

    outcomes = [
        {name: node[name] for name in outcome} | {"depth": depth}
        for depth, level in enumerate(levels)
        for _, node in level
    ]
    outcome_lookup = constant(
        outcomes, f"ARRAY<STRUCT<{_schema_of(nodes, outcome)}, depth INT>>"
    )
    # Using a generator also stops Catalyst from inlining the whole lookup chain into a downstream filter on the outcome.
    return routed.selectExpr(
        *map(quote, keep), f"inline(array(get({outcome_lookup}, _at)))"
    )


def route_by_joins(
    rows: DataFrame,
    keep: Sequence[str],
    nodes: DataFrame,
    outcome: Sequence[str],
    by: Sequence[str],
    max_broadcast_nodes: int,
) -> DataFrame:
    """Route rows through a node table of any size using joins.

    If the table is too large to broadcast, each small tree is packed into one row, so its nodes and input rows
    are shuffled once regardless of depth. Trees with too many nodes or input rows are joined level by level.
    """
    tree = group_key(by) if by else "0"
    node_struct = struct(
        outcome=group_key(outcome), tests="IF(kind = 'split', split_attribute, NULL)"
    )
    nodes = materialize_rows(
        nodes.selectExpr(
            f"{tree} AS _tree", "parent_id", "branch_value", f"{node_struct} AS _next"
        )
    )
    size_checks = summarize(nodes, ["_tree"], fits=f"count(*) <= {MAX_PACKED_NODES}")
    if (
        not by
        or nodes.count() <= max_broadcast_nodes
        or size_checks.filter("fits").isEmpty()
    ):
        return _join_levels(rows, keep, nodes, tree, max_broadcast_nodes)

    rows = materialize_rows(rows)
    skew_checks = summarize(
        rows.selectExpr(f"{tree} AS _tree"),
        ["_tree"],
        fits=f"count(*) <= {MAX_ROWS_PER_PACKED_TREE}",
    )
    heavy_keys = materialize_rows(
        size_checks.union(skew_checks).filter("NOT fits").selectExpr("_tree AS _heavy")
    )
    if not (n_heavy_keys := heavy_keys.count()):
        return _join_packed(rows, keep, nodes, tree)
    if n_heavy_keys <= max_broadcast_nodes:
        heavy_keys = broadcast(heavy_keys)
    heavy_rows, light_rows = (
        rows.join(heavy_keys, expr(f"{tree} = _heavy"), how) for how in ("semi", "anti")
    )
    heavy_nodes, light_nodes = (
        nodes.join(heavy_keys, expr("_tree = _heavy"), how) for how in ("semi", "anti")
    )
    routed_heavy = _join_levels(
        heavy_rows, keep, materialize_rows(heavy_nodes), tree, max_broadcast_nodes
    )
    return _join_packed(light_rows, keep, light_nodes, tree).union(routed_heavy)


def _join_packed(
    rows: DataFrame, keep: Sequence[str], nodes: DataFrame, tree: str
) -> DataFrame:
    """Join each row to its packed tree and traverse it, with the number of steps bounded by the number of splits."""
    n_partitions = max(
        nodes.count() // NODES_PER_TASK + 1,
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    packed = summarize(
        nodes.repartition(n_partitions, "_tree"),
        ["_tree"],
        _root="min_by(_next, _next.outcome.node_id)",
        _nodes="collect_list(struct(parent_id, branch_value, _next))",
        _n_splits="int(count(_next.tests))",
    ).withColumnRenamed("_tree", "_packed_tree")

    is_child = "_node.parent_id = _stop.node.outcome.node_id"
    matches_branch = f"{is_child} AND _node.branch_value = {_tested_value(rows, '_stop.node')} AND _node._next != _root"
    child_state = struct(node="_node._next", depth="_step + 1")
    child_states = (
        f"transform(filter(_nodes, _node -> {matches_branch}), _node -> {child_state})"
    )
    next_states = f"flatten(transform(_stops, _stop -> {let('IF(size(_moves) > 0, _moves, array(_stop))', _moves=child_states)}))"
    can_descend = (
        "exists(_stops, _stop -> _stop.depth = _step AND _stop.node.tests IS NOT NULL)"
    )
    initial_state = struct(node="_root", depth="IF(_root IS NULL, NULL, 0)")
    steps = "sequence(0, coalesce(_n_splits, 0))"
    final_states = f"aggregate({steps}, array({initial_state}), (_stops, _step) -> IF({can_descend}, {next_states}, _stops))"

    joined = rows.join(packed, expr(f"{tree} = _packed_tree"), "left")
    routed = joined.selectExpr(
        *map(quote, keep), f"inline_outer({final_states}) AS (_at, depth)"
    )
    return routed.selectExpr(*map(quote, keep), "_at.outcome.*", "depth")


def _join_levels(
    rows: DataFrame,
    keep: Sequence[str],
    nodes: DataFrame,
    tree: str,
    max_broadcast_nodes: int,
) -> DataFrame:
    """Route rows with one join per tree level.

    The join key is a *branch*: (tree, parent, value). A row not yet assigned to a node has a null
    parent and value, so it matches its root. Small levels use a broadcast join, larger ones a salted join.
    """
    roots = summarize(nodes, ["_tree"], _next="min_by(_next, _next.outcome.node_id)")
    non_root_nodes = nodes.filter("branch_value IS NOT NULL").join(
        roots, ["_tree", "_next"], "left_anti"
    )

    row_join_key = struct(
        tree=tree, parent="_at.outcome.node_id", value=_tested_value(rows, "_at")
    )
    node_join_key = struct(tree="_tree", parent="parent_id", value="branch_value")

    level = materialize_rows(
        extend(
            roots, parent_id="CAST(NULL AS BIGINT)", branch_value="CAST(NULL AS STRING)"
        )
    )
    routed = rows.withColumns(
        {"_at": lit(None).cast(nodes.schema["_next"].dataType), "_n_passed": lit(0)}
    )
    while n_nodes := level.count():
        branches = level.selectExpr(f"{node_join_key} AS _branch", "_next")
        routed = extend(routed, _branch=row_join_key)
        if n_nodes <= max_broadcast_nodes:
            routed = routed.join(broadcast(branches), "_branch", "left")
        else:
            with_row_ids = materialize_rows(
                extend(routed, _row="monotonically_increasing_id()")
            )
            routed = salted_lookup_join(
                with_row_ids, branches, "_branch", spread_by="_row"
            )
        routed = extend(
            routed,
            _at="coalesce(_next, _at)",
            _n_passed="_n_passed + int(_next IS NOT NULL)",
        )
        routed = routed.drop("_next")
        parents = level.filter("_next.tests IS NOT NULL").selectExpr(
            "_tree", "_next.outcome.node_id AS parent_id"
        )
        level = materialize_rows(
            non_root_nodes.join(parents, ["_tree", "parent_id"], "left_semi")
        )
    return routed.selectExpr(
        *map(quote, keep), "_at.outcome.*", "nullif(_n_passed, 0) - 1 AS depth"
    )


def _tested_value(rows: DataFrame, node: str) -> str:
    """Build SQL for a row's value of the node's split attribute, as a string."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {as_text(name)}" for name in rows.columns
    )
    return f"CASE {node}.tests {cases} END"


def _levels(trees: Mapping[tuple, Tree]) -> list[Level]:
    levels = []
    level = [(tree, tree.root) for tree in trees.values()]
    while level:
        levels.append(level)
        level = [(tree, child) for tree, node in level for child in tree.children(node)]
    return levels


def _join_roots(
    rows: DataFrame, tree_keys: Sequence[tuple], nodes: DataFrame, by: Sequence[str]
) -> DataFrame:
    if not by:
        return extend(rows, _at="0")
    root_records = [
        {"_tree": dict(zip(by, key)), "_at": index}
        for index, key in enumerate(tree_keys)
    ]
    roots = create_local_frame(
        rows.sparkSession,
        root_records,
        f"_tree STRUCT<{_schema_of(nodes, by)}>, _at INT",
    )
    return extend(rows, _tree=group_key(by)).join(broadcast(roots), "_tree", "left")


def _next_node_number(
    level: Level, level_offset: int, attributes: Sequence[str]
) -> str:
    """Build SQL for the index of a row's matching child at this level. All other rows keep their current index."""
    child_indices = count(level_offset + len(level))
    branches = [
        {child["branch_value"]: next(child_indices) for child in tree.children(node)}
        for tree, node in level
    ]
    index_by_attribute = {name: index for index, name in enumerate(attributes)}
    attribute_indices = [
        index_by_attribute.get(node["split_attribute"]) for _, node in level
    ]
    split_value = f"get(_values, get({constant(attribute_indices, 'ARRAY<INT>')}, _at - {level_offset}))"
    child_lookup = (
        f"get({constant(branches, 'ARRAY<MAP<STRING, INT>>')}, _at - {level_offset})"
    )
    return f"coalesce(try_element_at({child_lookup}, {split_value}), _at)"


def _schema_of(df: DataFrame, names: Sequence[str]) -> str:
    return ", ".join(
        f"{quote(name)} {df.schema[name].dataType.simpleString()}" for name in names
    )
