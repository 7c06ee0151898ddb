"""Tests for lookup-based routing, join-based routing and pruning of stored trees."""

import pyarrow.parquet as pq
import pytest

from gainwood.operators import routing
from gainwood.operators.domains import clean_rows
from gainwood.operators.evaluation import accuracy
from gainwood.operators.frames import replicate_rows, create_local_frame
from gainwood.operators.inspection import count_node_visits
from gainwood.operators.model import TreeModel
from gainwood.plans import traits_sql
from gainwood.plans.common import review_features, load_saved_model, verdict_task
from gainwood.plans.traits import prune_saved_tree
from gainwood.sources.tables import SCHEMAS, read_table, table_path
from gainwood.sources.versioned import VersionedTable
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows


def read_stored_nodes(data_dir: str, model_name: str | None) -> list[dict]:
    nodes = pq.read_table(table_path(data_dir, "saved_trees")).to_pylist()
    return [node for node in nodes if node["model_name"] == model_name]


def expected_routing_result(nodes: list[dict], row: dict) -> tuple:
    if not nodes:
        return None, None, None
    path = brute_force.trace_path(nodes, row)
    return path[-1]["node_id"], brute_force.predict(nodes, row), len(path) - 1


@pytest.mark.parametrize(
    "limit", [1000, 8], ids=["lookups", "broadcast and salted joins"]
)
def test_routing_selects_tree_by_group_key(spark, data_dirs, limit):
    data_dir = data_dirs["awkward"]
    trees = {
        name: read_stored_nodes(data_dir, name)
        for name in ["helpful_v2", "helpful_v3", "helpful_v6", "unknown", None]
    }
    df = replicate_rows(review_features(spark, data_dir), "model_name", trees)
    model = TreeModel(
        read_table(spark, data_dir, "saved_trees"),
        by=["model_name"],
        max_broadcast_nodes=limit,
    )
    expected = [
        (*row, *expected_routing_result(trees[row.model_name], row.asDict()))
        for row in df.collect()
    ]
    assert_rows(model.route(df), expected)


def test_single_tree_above_broadcast_limit_is_routed_with_joins(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    df = read_table(spark, data_dir, "review_traits")
    nodes = read_stored_nodes(data_dir, "verdict_v1")
    model = TreeModel(
        load_saved_model(spark, data_dir, "verdict_v1").nodes,
        max_broadcast_nodes=len(nodes) - 1,
    )
    assert_rows(
        model.route(df),
        [(*row, *expected_routing_result(nodes, row.asDict())) for row in df.collect()],
    )
    assert_matches_sql(
        count_node_visits(df, model), traits_sql.NODE_ROW_COUNTS, data_dir
    )


def make_chain_tree(product_id: int | None, depth: int) -> list[dict]:
    """Build a chain of ``depth`` splits linked by "yes" branches. Below the root, node IDs decrease with depth."""
    node_ids = [0, *range(depth, 0, -1)]
    return [
        dict(
            node_id=node_id,
            product_id=product_id,
            parent_id=node_ids[level - 1],
            branch_value="yes",
            kind="split" if level < depth else "leaf",
            split_attribute="ab"[level % 2],
            prediction=f"end of {product_id}",
        )
        for level, node_id in enumerate(node_ids)
    ]


def route_through_forest(spark, trees: dict) -> tuple:
    """Route rows with and without a matching tree through a node table too large to broadcast.

    Return the routed DataFrame and the expected rows.
    """
    values = ("yes", "no", None)
    rows = [
        dict(product_id=product_id, a=a, b=b)
        for product_id in (*trees, 1, -1)
        for a in values
        for b in values
    ]
    nodes = create_local_frame(
        spark,
        [node for tree in trees.values() for node in tree],
        SCHEMAS["product_trees"],
    )
    model = TreeModel(nodes, by=["product_id"], max_broadcast_nodes=4)
    routed_df = model.route(
        create_local_frame(spark, rows, "product_id BIGINT, a STRING, b STRING")
    )
    return routed_df, [
        (*row.values(), *expected_routing_result(trees.get(row["product_id"]), row))
        for row in rows
    ]


def test_small_tree_routing_pass_count_is_independent_of_depth(spark, monkeypatch):
    call_depths = []
    materialize = routing.materialize_rows
    monkeypatch.setattr(
        routing,
        "materialize_rows",
        lambda df: call_depths.append(depth) or materialize(df),
    )
    for depth in (1, 6):
        assert_rows(
            *route_through_forest(
                spark,
                {key: make_chain_tree(key, depth) for key in (None, 1, 2)}
                | {3: make_chain_tree(3, 0)},
            )
        )
    assert call_depths.count(6) == call_depths.count(1)


def test_only_large_trees_and_hot_keys_fall_back_to_level_wise_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(routing, "MAX_PACKED_NODES", 3)
    monkeypatch.setattr(routing, "MAX_ROWS_PER_PACKED_TREE", 9)
    packed_rows, join = [], routing._join_packed
    monkeypatch.setattr(
        routing,
        "_join_packed",
        lambda df, *args: packed_rows.extend(df.collect()) or join(df, *args),
    )
    assert_rows(
        *route_through_forest(
            spark,
            {
                None: make_chain_tree(None, 3),
                1: make_chain_tree(1, 2),
                2: make_chain_tree(2, 2),
            },
        )
    )
    assert {row.product_id for row in packed_rows} == {2, -1}


def test_rescoring_overwrites_previous_results(spark, data_dirs):
    df = review_features(spark, data_dirs["awkward"])
    old, new = (
        load_saved_model(spark, data_dirs["awkward"], name)
        for name in ("helpful_v1", "helpful_v6")
    )
    assert_rows(new.route(old.route(df)), new.route(df).collect())


def test_empty_model_returns_nulls(spark, data_dirs):
    routed_df = load_saved_model(spark, data_dirs["awkward"], "unknown").route(
        spark.range(2)
    )
    assert_rows(routed_df, [(0, None, None, None), (1, None, None, None)])


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_pruning_matches_reference_and_stores_usable_model(
    spark, data_dirs, tmp_path, tables
):
    data_dir = data_dirs[tables]
    task = verdict_task(spark, data_dir)
    nodes = read_stored_nodes(data_dir, "verdict_v1")
    traits = pq.read_table(table_path(data_dir, "review_traits")).to_pylist()
    valid = [row for row in traits if brute_force.is_clean(row, task)]
    expected = (
        brute_force.prune(
            [(brute_force.trace_path(nodes, row), row["verdict"]) for row in valid]
        )
        if valid
        else []
    )
    assert_rows(prune_saved_tree(spark, data_dir, tmp_path), expected)

    pruned_model = TreeModel(
        VersionedTable(spark, f"{tmp_path}/nodes").read(), columns=["n_errors"]
    )
    valid_df = clean_rows(read_table(spark, data_dir, "review_traits"), task)
    metrics = accuracy(pruned_model.predict(valid_df, task.target)).first()
    assert metrics.n_rows - metrics.n_correct == pruned_model.tree.root["n_errors"]
