"""Tests that both tree training methods apply the same ID3 rules, including in edge cases."""

import re
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from gainwood.operators import bagging, deep_trees, small_trees
from gainwood.operators.bagging import predict_by_vote, train_bagged_trees
from gainwood.operators.counts import count_cells, count_holdout_cells
from gainwood.operators.deep_trees import grow_deep_trees
from gainwood.operators.domains import (
    clean_rows,
    declared_task,
    encode_rows,
    observed_task,
)
from gainwood.operators.encoded import count_node_tables, plan_passes, to_blocks
from gainwood.operators.evaluation import accuracy
from gainwood.operators.experiments import ablate_attributes, cross_validate
from gainwood.operators.features import HELPFUL, HELPFULNESS
from gainwood.operators.frames import create_local_frame
from gainwood.operators.gain import information_gain
from gainwood.operators.model import TreeModel
from gainwood.operators.sampling import keyed_split
from gainwood.operators.small_trees import grow_trees
from gainwood.operators.training import classify_table, train_tree
from gainwood.plans.common import verdict_task
from gainwood.sources.tables import read_table
from gainwood.sources.versioned import VersionedTable
from gainwood.task import Attribute, Task
from tests import brute_force
from tests.compare import assert_rows

NODE_COLUMNS = ("path", "kind", "split_attribute", "gain", "prediction", "n_rows")

# Table 1 of J. R. Quinlan, "Induction of Decision Trees", Machine Learning 1(1), 1986.
WEATHER_DATASET = """
    outlook temperature humidity windy class
    sunny hot high false N
    sunny hot high true N
    overcast hot high false P
    rain mild high false P
    rain cool normal false P
    rain cool normal true N
    overcast cool normal true P
    sunny mild high false N
    sunny cool normal false P
    rain mild normal false P
    sunny mild normal true P
    overcast mild high true P
    overcast hot normal false P
    rain mild high true N"""


def from_cells(rows, task, threshold):
    return grow_trees(count_cells(rows, task, weight="copies"), task, threshold)


def level_by_level(rows, task, threshold, **options):
    return grow_deep_trees(
        encode_rows(rows, task, ["copies"]), task, threshold, weight="copies", **options
    )


parametrize_training_methods = pytest.mark.parametrize(
    "grow", [from_cells, level_by_level]
)


def make_training_df(spark, task, rows):
    columns = (
        f"`{column.name}` {column.data_type}"
        for column in (*task.attributes, task.target)
    )
    return create_local_frame(
        spark,
        [{"copies": 1} | row for row in rows],
        ", ".join([*columns, "copies BIGINT"]),
    )


def reviews(spark, *rows):
    defaults = {
        "verified_purchase": True,
        "vine": True,
        "body_bucket": 1,
        "star_bucket": 1,
    }
    return make_training_df(spark, HELPFULNESS, [defaults | row for row in rows])


@pytest.fixture
def weather(spark):
    columns, *records = (line.split() for line in WEATHER_DATASET.strip().splitlines())
    rows = [dict(zip(columns, record)) for record in records]
    df = create_local_frame(
        spark, rows, ", ".join(f"{name} STRING" for name in columns)
    ).selectExpr("*", "1L AS copies")
    return rows, df, observed_task(df, columns[:-1], "class")


def test_information_gain_matches_quinlan_example(weather):
    _, df, task = weather
    gains = {row.attribute: row.gain for row in information_gain(df, task).collect()}
    expected = {
        "outlook": 0.246750,
        "temperature": 0.029223,
        "humidity": 0.151836,
        "windy": 0.048127,
    }
    assert gains == pytest.approx(expected, abs=1e-6)


@parametrize_training_methods
def test_tree_matches_quinlan_example(weather, grow):
    _, df, task = weather
    expected = [
        ("/outlook=overcast", "P"),
        ("/outlook=sunny/humidity=high", "N"),
        ("/outlook=sunny/humidity=normal", "P"),
        ("/outlook=rain/windy=true", "N"),
        ("/outlook=rain/windy=false", "P"),
    ]
    assert_rows(
        grow(df, task, 1).filter("kind != 'split'").select("path", "prediction"),
        expected,
    )


@parametrize_training_methods
@pytest.mark.parametrize(
    ("n_helpful", "n_unhelpful", "leaves"),
    [
        (5000, 5000, [("", "true")]),
        (5000, 5001, [("/vine=true", "true"), ("/vine=false", "false")]),
        (0, 20000, [("", "false")]),
        (3 * 10**12, 10**12, [("/vine=true", "true"), ("/vine=false", "false")]),
    ],
    ids=["tied at the threshold", "just above it", "pure", "trillions of rows"],
)
def test_stopping_rule(spark, grow, n_helpful, n_unhelpful, leaves):
    df = reviews(
        spark,
        {"helpful": True, "copies": n_helpful},
        {"helpful": False, "vine": False, "copies": n_unhelpful},
    )
    assert_rows(
        grow(df, HELPFULNESS, 10000)
        .filter("kind != 'split'")
        .select("path", "prediction"),
        leaves,
    )


@parametrize_training_methods
def test_splits_on_first_attribute_when_all_gains_are_zero(spark, grow):
    flag_pairs = [
        (first, second) for first in (True, False) for second in (True, False)
    ]
    df = reviews(
        spark,
        *(
            {"verified_purchase": a, "vine": b, "helpful": a != b}
            for a, b in flag_pairs
        ),
    )
    splits = (
        grow(df, HELPFULNESS, 1)
        .filter("kind = 'split'")
        .select("depth", "split_attribute", "gain")
    )
    assert_rows(
        splits, [(0, "verified_purchase", 0.0), (1, "vine", 1.0), (1, "vine", 1.0)]
    )


@parametrize_training_methods
def test_splitting_stops_when_attributes_are_exhausted(spark, grow):
    nodes = grow(
        reviews(spark, {"helpful": True}, {"helpful": False, "copies": 2}),
        HELPFULNESS,
        1,
    )
    expected = [("split", None, 4), ("empty", None, 6), ("leaf", "false", 1)]
    assert_rows(nodes.groupBy("kind", "prediction").count(), expected)


@parametrize_training_methods
def test_empty_branches_and_unknown_values_count_as_misclassifications(spark, grow):
    train_rows = [
        {"star_bucket": 1, "helpful": False},
        {"star_bucket": 5, "helpful": True},
    ]
    model = TreeModel(grow(reviews(spark, *train_rows), HELPFULNESS, 1))
    test_df = reviews(
        spark,
        *train_rows,
        *({"star_bucket": bucket, "helpful": True} for bucket in (2, 9, None)),
    )
    assert_rows(accuracy(model.predict(test_df, HELPFUL)), [(5, 2, 3, 40.0)])
    assert_rows(accuracy(model.predict(reviews(spark), HELPFUL)), [(0, 0, 0, None)])


@parametrize_training_methods
def test_training_returns_empty_root_for_empty_input(spark, grow):
    assert_rows(
        grow(reviews(spark), HELPFULNESS, 10000).select(*NODE_COLUMNS),
        [("", "empty", None, None, None, 0)],
    )


MIXED_TYPES_TASK = Task(
    (
        Attribute("flag", (True, False)),
        Attribute("a.b c", ("it's", "", "x/y=z")),
        Attribute("size", (3, 1, 2)),
    ),
    Attribute("class", ("z", "a", "m")),
)
MIXED_TYPES_ROWS = st.fixed_dictionaries(
    {
        column.name: st.sampled_from(column.values)
        for column in (*MIXED_TYPES_TASK.attributes, MIXED_TYPES_TASK.target)
    }
)


@parametrize_training_methods
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(MIXED_TYPES_ROWS, min_size=15, max_size=60),
    threshold=st.integers(0, 5),
    partitions=st.integers(1, 5),
)
def test_tree_matches_reference_for_any_input_and_partitioning(
    spark, grow, rows, threshold, partitions
):
    nodes = grow(
        make_training_df(spark, MIXED_TYPES_TASK, rows).repartition(partitions),
        MIXED_TYPES_TASK,
        threshold,
    )
    assert_rows(
        nodes.select(*NODE_COLUMNS), brute_force.id3(rows, MIXED_TYPES_TASK, threshold)
    )


def test_multi_tree_training_applies_per_tree_weights(spark, weather):
    rows, _, task = weather
    weighted_df = make_training_df(
        spark, task, [row | {"copies": index} for index, row in enumerate(rows)]
    )
    nodes = grow_deep_trees(
        encode_rows(weighted_df, task, ["copies"]),
        task,
        1,
        n_trees=4,
        weight="copies * tree % 4",
    )
    for tree in range(4):
        resample = [
            row for index, row in enumerate(rows) for _ in range(index * tree % 4)
        ]
        assert_rows(
            nodes.filter(f"tree = {tree}").select(*NODE_COLUMNS),
            brute_force.id3(resample, task, 1),
        )


def test_level_above_counter_limit_is_processed_in_multiple_passes(
    weather, monkeypatch
):
    rows, df, task = weather
    monkeypatch.setattr(deep_trees, "plan_passes", partial(plan_passes, max_counters=1))
    assert_rows(
        level_by_level(df, task, 1).select(*NODE_COLUMNS),
        brute_force.id3(rows, task, 1),
    )


def test_cache_eviction_between_levels_does_not_change_bagged_trees(
    spark, weather, monkeypatch
):
    _, df, task = weather
    keyed_df = df.selectExpr(
        "*", "concat(outlook, temperature, humidity, windy) AS day"
    )
    expected = train_bagged_trees(keyed_df, task, "day", 1, n_trees=3).collect()

    def clear_cache_and_count(blocks, task, nodes, passes):
        spark.catalog.clearCache()
        return count_node_tables(blocks, task, nodes, passes)

    monkeypatch.setattr(deep_trees, "count_node_tables", clear_cache_and_count)
    assert_rows(train_bagged_trees(keyed_df, task, "day", 1, n_trees=3), expected)


def test_interrupted_training_resumes_after_last_checkpointed_level(
    weather, tmp_path, monkeypatch
):
    rows, df, task = weather
    counted_depths = []

    def fail_once_at_depth_one(blocks, task, nodes, passes):
        counted_depths.append(nodes.first().depth)
        if counted_depths == [0, 1]:
            raise InterruptedError
        return count_node_tables(blocks, task, nodes, passes)

    monkeypatch.setattr(deep_trees, "count_node_tables", fail_once_at_depth_one)
    with pytest.raises(InterruptedError):
        level_by_level(df, task, 1, progress_dir=str(tmp_path))
    nodes = level_by_level(df, task, 1, progress_dir=str(tmp_path))
    assert counted_depths == [0, 1, 1]
    assert_rows(nodes.select(*NODE_COLUMNS), brute_force.id3(rows, task, 1))
    with pytest.raises(ValueError, match="other rows or settings"):
        level_by_level(
            df.filter("outlook != 'rain'"), task, 1, progress_dir=str(tmp_path)
        )


@pytest.mark.parametrize("n_values", [2, 40], ids=["few cells", "many cells"])
def test_training_rejects_undeclared_values(spark, n_values):
    task = Task(
        (
            Attribute("a", tuple(range(n_values))),
            Attribute("b", tuple(range(n_values))),
        ),
        HELPFUL,
    )
    rows = [{"a": 0, "b": 1, "helpful": True}, {"a": 1, "b": 1, "helpful": False}]
    assert_rows(
        train_tree(make_training_df(spark, task, rows), task, 1).select(*NODE_COLUMNS),
        brute_force.id3(rows, task, 1),
    )
    with pytest.raises(PySparkException, match="undeclared value in b,helpful"):
        train_tree(
            make_training_df(spark, task, [*rows, {"a": 0, "b": 99, "helpful": None}]),
            task,
        ).collect()


def test_observed_domains_are_ascending_with_true_first(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (false, 10, 'b'), (true, 9, 'B'), (NULL, NULL, NULL) AS t(flag, n, label)"
    )
    expected = Task(
        (Attribute("flag", (True, False)), Attribute("n", (9, 10))),
        Attribute("label", ("B", "b")),
    )
    assert observed_task(df, ["flag", "n"], "label") == expected
    with pytest.raises(ValueError, match="bucket the wide columns"):
        observed_task(
            spark.range(20_000).selectExpr("id", "true AS label"),
            ["id"],
            "label",
            max_values=10_000,
        )


def test_invalid_training_rows_are_quarantined_with_reason(spark, tmp_path):
    task = Task((Attribute("a", ("x", "y")),), HELPFUL)
    values = "('x', true), ('y', false), ('X', true), (NULL, NULL)"
    train_split_id = 2
    df = spark.sql(
        f"SELECT {train_split_id} AS id, * FROM VALUES {values} AS t(a, helpful)"
    )
    assert classify_table(df, task, "id", 1, str(tmp_path)).isEmpty()
    quarantine_df = VersionedTable(spark, f"{tmp_path}/quarantine").read().drop("id")
    assert_rows(quarantine_df, [("X", True, "a"), (None, None, "a,helpful")])
    assert VersionedTable(spark, f"{tmp_path}/nodes").read().count() == 3


def test_node_counts_are_aggregated_by_value_in_jvm(spark, weather, capsys):
    _, df, task = weather
    root = spark.sql(
        "SELECT 0L AS node_id, 0 AS tree, CAST(array() AS ARRAY<INT>) AS route"
    )
    counts_df = count_node_tables(
        to_blocks(encode_rows(df, task), task), task, root, plan_passes(task, root)
    )
    counts_df.explain()
    assert re.search(
        r"hashpartitioning\(node_id#\w+, value#\w+, 8\).*\n.*partial_sum",
        capsys.readouterr().out,
    )
    assert counts_df.first().tables[0] == [[0, 4], [2, 3], [3, 2]]


def test_experiment_results_are_unchanged_above_cell_limit(weather, monkeypatch):
    _, df, task = weather
    split_df = df.selectExpr("*", "explode(sequence(1, 3)) AS n").selectExpr(
        "*", "hash(*) AS day", "n < 3 AS is_train"
    )

    def run_experiments():
        yield cross_validate(split_df, task, "day", [1, 12], 3)
        yield ablate_attributes(count_holdout_cells(split_df, task), task, 5)

    expected = [result.collect() for result in run_experiments()]
    monkeypatch.setattr(small_trees, "MAX_CELLS", 0)
    for result, expected_rows in zip(run_experiments(), expected):
        assert_rows(result, expected_rows)


def test_forest_predictions_are_unchanged_above_node_limit(weather, monkeypatch):
    _, df, task = weather
    keyed_df = df.selectExpr(
        "*", "concat(outlook, temperature, humidity, windy) AS day"
    )
    forest = train_bagged_trees(keyed_df, task, "day", 3, n_trees=5)
    expected = predict_by_vote(keyed_df, forest, task, ["outlook"]).collect()
    monkeypatch.setattr(bagging, "MAX_SHIPPED_NODES", 0)
    assert_rows(predict_by_vote(keyed_df, forest, task, ["outlook"]), expected)


def test_training_supports_high_cardinality_domains(spark):
    domains = spark.range(10_003).selectExpr(
        "IF(id < 2, 'label', 'shop') AS attribute",
        "concat('é', id) AS value",
        "int(id) AS ordinal",
    )
    task = declared_task(domains, ["shop"], "label")
    values = "('é2', 'é0'), ('é10002', 'é1'), ('é1', 'é1'), (NULL, 'é1')"
    df = spark.sql(f"SELECT * FROM VALUES {values} AS t(shop, label)")
    assert_rows(encode_rows(df, task), [([0], 0), ([10_000], 1)])
    nodes = grow_deep_trees(encode_rows(df, task), task, 1)
    assert_rows(
        nodes.groupBy("kind").count(), [("split", 1), ("leaf", 2), ("empty", 9999)]
    )


def test_cross_validation_on_sixteen_traits_matches_reference(spark, data_dirs):
    task = verdict_task(spark, data_dirs["awkward"])
    valid_df = clean_rows(
        read_table(spark, data_dirs["awkward"], "review_traits"), task
    )
    rows = [
        row.asDict() for row in keyed_split(valid_df, "review_id", share=0.5).collect()
    ]
    expected = []
    for fold in (0, 1):
        train_rows, test_rows = (
            [row for row in rows if row["is_train"] == flag]
            for flag in (fold, 1 - fold)
        )
        nodes = {
            path: (split, label)
            for path, _, split, _, label, _ in brute_force.id3(train_rows, task, 100)
        }
        n_correct = 0
        for row in test_rows:
            path = ""
            while split := nodes[path][0]:
                path += f"/{split}={row[split]}"
            n_correct += nodes[path][1] == row["verdict"]
        expected.append((fold, len(train_rows), len(test_rows), len(nodes), n_correct))
    fold_metrics = cross_validate(valid_df, task, "review_id", [100], n_folds=2)
    assert_rows(
        fold_metrics.select("fold", "n_train", "n_test", "n_nodes", "n_correct"),
        expected,
    )
