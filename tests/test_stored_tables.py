"""Tests that stored tables stay consistent across reruns and interrupted writes."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from gainwood.operators.features import FEATURES, HELPFULNESS
from gainwood.operators.frames import extend, summarize
from gainwood.operators.model_store import ModelRegistry
from gainwood.operators.subsets import read_subset
from gainwood.operators.training import train_tree
from gainwood.operators.upkeep import CountTable, FeatureTable
from gainwood.plans import (
    preparation,
    scoring,
    scoring_sql,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from gainwood.plans.common import format_helpfulness_nodes
from gainwood.sources.tables import read_table
from gainwood.sources.versioned import MergeOnReadTable, VersionedTable
from gainwood.sources.workspace import get_checkpoint_dir
from tests import made_up_tables
from tests.compare import assert_matches_sql, assert_rows


def test_versioned_table_ignores_incomplete_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.publish(spark.range(1))
    table.publish(spark.range(2))
    (next(tmp_path.glob("v*1-*")) / "_SUCCESS").unlink()
    assert table.read().count() == 1
    table.publish(spark.range(3))
    assert [version.number for version in table.history()] == [1, 0]
    assert table.read().count() == 3


def test_retention_only_deletes_versions_written_by_same_instance(spark, tmp_path):
    VersionedTable(spark, tmp_path).publish(spark.range(1))
    table = VersionedTable(spark, tmp_path, keep=2)
    for _ in range(4):
        table.publish(spark.range(1))
    assert [version.number for version in table.history()] == [4, 3, 0]


def test_merge_on_read_deduplicates_batches_across_compactions(spark, tmp_path):
    def sum_by_key(df):
        return summarize(df, ["key"], n="sum(n)")

    table = MergeOnReadTable(
        spark, str(tmp_path), "key BIGINT, n BIGINT", sum_by_key, compact_every=2
    )
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1, 1, 2, 3, 3, 4):
        table.add(
            spark.range(batch_id + 1).selectExpr("id AS key", "1L AS n"), batch_id
        )
        assert_rows(
            table.read(), [(key, batch_id + 1 - key) for key in range(batch_id + 1)]
        )


def test_merge_on_read_raises_on_missing_batch(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "id BIGINT", lambda df: df.distinct()
    )
    for batch_id in (0, 2):
        table.add(spark.range(1), batch_id)
    with pytest.raises(FileNotFoundError, match="missing"):
        table.read()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scoring_is_idempotent(spark, data_dirs, tmp_path):
    for _ in range(2):
        scoring.score_new_reviews(spark, data_dirs["awkward"], tmp_path)
    predictions = VersionedTable(spark, f"{tmp_path}/predictions").read()
    assert_matches_sql(predictions, scoring_sql.SCORE_NEW_REVIEWS, data_dirs["awkward"])


def test_single_partition_is_readable_and_excludes_split_attribute(
    spark, data_dirs, tmp_path
):
    subsets = preparation.partition_by_attribute(spark, data_dirs["awkward"], tmp_path)
    table = VersionedTable(spark, tmp_path / "by_star_bucket")
    partition_df = spark.read.parquet(f"{table.latest().path}/branch_value=2")
    assert sorted(partition_df.columns) == sorted(subsets.columns[1:])
    assert_rows(
        partition_df,
        subsets.filter("branch_value = 2").select(partition_df.columns).collect(),
    )
    assert_rows(read_subset(table, 2), partition_df.collect())
    assert read_subset(table, 9).isEmpty()


def test_vote_merge_is_order_independent_idempotent_and_atomic(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["awkward"]
    updates = read_table(spark, data_dir, "vote_updates")
    new_reviews = read_table(spark, data_dir, "new_reviews")
    table = FeatureTable(spark, f"{tmp_path}/features")
    table.create(read_table(spark, data_dir, "reviews"))
    table.merge(updates.filter("day(updated_at) > 14"), new_reviews)

    rows_before_failure = table.read().collect()
    failing_updates = extend(
        updates, total_votes="IF(update_id = 500, raise_error('stopped'), total_votes)"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(failing_updates, new_reviews)
    assert_rows(table.read(), rows_before_failure)

    table.merge(updates.filter("day(updated_at) <= 14"), new_reviews)
    merged_df = table.read().select("review_id", *FEATURES, "vote.update_id")
    assert_matches_sql(merged_df, upkeep_sql.REFRESH_LABELS, data_dir)
    assert_matches_sql(
        upkeep.refresh_labels(spark, data_dir, tmp_path),
        upkeep_sql.REFRESH_LABELS,
        data_dir,
    )


def test_count_table_resumes_from_first_unapplied_load_and_supports_retraining(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["sample"]
    reviews = read_table(spark, data_dir, "reviews")
    table = CountTable(spark, str(tmp_path))
    table.catch_up(reviews.filter("year(exported_at) <= 2018"))
    assert table.applied_loads() == [2016, 2017, 2018]
    for _ in range(2):
        table.catch_up(reviews)
        assert_matches_sql(table.read(), upkeep_sql.INCREMENTAL_COUNT_TABLE, data_dir)
    retrained_nodes = train_tree(table.read(), HELPFULNESS, weight="n_rows")
    assert_matches_sql(
        format_helpfulness_nodes(retrained_nodes),
        streams_sql.STREAM_TREE_REFRESH,
        data_dir,
    )


def test_count_table_raises_on_out_of_order_load(spark, data_dirs, tmp_path):
    reviews = read_table(spark, data_dirs["awkward"], "reviews")
    table = CountTable(spark, str(tmp_path))
    table.catch_up(reviews.filter("year(exported_at) = 2021"))
    with pytest.raises(ValueError, match="oldest first"):
        table.catch_up(reviews)


def test_overlapping_partial_and_full_year_loads_count_each_review_once(
    spark, data_dirs, tmp_path
):
    reviews = read_table(spark, data_dirs["awkward"], "reviews")
    table = CountTable(spark, str(tmp_path))
    midyear = "TIMESTAMP_NTZ'2021-07-01'"
    for load_df in (
        reviews.filter(f"exported_at < {midyear}"),
        reviews,
        reviews.filter(f"exported_at >= {midyear}"),
    ):
        table.catch_up(load_df)
    assert table.applied_loads() == [2019, 2020, 2021, 2021, 2022, 2023]
    with pytest.raises(ValueError, match="cannot change"):
        table.catch_up(reviews.union(reviews.limit(1)))
    assert_matches_sql(
        table.read(), upkeep_sql.INCREMENTAL_COUNT_TABLE, data_dirs["awkward"]
    )


def test_product_tree_refresh_preserves_node_integrity_and_is_idempotent(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["awkward"]
    table = VersionedTable(spark, tmp_path / "product_trees")
    report = upkeep.refresh_product_trees(spark, data_dir, tmp_path)
    stale = {product.product_id for product in report.filter("retrained").collect()}
    old_df = read_table(spark, data_dir, "product_trees")
    nodes = table.read().collect()
    assert table.read().dtypes == old_df.dtypes
    assert_rows(
        old_df.filter(~old_df.product_id.isin(stale)),
        [node for node in nodes if node.product_id not in stale],
    )
    nodes_by_id = {node.node_id: node for node in nodes}
    assert len(nodes_by_id) == len(nodes)
    new_nodes = [node for node in nodes if node.product_id in stale]
    assert sorted(
        node.product_id for node in new_nodes if node.parent_id is None
    ) == sorted(stale)
    for node in (node for node in new_nodes if node.parent_id is not None):
        assert (
            node.parent_id < node.node_id
            and nodes_by_id[node.parent_id].product_id == node.product_id
        )
    upkeep.refresh_product_trees(spark, data_dir, tmp_path)
    assert_rows(table.read(), nodes)


@pytest.mark.parametrize("tables, released", [("awkward", True), ("empty", False)])
def test_retrained_tree_is_registered_once_after_interruption(
    spark, tmp_path, monkeypatch, tables, released
):
    data = (
        made_up_tables.awkward()
        if tables == "awkward"
        else made_up_tables.make_tables_without_reviews()
    )
    data["tree_releases"].append(
        {
            "model_name": "mute",
            "target_name": "helpful",
            "released_at": datetime(2999, 1, 1),
        }
    )
    data_dir = made_up_tables.write(tmp_path, data)
    registry = ModelRegistry(spark, tmp_path / "work")
    original_publish = VersionedTable.publish

    def fail_before_registration(table, df):
        if "released_at" in df.columns and table.latest():
            raise InterruptedError
        return original_publish(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "publish", fail_before_registration)
        upkeep.retrain_and_release(spark, data_dir, tmp_path / "work", threshold=50)
    first, rerun = (
        upkeep.retrain_and_release(
            spark, data_dir, tmp_path / "work", threshold=50
        ).first()
        for _ in "12"
    )

    assert first == rerun and (first.live_model, first.released) == ("mute", released)
    (release,) = (
        registry.releases.read()
        .exceptAll(read_table(spark, data_dir, "tree_releases"))
        .collect()
    )
    assert registry.live_name("helpful") == (release.model_name if released else "mute")
    new_nodes = (
        registry.nodes.read()
        .exceptAll(read_table(spark, data_dir, "saved_trees"))
        .collect()
    )
    assert [node.model_name for node in new_nodes] == [
        release.model_name
    ] * first.n_nodes
    assert (
        registry.nodes.read().select("node_id").distinct().count()
        == len(data["saved_trees"]) + first.n_nodes
    )


def test_scoring_and_evaluation_support_many_registered_models(spark, tmp_path):
    tables = made_up_tables.awkward()
    tables["tree_releases"] += [
        {
            "model_name": f"m{n}",
            "target_name": "helpful",
            "released_at": datetime(2024, 1, 4) if n % 2 else None,
        }
        for n in range(1001)
    ]
    data_dir = made_up_tables.write(tmp_path, tables)
    assert_matches_sql(
        scoring.score_as_released(spark, data_dir),
        scoring_sql.SCORE_AS_RELEASED,
        data_dir,
    )
    assert_matches_sql(
        scoring.evaluate_saved_trees(spark, data_dir),
        scoring_sql.EVALUATE_SAVED_TREES,
        data_dir,
    )
