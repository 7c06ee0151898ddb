"""Maintenance jobs that keep stored tables up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.functions.information import total
from gainwood.functions.nodes import DEFAULT_THRESHOLD
from gainwood.functions.sql import literal
from gainwood.operators.counts import (
    class_counts_sql,
    count_holdout_cells,
    holdout_rows,
)
from gainwood.operators.features import FEATURES, HELPFUL, HELPFULNESS
from gainwood.operators.frames import extend, summarize
from gainwood.operators.model import TreeModel
from gainwood.operators.model_store import (
    ModelRegistry,
    TreeStore,
    content_addressed_name,
)
from gainwood.operators.sampling import keyed_split
from gainwood.operators.small_trees import grow_trees
from gainwood.operators.upkeep import CountTable, FeatureTable
from gainwood.plans.common import PRODUCT_THRESHOLD
from gainwood.sources.tables import read_table
from gainwood.sources.workspace import materialize, materialize_rows, resolve_work_dir


def refresh_labels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest vote totals into the feature table, inserting new reviews that now have votes.

    The table is initialized from the archive if it does not exist. Returns one row per review, with the
    ID of the update that set its label. Updates for unknown reviews are ignored.
    """
    labelled = _load_current_labels(
        spark, data_dir, resolve_work_dir(spark, "refresh_labels", work_dir)
    )
    return labelled.select("review_id", *FEATURES, "vote.update_id")


def incremental_count_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed yearly review loads to the count table used for retraining.

    Returns the updated table. Late-arriving reviews count towards the month they were written in, so the
    result matches a full recomputation over the archive.
    """
    table = CountTable(
        spark, f"{resolve_work_dir(spark, 'incremental_count_table', work_dir)}/counts"
    )
    table.catch_up(read_table(spark, data_dir, "reviews"))
    return table.read()


def refresh_product_trees(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: int = PRODUCT_THRESHOLD,
) -> DataFrame:
    """Retrain trees only for products with reviews that were added or relabelled by the latest votes.

    The trees are replaced in a stored copy of ``product_trees``. Returns one row per product in that table,
    with the shape of its tree and, if it was retrained, the number of training reviews.
    """
    work_dir = resolve_work_dir(spark, "refresh_product_trees", work_dir)
    store = TreeStore(spark, f"{work_dir}/product_trees", "product_id")
    store.create(read_table(spark, data_dir, "product_trees"))
    cells = summarize(
        _load_current_labels(spark, data_dir, work_dir, ["product_id"]).filter(
            "product_id IS NOT NULL"
        ),
        ["product_id", *HELPFULNESS.names],
        class_counts=class_counts_sql(HELPFUL),
        changed="bool_or(NOT helpful <=> archived_helpful)",
    )
    # Window partitions stay small: each product has at most 36 cells.
    stale_cells = materialize_rows(
        extend(cells, changed="max(changed) OVER (PARTITION BY product_id)").filter(
            "changed"
        )
    )
    retrained_products = summarize(
        stale_cells, ["product_id"], n_train=f"sum({total('class_counts')})"
    )
    store.replace(
        retrained_products,
        grow_trees(stale_cells, HELPFULNESS, threshold, ["product_id"]),
    )
    tree_stats = summarize(
        store.read(),
        ["product_id"],
        root_attribute="min_by(IF(kind = 'split', split_attribute, NULL), node_id)",
        n_nodes="count(*)",
        n_true_leaves="count_if(kind = 'leaf' AND prediction = 'true')",
    )
    return tree_stats.join(retrained_products, "product_id", "left").selectExpr(
        "product_id",
        "n_train IS NOT NULL AS retrained",
        "n_train",
        "root_attribute",
        "n_nodes",
        "n_true_leaves",
    )


def retrain_and_release(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Train and register a tree on the current labels, releasing it only if it significantly beats the live model.

    Significance uses McNemar's test: among hold-out reviews that exactly one model classifies correctly, the
    new tree's wins must exceed half by more than two standard deviations. Registration in the stored copies of
    ``saved_trees`` and ``tree_releases`` is idempotent. Returns one row with the comparison.
    """
    work_dir = resolve_work_dir(spark, "retrain_and_release", work_dir)
    registry = ModelRegistry(spark, work_dir)
    registry.create(
        read_table(spark, data_dir, "saved_trees"),
        read_table(spark, data_dir, "tree_releases"),
    )
    split_reviews = keyed_split(
        _load_current_labels(spark, data_dir, work_dir), "review_id", seed=seed
    )
    cells = materialize(count_holdout_cells(split_reviews, HELPFULNESS))
    candidate_nodes = materialize(grow_trees(cells, HELPFULNESS, threshold))
    candidate_name = content_addressed_name(candidate_nodes, HELPFUL.name)
    live_name = registry.live_name(HELPFUL.name, apart_from=candidate_name)

    scored = holdout_rows(cells, HELPFUL)
    for model_alias, model in (
        ("new", TreeModel(candidate_nodes)),
        ("live", registry.model(live_name)),
    ):
        scored = model.predict(scored, HELPFUL).withColumnRenamed(
            "is_correct", model_alias
        )
    predicates = {
        "n_correct_new": "new",
        "n_correct_live": "live",
        "n_gained": "new > live",
        "n_lost": "new < live",
    }
    comparison = summarize(
        scored,
        [],
        live_model=f"string({literal(live_name)})",
        n_train="coalesce(sum(n_train), 0L)",
        n_test="coalesce(sum(n_test), 0L)",
        n_nodes=f"{candidate_nodes.count()}L",
        **{
            column: f"coalesce(sum(IF({predicate}, n_test, 0L)), 0L)"
            for column, predicate in predicates.items()
        },
    )
    comparison = materialize(
        extend(comparison, released="n_gained - n_lost > 2 * sqrt(n_gained + n_lost)")
    )
    registry.register(
        candidate_name, HELPFUL.name, candidate_nodes, comparison.first().released
    )
    return comparison


def _load_current_labels(
    spark: SparkSession, data_dir: str, work_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    table = FeatureTable(spark, f"{work_dir}/features", keep)
    table.create(read_table(spark, data_dir, "reviews"))
    table.merge(
        read_table(spark, data_dir, "vote_updates"),
        read_table(spark, data_dir, "new_reviews"),
    )
    return table.read()
