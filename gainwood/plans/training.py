"""Jobs that train helpfulness trees and predict with them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.functions.information import percentage
from gainwood.functions.nodes import DEFAULT_THRESHOLD
from gainwood.functions.reviews import stars, text_length
from gainwood.operators.baselines import predict_binary_tree
from gainwood.operators.counts import (
    count_cells,
    count_holdout_cells,
    holdout_rows,
    with_empty_cells,
)
from gainwood.operators.features import HELPFULNESS, LEAF_SCORE, featurize_unvoted
from gainwood.operators.frames import extend, replicate_rows
from gainwood.operators.model import TreeModel
from gainwood.operators.sampling import random_split
from gainwood.operators.segments import compare_segment_to_global, transfer_matrix
from gainwood.operators.small_trees import grow_trees, predict_cells
from gainwood.operators.training import predict_holdout
from gainwood.plans.common import (
    FINE_THRESHOLD,
    PRODUCT_THRESHOLD,
    THRESHOLDS,
    format_helpfulness_nodes,
    holdout_cells,
    review_features,
    split_features,
)
from gainwood.sources.tables import read_table
from gainwood.sources.versioned import VersionedTable
from gainwood.sources.workspace import materialize_rows, resolve_work_dir


def id3_train(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Train one helpfulness tree per threshold on the training set and save the nodes.

    Returns one row per threshold and node. The saved ``nodes`` table also includes the parent-child
    links that ``TreeModel`` needs.
    """
    cells = replicate_rows(
        with_empty_cells(_count_training_cells(spark, data_dir), HELPFULNESS),
        "threshold",
        thresholds,
    )
    nodes = grow_trees(cells, HELPFULNESS, "threshold", by=["threshold"])
    return format_helpfulness_nodes(
        _publish_nodes(nodes, resolve_work_dir(spark, "id3_train", work_dir)),
        ["threshold"],
    )


def id3_predict(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Train the helpfulness tree and return each held-out review's leaf, prediction and correctness flag.

    Reviews that reach an empty node get a null prediction, which counts as incorrect.
    """
    scored = predict_holdout(
        split_features(spark, data_dir, ["review_id"]),
        HELPFULNESS,
        threshold,
        columns=["path"],
    )
    return scored.select("review_id", "helpful", "path", "prediction", "is_correct")


def helpfulness_random_holdout(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Train and evaluate on an unkeyed random split, and return the accuracy with its underlying counts.

    Rows are assigned independently, so duplicates of a review can appear in both the training and test
    sets. Returns one row per combination of attribute values and label.
    """
    cells = count_holdout_cells(
        random_split(review_features(spark, data_dir), seed=seed), HELPFULNESS
    )
    predictions = predict_cells(grow_trees(cells, HELPFULNESS, threshold), HELPFULNESS)
    holdout_counts = holdout_rows(predictions, HELPFULNESS.target)
    # The unpartitioned windows process at most 72 rows, one per cell and label.
    accuracy = percentage(
        "sum(IF(prediction = helpful, n_test, 0L)) OVER ()", "sum(n_test) OVER ()"
    )
    return holdout_counts.filter("n_train + n_test > 0").selectExpr(
        *HELPFULNESS.names,
        "helpful",
        "n_train + n_test AS n_rows",
        "n_train",
        "n_test",
        "prediction",
        f"{accuracy} AS accuracy_pct",
    )


def trees_per_category(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: int = FINE_THRESHOLD,
) -> DataFrame:
    """Train one helpfulness tree per product category and save them all in a single node table.

    Returns one row per category and node. Null is its own category. Categories without training rows
    get no tree.
    """
    by = ["product_category"]
    nodes = grow_trees(
        _count_training_cells(spark, data_dir, by), HELPFULNESS, threshold, by
    )
    return format_helpfulness_nodes(
        _publish_nodes(nodes, resolve_work_dir(spark, "trees_per_category", work_dir)),
        by,
    )


def trees_per_product(
    spark: SparkSession, data_dir: str, threshold: int = PRODUCT_THRESHOLD
) -> DataFrame:
    """Train one tree per product and compare its number of correct predictions with the global tree's.

    Returns one row per product. A product without training rows gets a single empty node, so its tree
    makes no correct predictions.
    """
    comparison = compare_segment_to_global(
        holdout_cells(spark, data_dir, ["product_id"]),
        HELPFULNESS,
        "product_id",
        threshold,
    )
    return comparison.filter("product_id IS NOT NULL").select(
        "product_id",
        "n_train",
        "n_test",
        "root_attribute",
        "n_nodes",
        "n_correct",
        "n_correct_global",
    )


def category_transfer(
    spark: SparkSession, data_dir: str, threshold: int = FINE_THRESHOLD
) -> DataFrame:
    """Evaluate each category's tree on every category to find categories that could share a model.

    Returns one row per pair of a category with training rows and a category with test rows, including
    same-category pairs.
    """
    cells = holdout_cells(spark, data_dir, ["product_category"])
    return transfer_matrix(
        cells, HELPFULNESS, "product_category", threshold
    ).selectExpr(
        "train_segment AS train_category",
        "test_segment AS test_category",
        "n_rows AS n_test",
        "n_correct",
        "n_unanswered",
        "accuracy_pct",
    )


def top_reviews_per_product(
    spark: SparkSession, data_dir: str, n_places: int = 3
) -> DataFrame:
    """Return each product's top new reviews by predicted helpfulness, breaking ties by newest first.

    Spark applies the rank limit in each task before the shuffle, so popular products do not cause skew.
    """
    nodes = extend(
        grow_trees(_count_training_cells(spark, data_dir), HELPFULNESS),
        score=LEAF_SCORE,
    )
    new_reviews = read_table(spark, data_dir, "new_reviews").filter(
        "product_id IS NOT NULL"
    )
    candidates = featurize_unvoted(
        new_reviews, ["review_id", "product_id", "submitted_at"]
    ).distinct()
    ranked = extend(
        TreeModel(nodes, columns=["score"]).route(candidates),
        place="row_number() OVER (PARTITION BY product_id ORDER BY score DESC, submitted_at DESC, review_id)",
    )
    return ranked.filter(f"place <= {n_places}").select(
        "product_id", "place", "review_id", "score"
    )


def numeric_tree_baseline(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score held-out reviews with a binary tree on raw ratings and lengths to measure accuracy lost to bucketing.

    Returns one row per distinct test review. The maximum tree depth is five.
    """
    feature_cols = ["stars", "body_length", "vine", "verified_purchase"]
    extra_cols = [
        "review_id",
        f"{stars('star_rating')} AS stars",
        f"{text_length('review_body')} AS body_length",
    ]
    df = materialize_rows(
        split_features(spark, data_dir, extra_cols).drop("star_bucket", "body_bucket")
    )
    scored = predict_binary_tree(
        df.filter("is_train"),
        df.filter("NOT is_train").distinct(),
        feature_cols,
        "helpful",
        seed=seed,
    )
    return scored.select("review_id", "helpful", "probability", "prediction")


def _count_training_cells(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    return count_cells(
        split_features(spark, data_dir, by).filter("is_train"), HELPFULNESS, by
    )


def _publish_nodes(nodes: DataFrame, work_dir: str) -> DataFrame:
    return VersionedTable(nodes.sparkSession, f"{work_dir}/nodes").publish(
        nodes.drop("cells")
    )
