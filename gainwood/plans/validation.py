"""Jobs that evaluate the accuracy and stability of the helpfulness tree."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.functions.nodes import DEFAULT_THRESHOLD
from gainwood.operators import evaluation, experiments
from gainwood.operators.counts import with_empty_cells
from gainwood.operators.features import HELPFULNESS, LEAF_SCORE
from gainwood.operators.segments import segment_accuracy
from gainwood.operators.small_trees import evaluate_trees, grow_trees, with_test_counts
from gainwood.operators.training import predict_holdout
from gainwood.plans.common import (
    THRESHOLDS,
    holdout_cells,
    review_features,
    split_features,
)


def accuracy(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the hold-out accuracy of the helpfulness tree in a single pass over the archive."""
    nodes = grow_trees(holdout_cells(spark, data_dir), HELPFULNESS, threshold)
    return evaluate_trees(nodes, HELPFULNESS).select(
        "n_test", "n_correct", "accuracy_pct"
    )


def accuracy_by_segment(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute hold-out accuracy by marketplace and category, with subtotals and a majority-class baseline.

    ``level`` identifies each row's grouping set, since both columns can also contain nulls in the data.
    """
    segments = ["marketplace", "product_category"]
    return segment_accuracy(
        holdout_cells(spark, data_dir, segments), HELPFULNESS, segments, threshold
    ).selectExpr(
        "array('both', 'marketplace', 'category', 'all')[rolled_up] AS level",
        *segments,
        "n_rows AS n_test",
        "n_correct",
        "n_unanswered",
        "accuracy_pct",
        "baseline_pct",
    )


def roc_curve(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the hold-out ROC curve and AUC, using each leaf's fraction of helpful reviews as the score.

    Returns one row per distinct score, with the counts of helpful and unhelpful test rows at or above
    that score.
    """
    leaves = grow_trees(holdout_cells(spark, data_dir), HELPFULNESS, threshold).filter(
        "kind != 'split'"
    )
    return evaluation.roc_curve(
        with_test_counts(leaves, HELPFULNESS).selectExpr(
            f"{LEAF_SCORE} AS score",
            "test_counts[0] AS n_positive",
            "test_counts[1] AS n_negative",
        )
    )


def bootstrap_accuracy(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, n_resamples: int = 200
) -> DataFrame:
    """Bootstrap the standard error of hold-out accuracy by customer, since a customer's reviews are correlated.

    Returns one row. The tree is fixed across resamples, and test rows with a null ``customer_id`` are excluded.
    """
    scored = predict_holdout(
        split_features(spark, data_dir, ["customer_id"]), HELPFULNESS
    )
    estimate = evaluation.bootstrap_accuracy(
        scored.filter("customer_id IS NOT NULL"), "customer_id", n_resamples, seed
    )
    return estimate.selectExpr(
        "n_clusters AS n_customers", "n_rows AS n_test", "accuracy_pct", "std_error_pct"
    )


def cross_validation(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cross-validate the tree at the default and a lower threshold, reporting accuracy and tree shape per fold.

    Folds are assigned by review ID, so duplicates of a test review cannot leak into the training set.
    """
    features = review_features(spark, data_dir, ["review_id"])
    return experiments.cross_validate(
        features, HELPFULNESS, "review_id", THRESHOLDS, n_folds, seed
    ).select(
        "threshold",
        "fold",
        "n_train",
        "n_test",
        "root_attribute",
        "n_nodes",
        "n_correct",
        "accuracy_pct",
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (10, 100, 1000, 10_000, 100_000, 1_000_000),
) -> DataFrame:
    """Compare tree size, training accuracy and hold-out accuracy across stopping thresholds."""
    cells = with_empty_cells(holdout_cells(spark, data_dir), HELPFULNESS)
    return experiments.evaluate_thresholds(cells, HELPFULNESS, thresholds).selectExpr(
        "threshold",
        "n_splits",
        "n_leaves",
        "n_empty",
        "max_depth",
        "train_accuracy_pct",
        "accuracy_pct AS test_accuracy_pct",
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    train_pcts: Sequence[int] = (1, 5, 10, 25, 50, 70),
) -> DataFrame:
    """Compute tree size and hold-out accuracy for increasing training set sizes.

    Training sets are nested, and all trees are evaluated on the same test set.
    """
    features = review_features(spark, data_dir, ["review_id"])
    curve = experiments.learning_curve(
        features, HELPFULNESS, "review_id", THRESHOLDS, train_pcts
    )
    return curve.select(
        "threshold", "train_pct", "n_train", "n_nodes", "n_correct", "accuracy_pct"
    )


def attribute_ablation(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Train on every attribute subset and report the drop in correct predictions relative to the full set.

    The empty subset produces a root-only tree, which is the majority-class baseline.
    """
    metrics = experiments.ablate_attributes(
        holdout_cells(spark, data_dir), HELPFULNESS, threshold
    )
    return metrics.select(
        "attributes", "n_nodes", "n_correct", "accuracy_pct", "n_lost"
    )


def yearly_backtest(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Backtest each year with a tree trained only on reviews written and exported before that year.

    The export cutoff prevents look-ahead bias from late-arriving reviews. Undated reviews are excluded.
    """
    dated_reviews = review_features(
        spark, data_dir, ["review_date", "exported_at"]
    ).filter("review_date IS NOT NULL")
    metrics = experiments.backtest_by_year(
        dated_reviews, HELPFULNESS, "review_date", "exported_at", threshold
    )
    return metrics.select(
        "test_year",
        "n_train",
        "n_test",
        "root_attribute",
        "n_nodes",
        "n_correct",
        "accuracy_pct",
    )
