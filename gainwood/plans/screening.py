"""Jobs that evaluate the helpfulness model's attributes and label, and screen candidate attributes."""

from pyspark.sql import DataFrame, SparkSession

from gainwood.functions.information import total
from gainwood.functions.reviews import text_length
from gainwood.operators.features import HELPFUL, HELPFULNESS, N_HELPFUL
from gainwood.operators.review_signals import (
    score_history_features,
    sweep_label_cutoffs,
)
from gainwood.operators.screening import (
    monthly_drift,
    score_bucket_bounds,
    score_columns,
    score_words,
)
from gainwood.plans.common import review_features
from gainwood.sources.tables import read_table

CANDIDATE_COLUMNS = (
    "marketplace",
    "product_category",
    "product_id",
    "customer_id",
    "review_headline",
)


def body_bounds_search(
    spark: SparkSession, data_dir: str, step: int = 25, highest: int = 1000
) -> DataFrame:
    """Score every pair of body length bucket bounds by information gain, and flag the best pair.

    The bounds are multiples of ``step``. Each row includes its three bucket sizes, for comparison with
    the default bounds of 100 and 300.
    """
    lengths = review_features(
        spark, data_dir, [f"{text_length('review_body')} AS body_length"]
    )
    gains = score_bucket_bounds(lengths, "body_length", HELPFUL, step, highest)
    return gains.select(
        "low_bound", "high_bound", "n_short", "n_medium", "n_long", "gain", "is_best"
    )


def label_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class balance and attribute gains for helpful-vote cutoffs of 10%, 20%, ..., 90%.

    Returns one row per cutoff and attribute. The helpful vote share must strictly exceed the cutoff,
    so the rows for 50 correspond to the default label.
    """
    gains = sweep_label_cutoffs(
        read_table(spark, data_dir, "reviews"), range(10, 100, 10)
    )
    return gains.selectExpr(
        "cutoff_pct", "attribute", f"{N_HELPFUL} AS n_helpful", "entropy", "gain"
    )


def candidate_attribute_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute information gain and gain ratio for review columns that the model does not use.

    ID columns have inflated gain because they are nearly unique. The gain ratio and the count of values
    that occur only once expose this bias.
    """
    gains = score_columns(
        review_features(spark, data_dir, CANDIDATE_COLUMNS), CANDIDATE_COLUMNS, HELPFUL
    )
    return gains.select(
        "attribute", "n_values", "n_single", "gain", "split_entropy", "gain_ratio"
    )


def word_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information gain of each word's presence in the review body for predicting helpfulness.

    A word is a sequence of Unicode letters and marks, and is counted once per review that contains it.
    """
    gains = score_words(
        review_features(spark, data_dir, ["review_body"]), "review_body", HELPFUL
    )
    return gains.selectExpr(
        "word",
        f"{total('class_counts')} AS n_rows",
        f"{N_HELPFUL} AS n_helpful",
        "gain",
    )


def history_attribute_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score author history and a review's chronological position for its product as candidate attributes.

    Returns one row per attribute and value. Only reviews from earlier days are used, to avoid leaking
    future data.
    """
    return score_history_features(read_table(spark, data_dir, "reviews")).selectExpr(
        "attribute",
        "value",
        f"{total('class_counts')} AS n_reviews",
        f"{N_HELPFUL} AS n_helpful",
        "gain",
    )


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's monthly gain and its distribution drift from the preceding 12 months.

    Drift ranges from 0 for identical distributions to 1 for disjoint ones. An increase indicates that
    the model should be retrained.
    """
    dated_reviews = review_features(spark, data_dir, ["review_date"]).filter(
        "review_date IS NOT NULL"
    )
    drift = monthly_drift(dated_reviews, HELPFULNESS, "review_date")
    return drift.selectExpr(
        "month AS review_month", "attribute", "n_rows", "gain", "drift"
    )
