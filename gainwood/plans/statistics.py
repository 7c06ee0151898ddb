"""Jobs that compute counts, entropy and information gain for the helpfulness tree."""

from pyspark.sql import DataFrame, SparkSession

from gainwood.functions import information
from gainwood.functions.nodes import DEFAULT_THRESHOLD
from gainwood.operators import counts, gain
from gainwood.operators.features import HELPFUL, HELPFULNESS, N_HELPFUL
from gainwood.operators.frames import summarize
from gainwood.plans.common import review_features


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per combination of attribute values, the finest granularity of a tree node."""
    return summarize(
        review_features(spark, data_dir), HELPFULNESS.names, n_rows="count(*)"
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each label per marketplace and category.

    Grouping keys are matched exactly, and null forms its own group. A label missing from a group gets a
    row with a count of 0.
    """
    by = ["marketplace", "product_category"]
    return counts.class_distribution(
        counts.count_classes(review_features(spark, data_dir, by), HELPFUL, by), HELPFUL
    )


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per declared attribute value and label, including zero counts."""
    cells = counts.with_empty_cells(
        counts.count_cells(review_features(spark, data_dir), HELPFULNESS), HELPFULNESS
    )
    distribution = counts.class_distribution(
        counts.count_values(cells, HELPFULNESS), HELPFUL
    )
    return distribution.withColumnRenamed("n_group", "n_value")


def entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label entropy over all reviews."""
    return _compute_label_entropy(spark, data_dir, by=[])


def entropy_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label entropy for each product."""
    return _compute_label_entropy(spark, data_dir, by=["product_id"])


def conditional_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conditional entropy of the label given each attribute."""
    return information_gain(spark, data_dir).select("attribute", "conditional_entropy")


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information gain of each of the four attributes for the helpfulness label.

    The gain, in bits, is the label entropy minus the conditional entropy of the label given the
    attribute.
    """
    gains = gain.information_gain(review_features(spark, data_dir), HELPFULNESS)
    return gains.select("attribute", "entropy", "conditional_entropy", "gain")


def majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority label of each customer's reviews.

    Ties resolve to helpful. Reviews with a null customer ID form one group.
    """
    by = ["customer_id"]
    return counts.majority_class(
        counts.count_classes(review_features(spark, data_dir, by), HELPFUL, by), HELPFUL
    )


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute with the highest information gain per category and year.

    This is the root split of a tree trained on that group alone. Ties are broken by attribute order.
    """
    by = ["product_category", "review_year"]
    features = review_features(
        spark, data_dir, ["product_category", "year(review_date) AS review_year"]
    )
    return gain.best_split(
        gain.information_gain(features, HELPFULNESS, by), HELPFULNESS, by
    )


def node_decision(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Apply the stopping rule to all 144 possible nodes of a helpfulness tree.

    The result shows which nodes can still be split, regardless of the order of earlier splits.
    """
    cells = counts.count_cells(review_features(spark, data_dir), HELPFULNESS)
    return counts.enumerate_possible_nodes(cells, HELPFULNESS, threshold).selectExpr(
        *HELPFULNESS.names, "n_rows", f"{N_HELPFUL} AS n_helpful", "kind", "prediction"
    )


def _compute_label_entropy(
    spark: SparkSession, data_dir: str, by: list[str]
) -> DataFrame:
    return counts.count_classes(
        review_features(spark, data_dir, by), HELPFUL, by
    ).selectExpr(
        *by,
        f"{information.total('class_counts')} AS n_rows",
        f"{N_HELPFUL} AS n_helpful",
        f"{information.entropy('class_counts')} AS entropy",
    )
