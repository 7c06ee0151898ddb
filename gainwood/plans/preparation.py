"""Jobs that prepare reviews for training: attributes, labels, splits and subsets."""

from pyspark.sql import DataFrame, SparkSession

from gainwood.functions.draws import DEFAULT_SEED, draw
from gainwood.functions.reviews import text_length
from gainwood.functions.sql import literal
from gainwood.operators import sampling
from gainwood.operators.features import FEATURES, HELPFULNESS, audit_mappings
from gainwood.operators.subsets import write_subsets
from gainwood.plans.common import review_features
from gainwood.sources.tables import read_table
from gainwood.sources.versioned import VersionedTable
from gainwood.sources.workspace import resolve_work_dir


def featurize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four attributes and the label for every review.

    Duplicate reviews are kept, as in every job that does not explicitly mention distinct reviews.
    """
    return review_features(spark, data_dir, ["review_id"])


def yes_no_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the two Y/N flags of every review."""
    return read_table(spark, data_dir, "reviews").selectExpr(
        "review_id", _feature_expr("vine"), _feature_expr("verified_purchase")
    )


def star_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's raw rating and its bucket."""
    return read_table(spark, data_dir, "reviews").selectExpr(
        "review_id", "star_rating", _feature_expr("star_bucket")
    )


def helpful_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's raw vote counts and its label."""
    return read_table(spark, data_dir, "reviews").selectExpr(
        "review_id", "helpful_votes", "total_votes", _feature_expr("helpful")
    )


def body_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's body length and its bucket."""
    return read_table(spark, data_dir, "reviews").selectExpr(
        "review_id",
        f"{text_length('review_body')} AS body_length",
        _feature_expr("body_bucket"),
    )


def feature_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw rating and flag string with its feature value, to expose silently applied defaults."""
    return audit_mappings(read_table(spark, data_dir, "reviews"))


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each review's ``draw`` and 70/30 train/test assignment, both derived from a seeded hash of its ID."""
    return read_table(spark, data_dir, "reviews").selectExpr(
        "review_id",
        f"{draw('review_id', seed)} AS draw",
        _side(f"draw < {literal(sampling.TRAIN_SHARE)}"),
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the distinct reviews exactly 70/30 within each category and label.

    An unstratified split can leave a rare class underrepresented in either set. The rows with the lowest
    draws in each stratum form the training set, whose size is rounded up.
    """
    strata = ["product_category", "helpful"]
    labelled = read_table(spark, data_dir, "reviews").selectExpr(
        "review_id", "product_category", _feature_expr("helpful")
    )
    split_df = sampling.stratified_split(
        labelled.distinct(), "review_id", strata, seed=seed
    )
    return split_df.selectExpr("review_id", *strata, _side("is_train"))


def partition_by_attribute(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    attribute: str = "star_bucket",
) -> DataFrame:
    """Write the feature rows partitioned by an attribute's value, dropping the attribute column from the rows."""
    other_attributes = [name for name in HELPFULNESS.names if name != attribute]
    table = VersionedTable(
        spark,
        f"{resolve_work_dir(spark, 'partition_by_attribute', work_dir)}/by_{attribute}",
    )
    subsets = write_subsets(featurize_reviews(spark, data_dir), attribute, table)
    return subsets.select("branch_value", "review_id", *other_attributes, "helpful")


def _feature_expr(name: str) -> str:
    return f"{FEATURES[name]} AS {name}"


def _side(is_train: str) -> str:
    return f"IF({is_train}, 'train', 'test') AS side"
