"""Jobs that profile the review archive using sketches or sampling."""

from pyspark.sql import DataFrame, SparkSession

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.functions.reviews import text_length
from gainwood.operators import sketches
from gainwood.operators.counts import count_cells, count_values, with_empty_cells
from gainwood.operators.features import (
    HELPFUL,
    HELPFULNESS,
    N_HELPFUL,
    N_UNHELPFUL,
    featurize,
)
from gainwood.operators.frames import extend
from gainwood.operators.gain import with_attribute_gain
from gainwood.sources.tables import read_table

SIZED_COLUMNS = (
    "product_category",
    "product_id",
    "customer_id",
    "star_rating",
    "review_headline",
    "review_date",
)
WIDE_COLUMNS = ("product_id", "customer_id", "review_headline")


def approx_body_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute body length percentiles per category to help choose bucket bounds."""
    lengths = extend(
        read_table(spark, data_dir, "reviews"), body_length=text_length("review_body")
    )
    quantiles = sketches.quantiles(
        lengths, "body_length", ["product_category"], pcts=(10, 25, 50, 75, 90, 99)
    )
    return quantiles.select("product_category", "pct", "n_rows", "body_length")


def approx_domain_sizes(
    spark: SparkSession, data_dir: str, max_branches: int = 100
) -> DataFrame:
    """Estimate candidate columns' cardinality per marketplace, and flag those with too many values to split on."""
    cardinalities = sketches.distinct_counts(
        read_table(spark, data_dir, "reviews"), SIZED_COLUMNS, ["marketplace"]
    )
    return extend(cardinalities, too_wide=f"approx_values > {max_branches}")


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the values of high-cardinality columns that are frequent enough for their own branch.

    Includes every value that occurs in at least ``min_share`` of the rows, and none below half that share.
    """
    return sketches.frequent_values(
        read_table(spark, data_dir, "reviews"), WIDE_COLUMNS, min_share
    )


def sampled_information_gain(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, share: float = 0.1
) -> DataFrame:
    """Estimate each attribute's information gain from a random sample of the reviews, and report the sample counts.

    Returns one row per attribute and declared value. Each review is sampled with probability ``share``.
    """
    sample = featurize(
        read_table(spark, data_dir, "reviews").sample(fraction=share, seed=seed)
    )
    value_counts = count_values(
        with_empty_cells(count_cells(sample, HELPFULNESS), HELPFULNESS), HELPFULNESS
    )
    return with_attribute_gain(value_counts, HELPFUL).selectExpr(
        "attribute",
        "value",
        f"{N_HELPFUL} AS n_helpful",
        f"{N_UNHELPFUL} AS n_unhelpful",
        "gain",
    )
