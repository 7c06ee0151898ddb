"""Input tables for the review jobs and their explicit schemas.

Explicit schemas avoid a schema inference job, allow streaming reads, and keep timestamps
independent of the session time zone: they are UTC, stored without a zone.
"""

from pyspark.sql import DataFrame, SparkSession

# The categorical columns of review_traits, in the order used to break ties between splits.
TRAITS = (
    "channel",
    "device",
    "sales_area",
    "locale",
    "account_age",
    "member_tier",
    "price_band",
    "seller_kind",
    "delivery",
    "sent_back",
    "photos",
    "has_link",
    "prompted",
    "reworded",
    "reports",
    "day_name",
)

SCHEMAS = {
    "review_lines": "file_name STRING, line_no BIGINT, line STRING",
    "reviews": (
        "review_id BIGINT, marketplace STRING, customer_id BIGINT, product_id BIGINT, product_category STRING, "
        "star_rating STRING, helpful_votes STRING, total_votes STRING, vine STRING, verified_purchase STRING, "
        "review_headline STRING, review_body STRING, review_date DATE, exported_at TIMESTAMP_NTZ"
    ),
    "new_reviews": (
        "review_id BIGINT, marketplace STRING, customer_id BIGINT, product_id BIGINT, product_category STRING, "
        "star_rating STRING, vine STRING, verified_purchase STRING, review_headline STRING, review_body STRING, "
        "submitted_at TIMESTAMP_NTZ, queued_at TIMESTAMP_NTZ"
    ),
    "vote_updates": (
        "update_id BIGINT, review_id BIGINT, helpful_votes STRING, total_votes STRING, updated_at TIMESTAMP_NTZ"
    ),
    "review_traits": "review_id BIGINT, "
    + ", ".join(f"{name} STRING" for name in (*TRAITS, "verdict")),
    "trait_domains": "attribute STRING, value STRING, ordinal INT",
    "saved_trees": (
        "node_id BIGINT, model_name STRING, parent_id BIGINT, branch_value STRING, kind STRING, "
        "split_attribute STRING, prediction STRING"
    ),
    "tree_releases": "model_name STRING, target_name STRING, released_at TIMESTAMP_NTZ",
    "product_trees": (
        "node_id BIGINT, product_id BIGINT, parent_id BIGINT, branch_value STRING, kind STRING, "
        "split_attribute STRING, prediction STRING"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
