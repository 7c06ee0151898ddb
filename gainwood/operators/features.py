"""The helpfulness task: four categorical attributes and a label derived from raw review fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gainwood.functions.reviews import (
    body_bucket,
    helpful_label,
    star_bucket,
    parse_yes_no_flag,
)
from gainwood.operators.frames import unpivot_as_text, summarize
from gainwood.task import Attribute, Task

# Label, attributes and domains of the helpfulness model. Declaration order determines tie-breaking.
HELPFUL = Attribute("helpful", (True, False))
HELPFULNESS = Task(
    attributes=(
        Attribute("verified_purchase", (True, False)),
        Attribute("vine", (True, False)),
        Attribute("body_bucket", (1, 2, 3)),
        Attribute("star_bucket", (1, 2, 5)),
    ),
    target=HELPFUL,
)

# The two entries of this task's class counts.
N_HELPFUL = "class_counts[0]"
N_UNHELPFUL = "class_counts[1]"
# Ranking score for reviews routed to a node: its fraction of helpful training rows, or 0 for an empty node.
LEAF_SCORE = f"coalesce(try_divide({N_HELPFUL}, n_rows), 0D)"

FEATURES = {
    "star_bucket": star_bucket("star_rating"),
    "helpful": helpful_label("helpful_votes", "total_votes"),
    "vine": parse_yes_no_flag("vine"),
    "verified_purchase": parse_yes_no_flag("verified_purchase"),
    "body_bucket": body_bucket("review_body"),
}


def featurize(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` expressions, followed by each review's derived attributes and label."""
    return reviews.selectExpr(
        *keep, *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )


def featurize_unvoted(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``featurize`` columns except the label, for reviews that have no vote columns."""
    return reviews.selectExpr(
        *keep, *(f"{FEATURES[name]} AS {name}" for name in HELPFULNESS.names)
    )


def audit_mappings(reviews: DataFrame) -> DataFrame:
    """List each raw rating and flag value with its mapped feature value, whether it is standard, and its row count."""
    unpivoted_df = unpivot_as_text(
        reviews, ["star_rating", "vine", "verified_purchase"]
    )
    counts = summarize(unpivoted_df, ["attribute", "value"], n_rows="count(*)")
    is_rating = "attribute = 'star_rating'"
    return counts.selectExpr(
        "attribute AS source_column",
        "value AS raw_value",
        f"IF({is_rating}, string({star_bucket('value')}), string({parse_yes_no_flag('value')})) AS feature_value",
        f"coalesce(IF({is_rating}, value IN ('1', '2', '3', '4', '5'), value IN ('Y', 'N')), false) AS is_standard",
        "n_rows",
    )
