"""Evaluate alternative labels and features from the review archive: vote cutoffs and review history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gainwood.functions.reviews import helpful_vote_ratio
from gainwood.functions.sql import constant, literal
from gainwood.operators.counts import count_cells, merge_counts
from gainwood.operators.features import (
    HELPFUL,
    HELPFULNESS,
    featurize,
    featurize_unvoted,
)
from gainwood.operators.frames import extend, summarize
from gainwood.operators.gain import gain_from_cells, with_attribute_gain

# A review counts as early if its product has fewer than this many prior reviews.
EARLY_REVIEWS = 10
# Number of hash buckets per day, so that a high-volume day is not aggregated by a single task.
DAY_PARTS = 32

_HISTORY_COLUMNS = ("review_id", "review_date", "customer_id", "product_id")


def sweep_label_cutoffs(reviews: DataFrame, cutoff_pcts: Sequence[int]) -> DataFrame:
    """Score the attributes at each ``cutoff_pct``, the helpful-vote percentage that a helpful review must exceed.

    A single pass counts reviews by how many cutoffs they exceed, which determines their label at every cutoff.
    """
    cutoff_pcts = sorted(cutoff_pcts)
    features = featurize_unvoted(
        reviews, [f"{helpful_vote_ratio('helpful_votes', 'total_votes')} AS share"]
    )
    n_exceeded_sql = " + ".join(
        f"IF(share > {literal(pct / 100)}, 1, 0)" for pct in cutoff_pcts
    )
    counts = summarize(
        extend(features, n_exceeded=n_exceeded_sql),
        [*HELPFULNESS.names, "n_exceeded"],
        n_rows="count(*)",
    )
    by_cutoff = counts.selectExpr(
        "*",
        f"posexplode({constant(cutoff_pcts, 'ARRAY<INT>')}) AS (n_lower, cutoff_pct)",
    )
    cells = count_cells(
        extend(by_cutoff, helpful="n_exceeded > n_lower"),
        HELPFULNESS,
        ["cutoff_pct"],
        weight="n_rows",
    )
    return gain_from_cells(cells, HELPFULNESS, ["cutoff_pct"])


def score_history_features(reviews: DataFrame) -> DataFrame:
    """Return ``class_counts`` by ``attribute`` and ``value``, plus ``gain``, for two features based on prior days.

    ``author_record`` indicates whether most of the customer's prior reviews were helpful, and
    ``product_position`` bins the product's prior review count. Undated and duplicate reviews are dropped.
    Reviews are pre-aggregated by day, so the running totals process at most one row per day for even
    the most reviewed product, and at most ``DAY_PARTS`` rows per day for a customer.
    """
    labelled = featurize(reviews.filter("review_date IS NOT NULL"), _HISTORY_COLUMNS)
    daily_counts = _count_by_day(labelled.select(*_HISTORY_COLUMNS, "helpful"))

    history_window = "OVER (PARTITION BY owner, role ORDER BY review_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    daily_counts = extend(
        daily_counts,
        n_before=f"coalesce(sum(n_day) {history_window}, 0)",
        helpful_before=f"sum(n_helpful) {history_window}",
    )
    author_record = "CASE WHEN n_before = 0 THEN 'none' WHEN 2 * helpful_before > n_before THEN 'good' ELSE 'poor' END"
    product_position = f"CASE WHEN n_before = 0 THEN 'first' WHEN n_before < {EARLY_REVIEWS} THEN 'early' ELSE 'late' END"
    feature_counts = daily_counts.selectExpr(
        "IF(role = 0, 'author_record', 'product_position') AS attribute",
        f"IF(owner IS NULL, 'unknown', IF(role = 0, {author_record}, {product_position})) AS value",
        "array(n_helpful, n_day - n_helpful) AS class_counts",
    )
    return with_attribute_gain(
        merge_counts(feature_counts, HELPFUL, ["attribute", "value"]), HELPFUL
    )


def _count_by_day(labelled: DataFrame) -> DataFrame:
    """Count distinct reviews (``n_day``, ``n_helpful``) for each customer and each product, by day and hash bucket.

    Days are bucketed by product. Duplicates share a day and bucket, so deduplication and counting need one shuffle.
    """
    bucket_sql = f"pmod(xxhash64(product_id), {DAY_PARTS})"
    # Each review explodes into two rows after the shuffle, so double the partitions to keep per-task state the usual size.
    n_partitions = 2 * int(
        labelled.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    deduplicated = extend(
        labelled.repartition(n_partitions, "review_date", expr(bucket_sql)),
        part=bucket_sql,
    ).distinct()
    exploded = deduplicated.selectExpr(
        "*", "posexplode(array(customer_id, product_id)) AS (role, owner)"
    )
    return summarize(
        exploded,
        ["owner", "role", "review_date", "part"],
        n_day="count(*)",
        n_helpful="count_if(helpful)",
    )
