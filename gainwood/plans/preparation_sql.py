"""DuckDB reference queries for the preparation jobs."""

from gainwood.plans.common_sql import features

FEATURIZE_REVIEWS = f"""
WITH {features()} SELECT review_id, star_bucket, helpful, vine, verified_purchase, body_bucket FROM features"""

YES_NO_FLAG = (
    f"WITH {features()} SELECT review_id, vine, verified_purchase FROM features"
)

STAR_BUCKET = (
    f"WITH {features()} SELECT review_id, star_rating, star_bucket FROM features"
)

HELPFUL_LABEL = f"WITH {features()} SELECT review_id, helpful_votes, total_votes, helpful FROM features"

BODY_BUCKET = (
    f"WITH {features()} SELECT review_id, body_length, body_bucket FROM features"
)

FEATURE_MAPPING_AUDIT = f"""
WITH {features("(SELECT *, vine AS raw_vine, verified_purchase AS raw_verified FROM reviews)")},
    mapped(source_column, raw_value, feature_value, standard) AS (
        SELECT 'star_rating', star_rating, star_bucket::VARCHAR, '[1-5]' FROM features
        UNION ALL SELECT 'vine', raw_vine, vine::VARCHAR, '[YN]' FROM features
        UNION ALL SELECT 'verified_purchase', raw_verified, verified_purchase::VARCHAR, '[YN]' FROM features)
SELECT source_column, raw_value, feature_value, coalesce(regexp_full_match(raw_value, standard), false) AS is_standard,
    n_rows
FROM (SELECT *, count(*) AS n_rows FROM mapped GROUP BY ALL)"""

TRAIN_TEST_SPLIT = f"WITH {features()} SELECT review_id, draw, if(is_train, 'train', 'test') AS side FROM features"

STRATIFIED_SPLIT = f"""
WITH {features("(SELECT DISTINCT * FROM reviews)")}
SELECT review_id, product_category, helpful,
    if(row_number() OVER (stratum ORDER BY draw, review_id) <= (7 * count(*) OVER stratum + 9) // 10,
       'train', 'test') AS side
FROM features WINDOW stratum AS (PARTITION BY product_category, helpful)"""

PARTITION_BY_ATTRIBUTE = f"""
WITH {features()}
SELECT star_bucket AS branch_value, review_id, verified_purchase, vine, body_bucket, helpful FROM features"""
