"""DuckDB reference queries for the maintenance jobs."""

from gainwood.plans.common_sql import (
    ATTRIBUTES,
    DISTINCT_NEW_REVIEWS,
    DRAW,
    TREE_TRAINING_CTES,
    LABELLED_VOTES_CTE,
    ROUTING_CTES,
    TREE_EVALUATION_CTES,
    facts,
    features,
)

REFRESH_LABELS = f"""
WITH {features("(SELECT DISTINCT * FROM reviews)")}, {LABELLED_VOTES_CTE},
    latest AS (SELECT DISTINCT ON (review_id) * FROM votes ORDER BY updated_at DESC, update_id DESC)
SELECT review_id, star_bucket, coalesce(latest.helpful, features.helpful) AS helpful, vine, verified_purchase,
    body_bucket, update_id
FROM features LEFT JOIN latest USING (review_id)
UNION ALL
SELECT review_id, star_bucket, helpful, vine, verified_purchase, body_bucket, update_id
FROM ({DISTINCT_NEW_REVIEWS}) JOIN latest USING (review_id) WHERE review_id NOT IN (SELECT review_id FROM reviews)"""

INCREMENTAL_COUNT_TABLE = f"""
WITH {features()}
SELECT date_trunc('month', review_date)::DATE AS review_month, {", ".join(ATTRIBUTES)}, helpful,
    count(*) AS n_rows, max(year(exported_at))::INT AS last_load_year
FROM features GROUP BY ALL"""

_CURRENT_LABELS_CTES = f"""{features()},
    labelled AS (
        SELECT review_id, {facts(ATTRIBUTES)} AS facts, helpful::VARCHAR AS label, {DRAW} < 0.7 AS is_train
        FROM ({REFRESH_LABELS}))"""

REFRESH_PRODUCT_TREES = f"""
WITH RECURSIVE {_CURRENT_LABELS_CTES},
    origins AS (
        SELECT review_id, product_id, label AS old_label FROM features
        UNION
        SELECT review_id, product_id, NULL FROM new_reviews WHERE review_id NOT IN (SELECT review_id FROM reviews)),
    training AS (SELECT product_id AS tree, facts, label, old_label FROM labelled JOIN origins USING (review_id)),
    trees AS (
        SELECT tree, 20 AS threshold FROM training WHERE tree IS NOT NULL
        GROUP BY tree HAVING bool_or(label IS DISTINCT FROM old_label)),
    {TREE_TRAINING_CTES}
SELECT tree AS product_id, true AS retrained, max(n_rows) AS n_train,
    max(split_attribute) FILTER (depth = 0) AS root_attribute, count(*) AS n_nodes,
    count(*) FILTER (prediction = 'true') AS n_true_leaves
FROM nodes GROUP BY tree
UNION ALL
SELECT product_id, false, NULL, first(CASE WHEN kind = 'split' THEN split_attribute END ORDER BY node_id), count(*),
    count(*) FILTER (kind = 'leaf' AND prediction = 'true')
FROM product_trees WHERE product_id NOT IN (SELECT tree FROM trees) GROUP BY product_id"""

RETRAIN_AND_RELEASE = f"""
WITH RECURSIVE {_CURRENT_LABELS_CTES},
    trees(tree, threshold) AS (VALUES (0, 10000)),
    training AS (SELECT 0 AS tree, facts, label FROM labelled WHERE is_train),
    testing AS (SELECT 0 AS tree, facts, label FROM labelled WHERE NOT is_train),
    {TREE_EVALUATION_CTES},
    live AS (
        SELECT last(model_name ORDER BY released_at, model_name) AS model_name FROM tree_releases
        WHERE target_name = 'helpful' AND released_at IS NOT NULL),
    inputs AS (SELECT model_name, facts, label, is_correct FROM scored, live),
    {ROUTING_CTES},
    compared AS (
        SELECT count(*) FILTER (prediction = label) AS n_correct_live,
            count(*) FILTER (is_correct AND prediction IS DISTINCT FROM label) AS n_gained,
            count(*) FILTER (NOT is_correct AND prediction = label) AS n_lost
        FROM routed)
SELECT model_name AS live_model, n_train, n_test, n_nodes, n_correct AS n_correct_new, compared.*,
    n_gained - n_lost > 2 * sqrt(n_gained + n_lost) AS released
FROM live, outcomes, compared"""
