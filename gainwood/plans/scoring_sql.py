"""DuckDB reference queries for the jobs that use saved helpfulness trees."""

from gainwood.plans.common_sql import (
    DISTINCT_NEW_REVIEWS,
    ROUTING_CTES,
    NEW_REVIEW_ROUTING_CTES,
    features,
    routing_ctes,
)

_ARCHIVE_ROUTING_CTES = f"""{features()},
    models AS (SELECT model_name FROM tree_releases WHERE target_name = 'helpful'),
    inputs AS (SELECT * FROM (SELECT facts, helpful, label, count(*) AS n FROM features GROUP BY ALL), models),
    {ROUTING_CTES}"""


def _weighted_count_sql(condition: str) -> str:
    return f"coalesce(sum(n) FILTER ({condition}), 0)::BIGINT"


SCORE_NEW_REVIEWS = f"""
WITH RECURSIVE {NEW_REVIEW_ROUTING_CTES}
SELECT review_id, product_id, node_id, prediction::BOOLEAN AS prediction FROM routed"""

# Map shared tree node IDs to even numbers and product tree node IDs to odd numbers to avoid collisions.
SCORE_WITH_PRODUCT_TREES = f"""
WITH RECURSIVE {features("(SELECT DISTINCT * FROM reviews)")},
    all_nodes AS (
        SELECT * REPLACE (2 * node_id AS node_id, 2 * parent_id AS parent_id) FROM saved_trees
        UNION ALL BY NAME
        SELECT * REPLACE (2 * node_id + 1 AS node_id, 2 * parent_id + 1 AS parent_id), '#' || product_id AS model_name
        FROM product_trees),
    inputs AS (
        SELECT *, CASE WHEN own_tree THEN '#' || product_id ELSE 'helpful_v6' END AS model_name
        FROM (SELECT *, (product_id IN (SELECT product_id FROM product_trees)) IS TRUE AS own_tree FROM features)),
    {routing_ctes("all_nodes")}
SELECT review_id, product_id, own_tree, node_id >> 1 AS node_id, prediction::BOOLEAN AS prediction,
    prediction IS NOT DISTINCT FROM label AS is_correct
FROM routed"""

SCORE_AS_RELEASED = f"""
WITH RECURSIVE inputs AS (
        SELECT *, (SELECT last(model_name ORDER BY released_at, model_name) FROM tree_releases
                   WHERE target_name = 'helpful' AND released_at <= submitted_at) AS model_name
        FROM ({DISTINCT_NEW_REVIEWS})),
    {ROUTING_CTES}
SELECT review_id, model_name, node_id, prediction::BOOLEAN AS prediction FROM routed"""

EVALUATE_SAVED_TREES = f"""
WITH RECURSIVE {_ARCHIVE_ROUTING_CTES}
SELECT model_name, {_weighted_count_sql("true")} AS n_rows,
    {_weighted_count_sql("prediction = 'true' AND helpful")} AS true_pos,
    {_weighted_count_sql("prediction = 'true' AND NOT helpful")} AS false_pos,
    {_weighted_count_sql("prediction = 'false' AND NOT helpful")} AS true_neg,
    {_weighted_count_sql("prediction = 'false' AND helpful")} AS false_neg,
    {_weighted_count_sql("prediction IS NULL")} AS n_unanswered,
    100 * (true_pos + true_neg) / nullif(n_rows, 0) AS accuracy_pct,
    100 * true_pos / nullif(true_pos + false_pos, 0) AS precision_pct,
    100 * true_pos / nullif({_weighted_count_sql("helpful")}, 0) AS recall_pct
FROM models LEFT JOIN routed USING (model_name) GROUP BY model_name"""

COMPARE_SAVED_TREES = f"""
WITH RECURSIVE {_ARCHIVE_ROUTING_CTES},
    pairs AS (SELECT a.model_name AS model_a, b.model_name AS model_b FROM models a JOIN models b
              ON a.model_name < b.model_name),
    compared AS (
        SELECT a.model_name AS model_a, b.model_name AS model_b, n,
            a.prediction IS DISTINCT FROM b.prediction AS differ,
            a.prediction IS NOT DISTINCT FROM label AS a_right, b.prediction IS NOT DISTINCT FROM label AS b_right
        FROM routed a JOIN routed b USING (facts, label, n))
SELECT model_a, model_b, {_weighted_count_sql("differ")} AS n_disagree,
    {_weighted_count_sql("a_right AND b_right")} AS both_right, {_weighted_count_sql("a_right AND NOT b_right")} AS only_a_right,
    {_weighted_count_sql("b_right AND NOT a_right")} AS only_b_right, {_weighted_count_sql("NOT a_right AND NOT b_right")} AS neither_right
FROM pairs LEFT JOIN compared USING (model_a, model_b) GROUP BY model_a, model_b"""
