"""DuckDB reference queries that compute the streaming jobs' final results from the full tables."""

from gainwood.plans.common_sql import (
    TREE_TRAINING_CTES,
    HELPFULNESS_NODE_COLUMNS,
    LABELLED_VOTES_CTE,
    PARSED_LINES_CTES,
    ROUTING_CTES,
    NEW_REVIEW_ROUTING_CTES,
    attribute_gains_sql,
    features,
    snap_to_zero,
)

STREAM_INGEST_FILES = f"""
WITH {PARSED_LINES_CTES}, {features("records")}
SELECT file_name, count(helpful) AS n_records, count(*) FILTER (helpful) AS n_helpful,
    count(*) FILTER (helpful IS NULL) AS n_malformed
FROM (SELECT file_name, helpful FROM features UNION ALL SELECT file_name, NULL FROM lines WHERE role = 'malformed')
GROUP BY file_name"""

STREAM_SCORE_REVIEWS = f"""
WITH RECURSIVE {NEW_REVIEW_ROUTING_CTES}
SELECT review_id, submitted_at::DATE AS submitted_day, node_id, prediction::BOOLEAN AS prediction FROM routed"""

STREAM_INFORMATION_GAIN = f"""
WITH {features()}
SELECT marketplace, attribute, n_rows, entropy, {snap_to_zero("gain")} AS gain
FROM ({attribute_gains_sql("features", "marketplace")})"""

STREAM_ACCURACY_WINDOWS = f"""
WITH RECURSIVE {features()},
    inputs AS (SELECT 'helpful_v6' AS model_name, facts, label, review_date FROM features WHERE review_date NOT NULL),
    {ROUTING_CTES}
SELECT window_start, count(*) AS n_rows, count(*) FILTER (prediction = label) AS n_correct,
    count(*) FILTER (prediction IS NULL) AS n_unanswered, 100 * n_correct / n_rows AS accuracy_pct
FROM (SELECT prediction, label, review_date - unnest(range(28))::INT AS window_start FROM routed)
WHERE isodow(window_start) = 1 GROUP BY window_start"""

STREAM_TREE_REFRESH = f"""
WITH RECURSIVE {features()},
    trees(tree, threshold) AS (VALUES (0, 10000)),
    training AS (SELECT 0 AS tree, facts, label FROM features),
    {TREE_TRAINING_CTES}
SELECT {HELPFULNESS_NODE_COLUMNS} FROM nodes"""

STREAM_LATEST_LABELS = f"""
WITH {LABELLED_VOTES_CTE}
SELECT review_id, last(update_id ORDER BY updated_at, update_id) AS update_id,
    last(helpful ORDER BY updated_at, update_id) AS helpful,
    first(helpful ORDER BY updated_at, update_id) AS first_helpful
FROM votes GROUP BY review_id"""

STREAM_FEEDBACK_ACCURACY = f"""
WITH RECURSIVE {NEW_REVIEW_ROUTING_CTES}, {LABELLED_VOTES_CTE},
    judged AS (
        SELECT submitted_at, prediction,
            (SELECT last(helpful ORDER BY updated_at, update_id) FROM votes WHERE votes.review_id = routed.review_id
                AND updated_at BETWEEN submitted_at AND submitted_at + INTERVAL 14 DAY) AS helpful
        FROM routed)
SELECT submitted_at::DATE AS submitted_day, count(*) AS n_reviews, count(helpful) AS n_judged,
    count(*) FILTER (prediction = helpful::VARCHAR) AS n_correct, 100 * n_correct / nullif(n_judged, 0) AS accuracy_pct
FROM judged GROUP BY submitted_day"""
