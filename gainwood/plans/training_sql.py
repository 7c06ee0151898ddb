"""DuckDB reference queries for the training jobs."""

from gainwood.plans.common_sql import (
    DISTINCT_NEW_REVIEWS,
    TREE_TRAINING_CTES,
    HELPFULNESS_NODE_COLUMNS,
    TREE_EVALUATION_CTES,
    default_tree_ctes,
    features,
)

_CATEGORY_TRAINING_CTES = f"""{features()},
    training AS (
        SELECT coalesce('=' || product_category, 'null') AS tree, product_category, facts, label
        FROM features WHERE is_train),
    trees AS (SELECT DISTINCT tree, 100 AS threshold, product_category FROM training)"""

ID3_TRAIN = f"""
WITH RECURSIVE {features()},
    trees(tree, threshold) AS (VALUES (0, 10000), (1, 100)),
    training AS (SELECT unnest([0, 1]) AS tree, facts, label FROM features WHERE is_train),
    {TREE_TRAINING_CTES}
SELECT threshold, {HELPFULNESS_NODE_COLUMNS} FROM nodes JOIN trees USING (tree)"""

ID3_PREDICT = f"""
WITH RECURSIVE {default_tree_ctes()}
SELECT review_id, helpful, path, prediction::BOOLEAN AS prediction, is_correct FROM scored"""

TREES_PER_CATEGORY = f"""
WITH RECURSIVE {_CATEGORY_TRAINING_CTES}, {TREE_TRAINING_CTES}
SELECT product_category, {HELPFULNESS_NODE_COLUMNS} FROM nodes JOIN trees USING (tree)"""

TREES_PER_PRODUCT = f"""
WITH RECURSIVE {features()},
    dealt AS (SELECT * FROM (SELECT *, unnest(['all', product_id::VARCHAR]) AS tree FROM features) WHERE tree NOT NULL),
    trees AS (SELECT DISTINCT tree, if(tree = 'all', 10000, 20) AS threshold FROM dealt),
    training AS (SELECT tree, facts, label FROM dealt WHERE is_train),
    testing AS (SELECT tree, facts, label, product_id FROM dealt WHERE NOT is_train),
    {TREE_EVALUATION_CTES}
SELECT try_cast(tree AS BIGINT) AS product_id, n_train, n_test, root_attribute, n_nodes, n_correct,
    coalesce(n_correct_global, 0) AS n_correct_global
FROM outcomes
LEFT JOIN (SELECT product_id::VARCHAR AS tree, count(*) AS n_correct_global
           FROM scored WHERE scored.tree = 'all' AND is_correct GROUP BY product_id) USING (tree)
WHERE tree != 'all'"""

CATEGORY_TRANSFER = f"""
WITH RECURSIVE {_CATEGORY_TRAINING_CTES},
    testing AS (
        SELECT tree, trees.product_category AS train_category, features.product_category AS test_category, facts, label
        FROM features, trees WHERE NOT is_train),
    {TREE_EVALUATION_CTES}
SELECT train_category, test_category, count(*) AS n_test, count(*) FILTER (is_correct) AS n_correct,
    count(*) FILTER (prediction IS NULL) AS n_unanswered, 100 * n_correct / n_test AS accuracy_pct
FROM scored GROUP BY train_category, test_category"""

TOP_REVIEWS_PER_PRODUCT = f"""
WITH RECURSIVE {default_tree_ctes(f"SELECT *, NULL::VARCHAR AS label FROM ({DISTINCT_NEW_REVIEWS})")}
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY score DESC, submitted_at DESC, review_id)::INT AS place,
    review_id, score
FROM scored WHERE product_id IS NOT NULL QUALIFY place <= 3"""
