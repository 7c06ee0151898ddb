"""DuckDB reference queries for the validation jobs."""

from gainwood.plans.common_sql import (
    ATTRIBUTES,
    TREE_EVALUATION_CTES,
    default_tree_ctes,
    features,
)

ACCURACY = f"WITH RECURSIVE {default_tree_ctes()} SELECT n_test, n_correct, accuracy_pct FROM outcomes"

ACCURACY_BY_SEGMENT = f"""
WITH RECURSIVE {default_tree_ctes()},
    baseline AS (SELECT 2 * count(*) FILTER (helpful) >= count(*) FROM features WHERE is_train)
SELECT CASE WHEN grouping(marketplace) = 0 THEN if(grouping(product_category) = 0, 'both', 'marketplace')
            ELSE if(grouping(product_category) = 0, 'category', 'all') END AS level,
    marketplace, product_category, count(*) AS n_test, count(*) FILTER (is_correct) AS n_correct,
    count(*) FILTER (prediction IS NULL) AS n_unanswered, 100 * n_correct / n_test AS accuracy_pct,
    100 * avg((helpful = (FROM baseline))::INT) AS baseline_pct
FROM scored GROUP BY CUBE (marketplace, product_category) HAVING n_test > 0"""

ROC_CURVE = f"""
WITH RECURSIVE {default_tree_ctes()},
    scores AS (
        SELECT score, count(*) FILTER (helpful) AS positives, count(*) FILTER (NOT helpful) AS negatives
        FROM scored GROUP BY score),
    area AS (
        SELECT sum(a.positives * b.negatives * (1 + sign(a.score - b.score)) / 2)
            / nullif(sum(a.positives * b.negatives), 0)
        FROM scores AS a, scores AS b)
SELECT (row_number() OVER downwards)::INT AS step, score, (sum(positives) OVER downwards)::BIGINT AS true_pos,
    (sum(negatives) OVER downwards)::BIGINT AS false_pos, (FROM area) AS auc
FROM scores WINDOW downwards AS (ORDER BY score DESC)"""

CROSS_VALIDATION = f"""
WITH RECURSIVE {features()},
    trees AS (SELECT tree, if(tree < 5, 10000, 100) AS threshold, (tree % 5)::INT AS fold FROM range(10) AS t(tree)),
    training AS (SELECT tree, facts, label FROM features JOIN trees ON fold != floor(5 * draw)),
    testing AS (SELECT tree, facts, label FROM features JOIN trees ON fold = floor(5 * draw)),
    {TREE_EVALUATION_CTES}
SELECT threshold, fold, n_train, n_test, root_attribute, n_nodes, n_correct, accuracy_pct FROM outcomes"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {features()},
    trees AS (SELECT tree, (10 ** tree)::INT AS threshold FROM range(1, 7) AS t(tree)),
    testing AS (SELECT unnest(range(1, 7)) AS tree, facts, label, is_train FROM features),
    training AS (SELECT * FROM testing WHERE is_train),
    {TREE_EVALUATION_CTES}
SELECT * EXCLUDE (tree) FROM trees
JOIN (SELECT tree, count(*) FILTER (kind = 'split') AS n_splits, count(*) FILTER (kind = 'leaf') AS n_leaves,
          count(*) FILTER (kind = 'empty') AS n_empty, max(depth) AS max_depth FROM nodes GROUP BY tree) USING (tree)
LEFT JOIN (SELECT tree, 100 * avg(is_correct::INT) FILTER (is_train) AS train_accuracy_pct,
               100 * avg(is_correct::INT) FILTER (NOT is_train) AS test_accuracy_pct
           FROM scored GROUP BY tree) USING (tree)"""

LEARNING_CURVE = f"""
WITH RECURSIVE {features()},
    trees AS (
        SELECT threshold || ':' || train_pct AS tree, *
        FROM unnest([10000, 100]) AS a(threshold), unnest([1, 5, 10, 25, 50, 70]) AS b(train_pct)),
    training AS (SELECT tree, facts, label FROM features JOIN trees ON draw < train_pct / 100),
    testing AS (SELECT tree, facts, label FROM features, trees WHERE NOT is_train),
    {TREE_EVALUATION_CTES}
SELECT threshold, train_pct, n_train, n_nodes, n_correct, accuracy_pct FROM outcomes"""

ATTRIBUTE_ABLATION = f"""
WITH RECURSIVE {features()},
    trees AS (
        SELECT tree, 10000 AS threshold, list_filter({list(ATTRIBUTES)}, lambda name, i: (tree >> (i - 1)) & 1 = 1)
            AS allowed
        FROM range(16) AS t(tree)),
    training AS (
        SELECT tree, list_filter(facts, lambda f: list_contains(allowed, f.attribute)) AS facts, label
        FROM features, trees WHERE is_train),
    testing AS (SELECT tree, facts, label FROM features, trees WHERE NOT is_train),
    {TREE_EVALUATION_CTES}
SELECT coalesce(array_to_string(allowed, ','), '') AS attributes, n_nodes, n_correct, accuracy_pct,
    (SELECT n_correct FROM outcomes WHERE tree = 15) - n_correct AS n_lost
FROM outcomes"""

YEARLY_BACKTEST = f"""
WITH RECURSIVE {features()},
    trees AS (SELECT DISTINCT year(review_date)::INT AS tree, 10000 AS threshold FROM features WHERE tree IS NOT NULL),
    training AS (
        SELECT tree, facts, label FROM features JOIN trees ON year(review_date) < tree AND year(exported_at) < tree),
    testing AS (SELECT tree, facts, label FROM features JOIN trees ON year(review_date) = tree),
    {TREE_EVALUATION_CTES}
SELECT tree AS test_year, n_train, n_test, root_attribute, n_nodes, n_correct, accuracy_pct FROM outcomes"""
