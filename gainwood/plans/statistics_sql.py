"""DuckDB reference queries for the statistics jobs."""

from gainwood.plans.common_sql import (
    ATTRIBUTES,
    attribute_gains_sql,
    features,
    snap_to_zero,
    best_gain_sql,
)

_LABEL_ENTROPY_COLUMNS = "count(*) AS n_rows, count(*) FILTER (helpful) AS n_helpful, entropy(helpful) AS entropy"

ROW_COUNT = f"WITH {features()} SELECT {', '.join(ATTRIBUTES)}, count(*) AS n_rows FROM features GROUP BY ALL"

CLASS_DISTRIBUTION = f"""
WITH {features()}
SELECT marketplace, product_category, class AS helpful, count(*) FILTER (helpful = class) AS n_rows,
    count(*) AS n_group, n_rows / n_group AS share
FROM (SELECT *, unnest([true, false]) AS class FROM features) GROUP BY marketplace, product_category, class"""

CONTINGENCY_COUNTS = f"""
WITH {features()}
SELECT attribute, value, class AS helpful, count(*) FILTER (held.helpful = class) AS n_rows,
    count(held.helpful) AS n_value, n_rows / nullif(n_value, 0) AS share
FROM (SELECT *, unnest([true, false]) AS class FROM domains)
LEFT JOIN (SELECT helpful, unnest(facts, recursive := true) FROM features) AS held USING (attribute, value)
GROUP BY attribute, value, class"""

ENTROPY = f"WITH {features()} SELECT {_LABEL_ENTROPY_COLUMNS} FROM features"

ENTROPY_BY_PRODUCT = f"WITH {features()} SELECT product_id, {_LABEL_ENTROPY_COLUMNS} FROM features GROUP BY product_id"

INFORMATION_GAIN = f"""
WITH {features()}
SELECT attribute, entropy, entropy - gain AS conditional_entropy, {snap_to_zero("gain")} AS gain
FROM ({attribute_gains_sql("features")})"""

CONDITIONAL_ENTROPY = f"SELECT attribute, conditional_entropy FROM ({INFORMATION_GAIN})"

MAJORITY_CLASS = f"""
WITH {features()}
SELECT customer_id, n_rows, 2 * n_helpful >= n_rows AS majority, greatest(n_helpful, n_rows - n_helpful) AS n_majority
FROM (SELECT customer_id, {_LABEL_ENTROPY_COLUMNS} FROM features GROUP BY customer_id)"""

BEST_SPLIT = f"""
WITH {features()}, dated AS (SELECT *, year(review_date)::INT AS review_year FROM features)
SELECT product_category, review_year, n_rows, attribute, {snap_to_zero("gain")} AS gain
FROM ({best_gain_sql(attribute_gains_sql("dated", "product_category, review_year"), "product_category, review_year")})"""

NODE_DECISION = f"""
WITH {features()},
    possible AS (
        SELECT * FROM unnest(['*', 'true', 'false']) AS a(verified_purchase), unnest(['*', 'true', 'false']) AS b(vine),
            unnest(['*', '1', '2', '3']) AS c(body_bucket), unnest(['*', '1', '2', '5']) AS d(star_bucket)),
    cells AS (SELECT {", ".join(ATTRIBUTES)}, {_LABEL_ENTROPY_COLUMNS} FROM features GROUP BY ALL),
    counted AS (
        SELECT possible.*, coalesce(sum(n_rows), 0)::BIGINT AS n_rows, coalesce(sum(n_helpful), 0)::BIGINT AS n_helpful
        FROM possible LEFT JOIN cells
            ON {" AND ".join(f"possible.{name} IN ('*', cells.{name}::VARCHAR)" for name in ATTRIBUTES)}
        GROUP BY ALL)
SELECT *,
    CASE WHEN n_rows = 0 THEN 'empty'
         WHEN n_rows > 10000 AND n_helpful NOT IN (0, n_rows) AND '*' IN ({", ".join(ATTRIBUTES)}) THEN 'split'
         ELSE 'leaf' END AS kind,
    CASE WHEN kind = 'leaf' THEN 2 * n_helpful >= n_rows END AS prediction
FROM counted"""
