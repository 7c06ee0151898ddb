"""DuckDB reference queries for the screening jobs."""

from gainwood.plans.common_sql import (
    attribute_gains_sql,
    exceeds_cutoff,
    facts,
    features,
    gains,
    snap_to_zero,
    best_gain_sql,
)

BODY_BOUNDS_SEARCH = f"""
WITH {features()},
    bounds AS (
        SELECT low::INT AS low_bound, unnest(range(low + 25, 1001, 25))::INT AS high_bound
        FROM range(25, 1000, 25) AS lows(low)),
    cut AS NOT MATERIALIZED (
        SELECT bounds.*, helpful AS label, (body_length >= low_bound)::INT + (body_length >= high_bound)::INT AS value
        FROM features, bounds),
    rated AS ({gains("SELECT * FROM cut", "low_bound, high_bound")}),
    best AS (
        SELECT low_bound, high_bound, true AS is_best
        FROM ({best_gain_sql("FROM rated", "n_rows", "low_bound, high_bound")}))
SELECT low_bound, high_bound, n_short, n_medium, n_long, {snap_to_zero("gain")} AS gain, coalesce(is_best, false) AS is_best
FROM (SELECT low_bound, high_bound, count(*) FILTER (value = 0) AS n_short, count(*) FILTER (value = 1) AS n_medium,
          count(*) FILTER (value = 2) AS n_long FROM cut GROUP BY ALL)
JOIN rated USING (low_bound, high_bound) LEFT JOIN best USING (low_bound, high_bound)"""

LABEL_CUTOFF_SWEEP = f"""
WITH {features()},
    relabelled AS (
        SELECT cutoff_pct, facts, {exceeds_cutoff("cutoff_pct")} AS label
        FROM (SELECT *, unnest(range(10, 100, 10))::INT AS cutoff_pct FROM features))
SELECT cutoff_pct, attribute, n_helpful, entropy, {snap_to_zero("gain")} AS gain
FROM ({attribute_gains_sql("relabelled", "cutoff_pct")})
JOIN (SELECT cutoff_pct, count(*) FILTER (label) AS n_helpful FROM relabelled GROUP BY ALL) USING (cutoff_pct)"""

CANDIDATE_ATTRIBUTE_GAIN = f"""
WITH {features()},
    candidates AS (
        SELECT label, {facts(["marketplace", "product_category", "product_id", "customer_id", "review_headline"])}
            AS facts
        FROM features),
    held AS (
        SELECT attribute, value, count(*) AS n FROM (SELECT unnest(facts, recursive := true) FROM candidates)
        GROUP BY ALL),
    rated AS (
        SELECT attribute, count(*) AS n_values, count(*) FILTER (n = 1) AS n_single, {snap_to_zero("max(gain)")} AS gain,
            sum(n / n_rows * log2(n_rows / n)) AS split_entropy
        FROM held JOIN ({attribute_gains_sql("candidates")}) USING (attribute) GROUP BY attribute)
SELECT *, CASE WHEN n_values > 1 THEN gain / split_entropy END AS gain_ratio FROM rated"""

WORD_GAIN = rf"""
WITH {features()},
    words AS (
        SELECT word, count(*) AS n_rows, count(*) FILTER (helpful) AS n_helpful,
            (SELECT count(*) FROM features) AS n, (SELECT count(*) FROM features WHERE helpful) AS h
        FROM (SELECT helpful, unnest(list_distinct(regexp_extract_all(
                  translate(review_body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                  '[\p{{L}}\p{{M}}]+'))) AS word FROM features)
        GROUP BY word),
    cells AS (
        SELECT *, unnest([n_helpful, n_rows - n_helpful, h - n_helpful, n - h - n_rows + n_helpful]) AS n_cell,
            unnest([n_rows, n_rows, n - n_rows, n - n_rows]) AS n_value, unnest([h, n - h, h, n - h]) AS n_label
        FROM words)
SELECT word, n_rows, n_helpful, {snap_to_zero("sum(n_cell / n * log2(n_cell / n_value * n / n_label))")} AS gain
FROM cells WHERE n_cell > 0 GROUP BY word, n_rows, n_helpful"""

HISTORY_ATTRIBUTE_GAIN = f"""
WITH {features("(SELECT DISTINCT * FROM reviews WHERE review_date IS NOT NULL)")},
    described AS (
        SELECT helpful AS label,
            CASE WHEN customer_id IS NULL THEN 'unknown' WHEN count(*) OVER author = 0 THEN 'none'
                 WHEN avg(helpful::INT) OVER author > 0.5 THEN 'good' ELSE 'poor' END AS author_record,
            CASE WHEN product_id IS NULL THEN 'unknown' WHEN count(*) OVER product = 0 THEN 'first'
                 WHEN count(*) OVER product <= 9 THEN 'early' ELSE 'late' END AS product_position
        FROM features
        WINDOW author AS (PARTITION BY customer_id ORDER BY review_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
            product AS (PARTITION BY product_id ORDER BY review_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)),
    held AS (SELECT label, unnest({facts(["author_record", "product_position"])}, recursive := true) FROM described)
SELECT attribute, value, count(*) AS n_reviews, count(*) FILTER (label) AS n_helpful, {snap_to_zero("max(gain)")} AS gain
FROM held JOIN ({gains("FROM held", "attribute")}) USING (attribute) GROUP BY attribute, value"""

FEATURE_DRIFT_BY_MONTH = f"""
WITH {features()},
    dated AS (
        SELECT date_trunc('month', review_date)::DATE AS review_month, facts, label
        FROM features WHERE review_date IS NOT NULL),
    rated AS ({attribute_gains_sql("dated", "review_month")}),
    held AS (
        SELECT review_month AS held_in, attribute, value, count(*) AS n
        FROM (SELECT review_month, unnest(facts, recursive := true) FROM dated) GROUP BY ALL),
    compared AS (
        SELECT review_month, attribute, n_rows, gain, value,
            sum(if(held_in = review_month, n, 0)) AS n_now, sum(if(held_in < review_month, n, 0)) AS n_before
        FROM rated JOIN held USING (attribute)
        WHERE held_in BETWEEN review_month - INTERVAL 12 MONTH AND review_month GROUP BY ALL),
    shifts AS (
        SELECT *, abs(n_now / n_rows - n_before / nullif(sum(n_before) OVER (PARTITION BY review_month, attribute), 0))
            AS shift
        FROM compared)
SELECT review_month, attribute, n_rows, {snap_to_zero("max(gain)")} AS gain, {snap_to_zero("sum(shift) / 2")} AS drift
FROM shifts GROUP BY review_month, attribute, n_rows"""
