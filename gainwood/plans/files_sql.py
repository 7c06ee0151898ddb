"""DuckDB reference queries for the review file jobs."""

from gainwood.plans.common_sql import (
    PARSED_LINES_CTES,
    TREE_EVALUATION_CTES,
    features,
    parse_integer,
)

HELPFULNESS_FROM_FILES = f"""
WITH RECURSIVE {PARSED_LINES_CTES}, {features("records")},
    trees(tree, threshold) AS (VALUES (0, 10000), (1, 100)),
    training AS (SELECT unnest([0, 1]) AS tree, facts, label FROM features WHERE is_train),
    testing AS (SELECT unnest([0, 1]) AS tree, facts, label FROM features WHERE NOT is_train),
    {TREE_EVALUATION_CTES}
SELECT threshold, (SELECT count(*) FROM lines WHERE role = 'malformed') AS n_malformed,
    n_train, n_test, n_nodes, n_correct, accuracy_pct
FROM outcomes"""

INGEST_REVIEW_FILES = f"""
WITH {PARSED_LINES_CTES}, {features("records")}
SELECT file_name, review_id, product_category, star_bucket, helpful, vine, verified_purchase, body_bucket
FROM features"""

VALIDATE_REVIEW_FILES = f"""
WITH {PARSED_LINES_CTES}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (role = 'header') AS n_headers,
    count(*) FILTER (role = 'malformed') AS n_malformed,
    count(*) FILTER (role = 'record') AS n_records,
    min(line_no) FILTER (role = 'malformed') AS first_malformed_line,
    count(*) FILTER (role = 'record' AND {parse_integer("fields[8]")} IS NULL) AS n_bad_stars,
    count(*) FILTER (role = 'record' AND {parse_integer("fields[9]")} + {parse_integer("fields[10]")} IS NULL) AS n_bad_votes,
    n_malformed = 0 AS passes_strict
FROM lines GROUP BY file_name"""

SCAN_TEXT = "SELECT file_name, line FROM review_lines"

DROP_HEADER = (
    f"WITH {PARSED_LINES_CTES} SELECT file_name, line FROM lines WHERE role != 'header'"
)

EXTRACT_FIELDS = f"WITH {PARSED_LINES_CTES} SELECT * EXCLUDE (file_name, product_category) FROM records"
