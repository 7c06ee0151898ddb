"""DuckDB reference query for the only profiling job with an exact result."""

from gainwood.plans.common_sql import features

APPROX_BODY_QUANTILES = f"""
WITH {features()}
SELECT product_category, pct, len(lengths) AS n_rows, lengths[(pct * len(lengths) + 99) // 100] AS body_length
FROM (SELECT product_category, list_sort(list(body_length)) AS lengths, unnest([10, 25, 50, 75, 90, 99]) AS pct
      FROM features GROUP BY product_category)"""
