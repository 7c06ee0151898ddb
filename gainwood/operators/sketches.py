"""Histograms and sketches for profiling columns before using them as attributes.

Each Spark task aggregates its own partition. Sketches are merged in two stages, first within shards
of partitions, so no single task has to merge a sketch from every input partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gainwood.functions.sql import literal, literal_array, quote
from gainwood.operators.frames import extend, unpivot_as_text, summarize

_SHARD = "pmod(spark_partition_id(), 256)"
# 2**15 registers give HyperLogLog a standard error below 0.6%.
_LOG_REGISTERS = 15


def quantiles(
    df: DataFrame, value_col: str, by: Sequence[str], pcts: Sequence[int]
) -> DataFrame:
    """Return the nearest-rank percentile for each group and ``pct``, along with the group's ``n_rows``.

    Percentiles are computed from a histogram, so the column should hold small integers such as lengths.
    The result is exact, and the window processes one row per distinct value regardless of group size.
    """
    partition_clause = f"PARTITION BY {', '.join(map(quote, by))}" if by else ""
    histogram = extend(
        summarize(df, [*by, value_col], _n="count(*)"),
        _up_to=f"sum(_n) OVER ({partition_clause} ORDER BY {quote(value_col)})",
        n_rows=f"sum(_n) OVER ({partition_clause})",
    )
    bin_contains_pct = (
        "100 * (_up_to - _n) < _pct * n_rows AND _pct * n_rows <= 100 * _up_to"
    )
    pct_sql = f"explode(filter({literal_array(pcts, 'INT')}, _pct -> {bin_contains_pct})) AS pct"
    return histogram.selectExpr("* EXCEPT (_n, _up_to)", pct_sql)


def distinct_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count non-null rows (``n_filled``) and estimate distinct values (``approx_values``) per group and ``attribute``."""
    id_cols = [*map(quote, by), "_shard"]
    # Hash to give all columns a common type and to count empty strings, which the sketch would otherwise skip.
    hash_exprs = (
        f"IF({quote(name)} IS NULL, NULL, xxhash64({quote(name)})) AS {quote(name)}"
        for name in columns
    )
    unpivoted_df = (
        extend(df, _shard=_SHARD)
        .selectExpr(*id_cols, *hash_exprs)
        .unpivot(id_cols, None, "attribute", "_hash")
    )
    shard_sketches = summarize(
        unpivoted_df,
        [*by, "attribute", "_shard"],
        n_filled="count(_hash)",
        _sketch=f"hll_sketch_agg(_hash, {_LOG_REGISTERS})",
    )
    return summarize(
        shard_sketches,
        [*by, "attribute"],
        n_filled="sum(n_filled)",
        approx_values="hll_sketch_estimate(hll_union_agg(_sketch))",
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return non-null values found in at least ``min_support`` of the rows, as strings, with their ``approx_rows``.

    There are no false negatives, and no value with support below ``min_support / 2`` is returned.
    The error in each count is at most ``min_support / 10`` of the total row count.
    """
    n_tracked = math.ceil(30 / min_support)
    n_candidates = math.ceil(2 / min_support)
    unpivoted_df = unpivot_as_text(extend(df, _shard=_SHARD), columns, keep=["_shard"])
    shard_sketches = summarize(
        unpivoted_df,
        ["attribute", "_shard"],
        n_rows="count(*)",
        _sketch=f"approx_top_k_accumulate(value, {n_tracked})",
    )
    merged_sketches = summarize(
        shard_sketches,
        ["attribute"],
        n_rows="sum(n_rows)",
        _sketch=f"approx_top_k_combine(_sketch, {n_tracked})",
    )
    candidates = merged_sketches.selectExpr(
        "attribute",
        "n_rows",
        f"inline(approx_top_k_estimate(_sketch, {n_candidates})) AS (value, approx_rows)",
    )
    return candidates.filter(
        f"value IS NOT NULL AND approx_rows >= {literal(0.75 * min_support)} * n_rows"
    ).drop("n_rows")
