"""Mergeable quantile sketches of non-negative values, stored as tables of counts per logarithmic bucket.

Implements DDSketch (Masson, Rim and Lee, 2019). Merging sums the counts, so it is order-independent,
supports map-side aggregation, and distributes a large group across its buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gainwood.functions.sql import literal
from gainwood.operators.frames import extend, summarize

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(rows: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return the value count ``n`` per group and ``bucket``. Zeros go in the null bucket; nulls are ignored."""
    bucket = f"IF({value_col} > 0, ceil(ln({value_col}) / {literal(math.log(_BUCKET_GROWTH_FACTOR))}), NULL)"
    return summarize(
        extend(rows.filter(f"{value_col} IS NOT NULL"), bucket=bucket),
        [*by, "bucket"],
        n="count(*)",
    )


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches from subgroups or separate loads into one sketch per group."""
    return summarize(sketches, [*by, "bucket"], n="sum(n)")


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], /, **quantiles: float
) -> DataFrame:
    """Return each group's count ``n`` and the requested discrete quantiles, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*by)
    cdf = sketches.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("bucket"))
            / F.sum("n").over(window),
            "value": expr(
                f"coalesce(pow({literal(_BUCKET_GROWTH_FACTOR)}, bucket) * {literal(1 - RELATIVE_ERROR)}, 0D)"
            ),
        }
    )
    quantile_exprs = {
        name: f"min(value) FILTER (WHERE reached >= {literal(q)})"
        for name, q in quantiles.items()
    }
    return summarize(cdf, by, n="sum(n)", **quantile_exprs)
