"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from gainwood.sources.workspace import materialize_rows


def prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` within each group. ``order_by`` must have no ties.

    Rows are range-partitioned evenly regardless of group size. Each partition computes a local running
    sum and adds the totals of the preceding partitions. ``df`` is read twice, so keep it narrow.
    """
    partitioned = materialize_rows(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", struct(*by, spark_partition_id().alias("_id"))
        )
    )
    offset_window = Window.partitionBy(
        *(col("_range")[column] for column in by)
    ).orderBy("_range._id")
    local_window = Window.partitionBy("_range").orderBy(*order_by)
    totals = partitioned.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_range", _sum_preceding(col("_total"), offset_window).alias("_offset")
    )
    summed = partitioned.join(offsets, "_range").withColumn(
        output_col, col("_offset") + _sum_preceding(value, local_window)
    )
    return summed.drop("_range", "_offset")


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based row number as ``output_col``. ``order_by`` must have no ties."""
    return prefix_sum(df, output_col, lit(1), order_by)


def _sum_preceding(value: Column, window: Window) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
