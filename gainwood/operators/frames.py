"""General-purpose DataFrame helpers shared by the other operators."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gainwood.functions.sql import array, as_text, literal, quote


def extend(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased with the given names."""
    return [expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]


def summarize(df: DataFrame, by: Sequence[str], /, **aggregations: str) -> DataFrame:
    """Group by the given columns and compute aggregations, each given as a SQL expression."""
    return df.groupBy(*map(quote, by)).agg(*aliased_columns(**aggregations))


def replicate_rows(df: DataFrame, output_col: str, values: Sequence) -> DataFrame:
    """Replicate each row once per value in a short list, so one pass over the data covers every configuration."""
    return df.selectExpr(
        "*", f"explode({array(map(literal, values))}) AS {quote(output_col)}"
    )


def unpivot_as_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``attribute`` and string ``value``, preserving nulls."""
    id_cols = [quote(name) for name in keep]
    string_df = df.selectExpr(
        *id_cols, *(f"{as_text(name)} AS {quote(name)}" for name in columns)
    )
    return string_df.unpivot(id_cols, None, "attribute", "value")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism before expensive work, if most cores would otherwise be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def create_local_frame(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def collect_small(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows
