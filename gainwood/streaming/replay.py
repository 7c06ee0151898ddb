"""Replay a stored table as a stream to backfill a streaming job from historical data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gainwood.sources.tables import read_table, table_path
from gainwood.sources.versioned import VersionedTable

DEFAULT_BATCHES = 3

# Small row groups let all cores read in parallel even when a batch has only a few files.
_COPY_OPTIONS = {
    "parquet.block.size": 2**22,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def files_per_batch(n_files: int, n_batches: int) -> int:
    """Return the batch size that yields ``n_batches`` even batches, or a few more if no size yields that many."""
    size = max(1, math.ceil(n_files / n_batches))
    return size if math.ceil(n_files / size) >= n_batches else max(1, size - 1)


def count_data_files(spark: SparkSession, path: str) -> int:
    """Count a table's data files without listing them in Python."""
    return spark.read.format("binaryFile").load(path).count()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    work_dir: str,
    n_batches: int = DEFAULT_BATCHES,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream the selected columns of a table, using its declared schema, in about ``n_batches`` batches.

    A batch contains at least one whole file. A table with enough files is read in place; otherwise,
    the selected columns are first copied once into smaller files under ``work_dir``.
    """
    df = read_table(spark, data_dir, table_name).select(*columns)
    path = table_path(data_dir, table_name)
    staging_table = VersionedTable(spark, f"{work_dir}/replay/{table_name}", df.schema)
    if staging_table.latest() is None and count_data_files(spark, path) < max(
        2, n_batches
    ):
        rows_per_file = math.ceil(df.count() / (2 * n_batches))
        staging_table.publish(
            df, options=_COPY_OPTIONS | {"maxRecordsPerFile": rows_per_file}
        )
    if staged_version := staging_table.latest():
        path = staged_version.path
    reader = spark.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", files_per_batch(count_data_files(spark, path), n_batches)
    ).parquet(path)
