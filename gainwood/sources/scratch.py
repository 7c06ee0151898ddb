"""Temporary tables that survive executor loss and are deleted when the step using them ends."""

from pyspark.sql import DataFrame, SparkSession

from gainwood.sources.folders import HadoopFolder
from gainwood.sources.workspace import resolve_work_dir


class Scratch:
    """Context manager for a temporary directory under the checkpoint directory, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = HadoopFolder(spark, resolve_work_dir(spark, "scratch"))
        self._n_tables = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove("")

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back to truncate its lineage."""
        self._n_tables += 1
        path = f"{self._folder.path}/{self._n_tables}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
