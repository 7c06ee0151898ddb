"""Helpers for the shared directory that stores checkpoints and, by default, job output."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gainwood-"))
    return sc.getCheckpointDir()


def resolve_work_dir(
    spark: SparkSession, job_name: str, work_dir: str | None = None
) -> str:
    """Return ``work_dir`` if provided, otherwise a unique path for the job under the checkpoint directory."""
    return (
        str(work_dir)
        if work_dir
        else f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return frame.checkpoint()


def materialize_rows(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like ``materialize``, for DataFrames that scale with the input. Parquet is smaller and faster to reread."""
    path = resolve_work_dir(frame.sparkSession, "rows")
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
