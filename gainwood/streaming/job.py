"""Shared setup for streaming jobs: checkpoint and output locations, triggers and query startup."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Number of its own most recent versions that a running job retains in tables it replaces on every batch.
RETAINED_BATCHES = 50
# State store settings for per-review state, which must be able to exceed the executor heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With fallocate enabled, every state partition preallocates megabytes of local disk regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamJob:
    """A streaming job that stores its checkpoint and output in one directory and resumes from it on restart.

    Without an ``interval``, it processes all available input and stops. With one, such as
    ``"1 minute"``, it keeps running. Jobs use no watermark, so late data is never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = str(folder)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _start(
        self, writer: DataStreamWriter, settings: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        # A query copies the session config on start, so the original values can be restored immediately.
        with _temporary_spark_conf(self.spark, settings or {}):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**self._trigger)
                .start()
            )


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
