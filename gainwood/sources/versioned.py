"""Versioned Parquet tables that can be replaced safely because existing data is never overwritten."""

import re
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gainwood.sources.folders import HadoopFolder

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d{12})-[0-9a-f]{32}")


class Version(NamedTuple):
    """A committed table version. Its path is a regular Parquet directory."""

    number: int
    path: str


class VersionedTable:
    """A table that writes each version to a new directory, committed by Spark's ``_SUCCESS`` marker.

    Readers see the latest committed version, so partial writes are invisible and rerunning a job
    replaces its rows instead of appending to them. Only one writer at a time is supported.

    Streams write one version per batch. If ``keep`` is set, this instance retains only that many of the
    most recent versions it wrote. It never deletes versions written by other instances.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        keep: int | None = None,
    ):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._schema = schema
        self._keep = keep
        self._written = deque()

    def history(self, before: int | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally limited to version numbers below ``before``."""
        for name in reversed(self._folder.names()):
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            if (
                match
                and (before is None or int(match[1]) < before)
                and self._folder.exists(f"{name}/_SUCCESS")
            ):
                before = int(match[1])
                yield Version(before, f"{self._folder.path}/{name}")

    def latest(self, before: int | None = None) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.history(before), None)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. With an explicit schema, an unwritten table reads as empty."""
        version = version or self.latest()
        if self._schema:
            return self._spark.read.schema(self._schema).parquet(
                *([version.path] if version else [])
            )
        if version is None:
            raise FileNotFoundError(f"{self._folder.path} holds no complete version")
        return self._spark.read.parquet(version.path)

    def read_all(self) -> DataFrame:
        """Read the union of all versions, for tables with incremental versions. Requires an explicit schema."""
        return self._spark.read.schema(self._schema).parquet(
            *(version.path for version in self.history())
        )

    def publish(
        self,
        df: DataFrame,
        version_number: int | None = None,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str | int] | None = None,
    ) -> DataFrame:
        """Write a version, defaulting to the next version number, and read it back.

        A version number may be republished with the same rows, for example when a stream replays a batch
        after a restart. It still counts as a single version.
        """
        if version_number is None:
            latest = self.latest()
            version_number = latest.number + 1 if latest else 0
        name = f"v{version_number:012d}-{uuid.uuid4().hex}"
        path = f"{self._folder.path}/{name}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**options or {}).parquet(
            path, partitionBy=list(partition_by) or None
        )
        self._schema = df.schema
        self._written.append(name)
        if self._keep and len(self._written) > self._keep:
            self._folder.remove(self._written.popleft())
        return self.read(Version(version_number, path))


class MergeOnReadTable:
    """A keyed table for streaming upserts, with write cost proportional to batch size rather than table size.

    Each batch is written as a separate set of files, and ``merge`` reduces the stored rows to one per
    key at read time. Every ``compact_every`` batches, the table is compacted into a full snapshot.
    ``merge`` must preserve the schema and must not depend on the order or grouping of its input rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 32,
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._compact_every = compact_every
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", schema, keep=3)
        self._changes = VersionedTable(
            spark, f"{path}/changes", schema, keep=3 * compact_every
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch. Replaying the same batch is idempotent."""
        if (batch_id + 1) % self._compact_every:
            self._changes.publish(self._merge(batch_df), batch_id)
        else:
            self._snapshots.publish(
                self._merge(self.unmerged(before=batch_id).unionByName(batch_df)),
                batch_id,
            )

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Read unmerged rows (at most ``compact_every`` per key), optionally only for batch IDs below ``before``."""
        snapshot = self._snapshots.latest(before)
        first_change_id = snapshot.number + 1 if snapshot else 0
        changes = list(
            takewhile(
                lambda change: change.number >= first_change_id,
                self._changes.history(before),
            )
        )
        if changes and len(changes) != changes[0].number - first_change_id + 1:
            raise FileNotFoundError(f"a batch before {changes[0].path} is missing")
        versions = [snapshot, *changes] if snapshot else changes
        return self._spark.read.schema(self._schema).parquet(
            *(version.path for version in versions)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merge(self.unmerged())
