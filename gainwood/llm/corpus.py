"""Stable row IDs, so that operators work on narrow tables and only read the text to apply their results."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    getbit,
    shiftright,
    struct,
    xxhash64,
)

from gainwood.sources.workspace import materialize_rows

# Each bitmask row is three integers and covers 64 rows, so this is under 100 MB for at least 64 million documents.
MAX_BROADCAST_MASKS = 1_000_000


def row_location(scan_df: DataFrame) -> Column:
    """Return each row's location in a Parquet scan: its ``file`` path hash and its row ``index`` in that file."""
    metadata = scan_df.metadataColumn("_metadata")
    return struct(
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("index"),
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with a ``row_id`` that is stable across reads and task retries.

    Unlike ``doc_id``, it is unique and never null, so joins on it have no hot keys.
    """

    rows: DataFrame
    key: str

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Create a corpus keyed by Parquet row location. Other inputs are first materialized in the shared folder."""
        if not _is_parquet_scan(docs):
            positional_names = (f"c{index}" for index in range(len(docs.columns)))
            docs = materialize_rows(docs.toDF(*positional_names)).toDF(*docs.columns)
        key = "_row"
        while key in map(str.lower, docs.columns):
            key += "_"
        return cls(docs.select("*", row_location(docs).alias(key)), key)

    @property
    def docs(self) -> DataFrame:
        """The documents with only their original columns."""
        return self.rows.drop(self.key)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``row_id`` and the given columns or SQL expressions."""
        exprs = (
            expr(column) if isinstance(column, str) else column for column in columns
        )
        return self.rows.select(col(self.key).alias("row_id"), *exprs)

    def attach(self, results_df: DataFrame) -> DataFrame:
        """Inner join the documents to a narrow table on ``row_id``, adding or replacing its other columns."""
        results_df = results_df.withColumnRenamed("row_id", self.key)
        rows_df = self.rows.drop(
            *(name for name in results_df.columns if name != self.key)
        )
        return rows_df.join(results_df.hint("shuffle_hash"), self.key).drop(self.key)

    def only(self, row_ids_df: DataFrame) -> "Corpus":
        """Filter to the rows whose ``row_id`` is in ``row_ids_df``."""
        return self.split(row_ids_df)[0]

    def split(self, row_ids_df: DataFrame) -> tuple["Corpus", "Corpus"]:
        """Split into the rows whose ``row_id`` is in ``row_ids_df`` and the remaining rows.

        The IDs are packed into bitmasks. If there are few enough to broadcast, no text is shuffled.
        """
        masks = materialize_rows(
            row_ids_df.groupBy("row_id.file", expr("row_id.index div 64 AS word")).agg(
                expr("bit_or(shiftleft(1L, CAST(row_id.index % 64 AS INT))) AS bits")
            )
        )
        if masks.count() <= MAX_BROADCAST_MASKS:
            masks = broadcast(masks)
        file = col(self.key)["file"]
        index = col(self.key)["index"]
        join_cond = [
            file == masks.file,
            shiftright(index, 6) == masks.word,
            getbit(masks.bits, index % 64) == 1,
        ]
        matched, unmatched = (
            Corpus(self.rows.join(masks, join_cond, how), self.key)
            for how in ("semi", "anti")
        )
        return matched, unmatched


def _is_parquet_scan(df: DataFrame) -> bool:
    """Check that the plan scans distinct Parquet paths, with only deterministic filters and projections."""
    plan = df._jdf.queryExecution().analyzed()
    if not plan.deterministic():
        return False
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    paths = plan.relation().location().rootPaths()
    return paths.distinct().size() == paths.size()
