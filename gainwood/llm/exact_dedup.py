"""Exact deduplication of an append-only Parquet table using stateful streaming."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from gainwood.llm.corpus import Corpus, row_location
from gainwood.operators.frames import extend, summarize
from gainwood.operators.joins import salted_lookup_join
from gainwood.sources.scratch import Scratch
from gainwood.sources.versioned import VersionedTable
from gainwood.streaming.job import LARGE_STATE_CONF, StreamJob

# Number of hash buckets for source files. Bounds the size of the IN list used for file pruning in each batch.
FILE_GROUPS = 2**16

_DOCUMENTS = "doc_id BIGINT, text STRING"
_LOCATOR = "STRUCT<file: BIGINT, index: BIGINT>"
_LEDGER = f"row_id {_LOCATOR}, doc_id BIGINT, digest BINARY, anchor {_LOCATOR}, first_id BIGINT, variant STRING"
_TEXT = "coalesce(text, '')"


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


class ExactDedup(StreamJob):
    """Streaming job that deduplicates byte-identical texts in an append-only Parquet table.

    State is stored in RocksDB and never expires. For each digest it holds the ``doc_id`` and
    locator (file and row index) of the first occurrence, called the *anchor*, but not its text. When
    a later row has the same digest, both texts are fetched by locator and compared in full. A text
    that differs from its anchor's is a hash collision and is grouped by its full content. Duplicates
    are aggregated map-side before the state update and before their texts are shuffled, so large
    duplicate groups do not cause data skew.

    Null text is treated as an empty string; no other normalisation is applied. Each duplicate group
    keeps the row with the largest ``doc_id``, with nulls ordered lowest. Exactly one row is kept in
    case of a tie. Long texts are not truncated, other columns are ignored, and empty input produces
    an empty result. Source files must not be moved or deleted once processed; a batch fails if an
    anchor cannot be found.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        interval: str | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(spark, folder, interval)
        self._source = str(source).rstrip("/")
        self._digest = digest
        self._ledger = VersionedTable(spark, f"{self.folder}/ledger", _LEDGER)

    def start(self, files_per_batch: int | None = None) -> StreamingQuery:
        """Start a streaming query over the source files added since the last run in this job folder."""
        reader = self.spark.readStream.schema(_DOCUMENTS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern to support single-file paths, which the streaming file source otherwise rejects.
        parent, separator, name = self._source.rpartition("/")
        source_df = reader.parquet(f"{parent}{separator}{{{name}}}")
        hashed_df = source_df.select(
            self._digest(expr(_TEXT)).alias("digest"),
            "doc_id",
            row_location(source_df).alias("row_id"),
        )
        timestamped_df = extend(hashed_df, arrived="current_timestamp()")
        state_df = summarize(
            timestamped_df, ["digest"], first="min(struct(arrived, doc_id, row_id))"
        )
        writer = hashed_df.unionByName(
            state_df, allowMissingColumns=True
        ).writeStream.outputMode("update")
        return self._start(writer.foreachBatch(self._record), LARGE_STATE_CONF)

    def ledger(self) -> DataFrame:
        """Return all processed rows with their ``row_id`` locator, ``doc_id``, ``digest`` and ``anchor``.

        ``first_id`` is the anchor's ``doc_id``. ``variant`` holds the row's text if it differs from
        the anchor's (a hash collision), and is null otherwise.
        """
        return self._ledger.read_all()

    def verdicts(self) -> DataFrame:
        """Return each ledger row with its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag."""
        ledger_df = extend(self.ledger(), content="struct(anchor, variant)")
        groups_df = summarize(
            ledger_df,
            ["content"],
            keeper="max(struct(doc_id, row_id))",
            group_size="count(*)",
        )
        joined_df = salted_lookup_join(
            ledger_df, groups_df.filter("group_size > 1"), "content", "row_id"
        )
        return extend(
            joined_df,
            keep_id="IF(keeper IS NULL, doc_id, keeper.doc_id)",
            group_size="coalesce(group_size, 1)",
            kept="keeper IS NULL OR keeper.row_id = row_id",
        ).drop("content", "keeper")

    def unique(self) -> DataFrame:
        """Return the deduplicated source rows with all their original columns."""
        return (
            Corpus.of(self.spark.read.parquet(self._source))
            .only(self.verdicts().filter("kept"))
            .docs
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            batch_df = scratch.store(batch_df)
            anchors_df = batch_df.filter("first IS NOT NULL").selectExpr(
                "digest", "first.row_id AS anchor", "first.doc_id AS first_id"
            )
            new_rows_df = batch_df.filter("first IS NULL").select(
                "row_id", "doc_id", "digest"
            )
            joined_df = scratch.store(
                salted_lookup_join(new_rows_df, anchors_df, "digest", "row_id")
            )
            self._ledger.publish(self._compare(joined_df, scratch), batch_id)

    def _compare(self, rows: DataFrame, scratch: Scratch) -> DataFrame:
        """Detect hash collisions and add a ``variant`` column with any text that differs from its anchor's.

        Identical texts have the same digest, so a row's text can only match its own anchor. Duplicate
        candidates can therefore be joined to anchors on the full text, which shuffles each text once.
        """
        candidates_df = rows.filter("row_id != anchor")
        anchor_ids_df = candidates_df.selectExpr("anchor AS row_id")
        texts_df = scratch.store(
            self._fetch(
                candidates_df.selectExpr("explode(array(row_id, anchor)) AS row_id")
            )
        )
        anchor_texts_df, candidate_texts_df = (
            subset.rows for subset in Corpus(texts_df, "row_id").split(anchor_ids_df)
        )
        if anchor_texts_df.count() < anchor_ids_df.distinct().count():
            raise FileNotFoundError(
                "a file that the state refers to has left the source"
            )
        collisions_df = scratch.store(
            candidate_texts_df.select("text")
            .distinct()
            .join(anchor_texts_df, "text", "anti")
        )
        if collisions_df.isEmpty():
            return extend(rows, variant="CAST(NULL AS STRING)")
        flagged_df = salted_lookup_join(
            candidate_texts_df, extend(collisions_df, variant="text"), "text", "row_id"
        )
        return rows.join(flagged_df.select("row_id", "variant"), "row_id", "left")

    def _fetch(self, locators_df: DataFrame) -> DataFrame:
        """Read the texts at the given locators, scanning only the file buckets that contain them."""
        file_buckets = [
            bucket
            for (bucket,) in locators_df.select(pmod("row_id.file", FILE_GROUPS))
            .distinct()
            .collect()
        ]
        source_df = locators_df.sparkSession.read.schema(_DOCUMENTS).parquet(
            self._source
        )
        pruned_df = source_df.filter(
            pmod(row_location(source_df)["file"], FILE_GROUPS).isin(file_buckets)
        )
        return Corpus.of(pruned_df).only(locators_df).select(f"{_TEXT} AS text")
