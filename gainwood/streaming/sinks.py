"""Streaming jobs that append each batch to a table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gainwood.operators.features import HELPFUL, featurize_unvoted
from gainwood.operators.frames import extend, summarize
from gainwood.operators.ingestion import DESTINATION, route_lines
from gainwood.operators.model import TreeModel
from gainwood.sources.review_files import drop_header
from gainwood.sources.versioned import VersionedTable
from gainwood.streaming.job import LARGE_STATE_CONF, StreamJob


class FileIngestion(StreamJob):
    """Parses incoming review files into feature rows and quarantines malformed lines."""

    SCHEMA = (
        "file_name STRING, review_id STRING, product_category STRING, star_bucket INT, helpful BOOLEAN, "
        f"vine BOOLEAN, verified_purchase BOOLEAN, body_bucket INT, line STRING, {DESTINATION} STRING"
    )

    def start(self, lines: DataFrame, header: str | None) -> StreamingQuery:
        """Start the query on a stream of lines. The header must be passed in, as file order is not guaranteed."""
        writer = route_lines(drop_header(lines, header)).writeStream.partitionBy(
            DESTINATION
        )
        return self._start(
            writer.format("parquet").option("path", f"{self.folder}/ingested")
        )

    def read(self) -> DataFrame:
        """Return the lines routed so far, as input to ``feature_rows``, ``quarantined_lines`` and ``count_by_file``."""
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/ingested")


class LiveScoring(StreamJob):
    """Predicts the helpfulness of each submitted review once, dropping duplicates no matter how late they arrive."""

    SCHEMA = "review_id BIGINT, submitted_day DATE, node_id BIGINT, prediction BOOLEAN"

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self._predictions = VersionedTable(
            spark, f"{self.folder}/predictions", self.SCHEMA
        )

    def start(self, new_reviews: DataFrame, model: TreeModel) -> StreamingQuery:
        """Start the query on a stream of submitted reviews."""
        features = featurize_unvoted(
            new_reviews, ["review_id", "to_date(submitted_at) AS submitted_day"]
        )
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. The batch timestamp
        # is stable across retries, so a review is new if its first_seen equals that timestamp.
        timestamped = extend(features, first_seen="current_timestamp()")
        deduped = summarize(
            timestamped,
            ["review_id"],
            **{name: f"min({name})" for name in timestamped.columns[1:]},
        )
        scored = model.predict(
            deduped.filter("first_seen = current_timestamp()"), HELPFUL
        )
        writer = scored.select(
            "review_id", "submitted_day", "node_id", "prediction"
        ).writeStream.outputMode("update")
        return self._start(
            writer.foreachBatch(self._predictions.publish), LARGE_STATE_CONF
        )

    def read(self) -> DataFrame:
        """Return all predictions written so far."""
        return self._predictions.read_all()
