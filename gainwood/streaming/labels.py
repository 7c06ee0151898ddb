"""Streaming jobs over vote totals: the latest label per review, and live prediction accuracy against the votes.

Updates can be duplicated and arrive out of order. Both jobs aggregate a review's votes with min and max,
which are idempotent and order-independent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gainwood.functions.information import percentage
from gainwood.operators.features import HELPFUL, featurize_unvoted
from gainwood.operators.frames import extend, replicate_rows, summarize
from gainwood.operators.model import TreeModel
from gainwood.operators.upkeep import VOTE_TYPE, as_votes
from gainwood.sources.versioned import MergeOnReadTable
from gainwood.streaming.job import LARGE_STATE_CONF, StreamJob

_JOIN_STATE_CONF = LARGE_STATE_CONF | {
    # Store both sides of a join in one RocksDB instance per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Avoid a key lookup before every write, which is only needed to report ``numRowsTotal`` in query progress.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LatestLabels(StreamJob):
    """Maintains a table with the earliest and latest label of each review in the vote stream."""

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self._labels = MergeOnReadTable(
            spark,
            f"{self.folder}/labels",
            f"review_id BIGINT, earliest {VOTE_TYPE}, latest {VOTE_TYPE}",
            merge=lambda df: summarize(
                df, ["review_id"], earliest="min(earliest)", latest="max(latest)"
            ),
        )

    def start(self, updates: DataFrame) -> StreamingQuery:
        """Start the query on a stream of vote updates."""
        votes = as_votes(updates).selectExpr(
            "review_id", "vote AS earliest", "vote AS latest"
        )
        return self._start(votes.writeStream.foreachBatch(self._labels.add))

    def read(self) -> DataFrame:
        """Return each review's latest ``update_id``, that update's ``helpful`` label, and ``first_helpful``."""
        return self._labels.read().selectExpr(
            "review_id",
            "latest.update_id",
            "latest.helpful",
            "earliest.helpful AS first_helpful",
        )


class FeedbackAccuracy(StreamJob):
    """Joins each submitted review's prediction to its latest vote update within ``feedback_days``.

    Both streams are buffered in stream-stream join state, which is never evicted because either can be
    arbitrarily late. Each row is written to state once and looked up by key, so the cost of a batch does
    not grow over time. The join key is salted so that a popular review does not skew a single task:
    its updates are spread over ``num_salts`` keys, and the review is replicated to each of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        feedback_days: int = 14,
        num_salts: int = 8,
    ):
        super().__init__(spark, folder, interval)
        self._in_time = f"vote.updated_at BETWEEN submitted_at AND submitted_at + INTERVAL {feedback_days} DAYS"
        self._salts = num_salts
        self._reviews = MergeOnReadTable(
            spark,
            f"{self.folder}/reviews",
            "review_id BIGINT, submitted_at TIMESTAMP_NTZ, scored STRUCT<batch_id BIGINT, prediction BOOLEAN>, "
            f"vote {VOTE_TYPE}",
            merge=self._one_per_review,
        )

    def start(
        self, new_reviews: DataFrame, updates: DataFrame, model: TreeModel
    ) -> StreamingQuery:
        """Start the query on a stream of submitted reviews and a stream of vote updates."""
        scored = model.predict(
            featurize_unvoted(new_reviews, ["review_id", "submitted_at"]), HELPFUL
        )
        deduped = new_reviews.select("review_id", "submitted_at").dropDuplicates(
            ["review_id"]
        )
        votes = extend(
            as_votes(updates),
            salt=f"int(pmod(xxhash64(vote.update_id), {self._salts}))",
        )
        matched = votes.join(
            replicate_rows(deduped, "salt", range(self._salts)), ["review_id", "salt"]
        ).filter(self._in_time)
        events = scored.select("review_id", "submitted_at", "prediction").unionByName(
            matched, allowMissingColumns=True
        )
        return self._start(
            events.writeStream.foreachBatch(self._record), _JOIN_STATE_CONF
        )

    def read(self) -> DataFrame:
        """Return review, feedback and correct-prediction counts, plus accuracy, per ``submitted_day``."""
        daily_counts = summarize(
            extend(self._reviews.read(), submitted_day="to_date(submitted_at)"),
            ["submitted_day"],
            n_reviews="count(*)",
            n_judged="count(vote)",
            n_correct="count_if(scored.prediction = vote.helpful)",
        )
        return extend(daily_counts, accuracy_pct=percentage("n_correct", "n_judged"))

    def _record(self, events: DataFrame, batch_id: int) -> None:
        scored_sql = f"IF(vote IS NULL, struct({batch_id}L AS batch_id, prediction), NULL) AS scored"
        self._reviews.add(
            events.selectExpr("review_id", "submitted_at", scored_sql, "vote"), batch_id
        )

    @staticmethod
    def _one_per_review(df: DataFrame) -> DataFrame:
        # Keep the earliest prediction, even if the review is redelivered after the model changes.
        return summarize(
            df,
            ["review_id"],
            submitted_at="max(submitted_at)",
            scored="min(scored)",
            vote="max(vote)",
        )
