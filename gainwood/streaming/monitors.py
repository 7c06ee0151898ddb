"""Streaming jobs that maintain running counts of labelled reviews and publish a report after each batch.

The counts are stored in a small table with one version per batch. Its size does not grow with the number
of reviews, so earlier rows are never reprocessed and late data is simply reflected in the next report.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gainwood.functions.nodes import DEFAULT_THRESHOLD
from gainwood.operators.counts import count_cells
from gainwood.operators.evaluation import accuracy
from gainwood.operators.features import HELPFUL, HELPFULNESS, featurize
from gainwood.operators.frames import extend, replicate_rows, summarize
from gainwood.operators.gain import gain_from_cells
from gainwood.operators.model import TreeModel
from gainwood.operators.small_trees import grow_trees
from gainwood.sources.review_files import MODEL_FIELDS
from gainwood.sources.versioned import VersionedTable
from gainwood.streaming.job import RETAINED_BATCHES, StreamJob


class Monitor(StreamJob, ABC):
    """Base class that publishes a report per batch to the ``reports`` table, using the batch ID as the version."""

    # Review columns that the monitor reads.
    COLUMNS = tuple(name for name in MODEL_FIELDS if name != "review_id")

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self.reports = VersionedTable(
            spark, f"{self.folder}/reports", keep=RETAINED_BATCHES
        )

    def start(self, reviews: DataFrame) -> StreamingQuery:
        """Start the query on a stream of reviews with votes."""
        totals = VersionedTable(
            self.spark,
            f"{self.folder}/counts",
            self._count(reviews).schema,
            keep=RETAINED_BATCHES,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts = self._count(batch_df)
            if prev_version := totals.latest(before=batch_id):
                counts = summarize(
                    counts.union(totals.read(prev_version)),
                    counts.drop("n").columns,
                    n="sum(n)",
                )
            self.reports.publish(
                self._report(totals.publish(counts, batch_id)), batch_id
            )

        return self._start(reviews.writeStream.foreachBatch(process_batch))

    @abstractmethod
    def _count(self, reviews: DataFrame) -> DataFrame:
        """Return the number of reviews per group in column ``n``."""

    @abstractmethod
    def _report(self, counts: DataFrame) -> DataFrame:
        """Build the report from the cumulative counts."""


class GainMonitor(Monitor):
    """Reports the information gain of each attribute per marketplace."""

    COLUMNS = (*Monitor.COLUMNS, "marketplace")

    def _count(self, reviews: DataFrame) -> DataFrame:
        return summarize(
            featurize(reviews, ["marketplace"]),
            ["marketplace", *HELPFULNESS.columns],
            n="count(*)",
        )

    def _report(self, counts: DataFrame) -> DataFrame:
        cells = count_cells(counts, HELPFULNESS, ["marketplace"], weight="n")
        gains = gain_from_cells(cells, HELPFULNESS, ["marketplace"])
        return gains.select("marketplace", "attribute", "n_rows", "entropy", "gain")


class TreeRefresh(Monitor):
    """Retrains the helpfulness tree on the cumulative review counts and reports its node table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        threshold: int = DEFAULT_THRESHOLD,
    ):
        super().__init__(spark, folder, interval)
        self._threshold = threshold

    def _count(self, reviews: DataFrame) -> DataFrame:
        return summarize(featurize(reviews), HELPFULNESS.columns, n="count(*)")

    def _report(self, counts: DataFrame) -> DataFrame:
        return grow_trees(
            count_cells(counts, HELPFULNESS, weight="n"), HELPFULNESS, self._threshold
        ).drop("cells")


class AccuracyMonitor(Monitor):
    """Reports model accuracy over sliding windows of ``weeks`` weeks, with a new window starting every Monday."""

    COLUMNS = (*Monitor.COLUMNS, "review_date")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: TreeModel,
        interval: str | None = None,
        weeks: int = 4,
    ):
        super().__init__(spark, folder, interval)
        self._model = model
        self._weeks = weeks

    def _count(self, reviews: DataFrame) -> DataFrame:
        # Pre-aggregate by week so that each review is processed once rather than once per sliding window.
        features = featurize(
            reviews.filter("review_date IS NOT NULL"),
            ["trunc(review_date, 'week') AS monday"],
        )
        return summarize(
            self._model.predict(features, HELPFUL),
            ["monday", "prediction", "is_correct"],
            n="count(*)",
        )

    def _report(self, counts: DataFrame) -> DataFrame:
        windows = replicate_rows(counts, "weeks_back", range(self._weeks))
        windows = extend(windows, window_start="date_sub(monday, 7 * weeks_back)")
        return accuracy(windows, ["window_start"], weight="n")
