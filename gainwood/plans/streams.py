"""Streaming jobs that replay stored tables in micro-batches and return the final published output.

Each job resumes from its checkpoint when rerun with the same ``work_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from gainwood.functions.nodes import DEFAULT_THRESHOLD
from gainwood.operators.ingestion import count_by_file
from gainwood.plans.common import (
    HELPFULNESS_MODEL,
    format_helpfulness_nodes,
    restore_review_files,
    load_saved_model,
    verdict_task,
)
from gainwood.sources.workspace import resolve_work_dir
from gainwood.streaming.labels import FeedbackAccuracy, LatestLabels
from gainwood.streaming.monitors import (
    AccuracyMonitor,
    GainMonitor,
    Monitor,
    TreeRefresh,
)
from gainwood.streaming.online_tree import OnlineTree
from gainwood.streaming.replay import DEFAULT_BATCHES, files_per_batch, replay_table
from gainwood.streaming.sinks import FileIngestion, LiveScoring


def stream_ingest_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the raw files in micro-batches and count the stored rows and quarantined lines per file."""
    job = FileIngestion(spark, resolve_work_dir(spark, "stream_ingest_files", work_dir))
    files = restore_review_files(spark, data_dir, job.folder)
    max_files_per_trigger = files_per_batch(files.listing().count(), DEFAULT_BATCHES)
    job.start(files.watch(max_files_per_trigger), files.header()).awaitTermination()
    return count_by_file(job.read())


def stream_score_reviews(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_name: str = HELPFULNESS_MODEL,
) -> DataFrame:
    """Predict helpfulness for a stream of submitted reviews, once per review.

    Returns the stored predictions. Redelivered reviews are deduplicated no matter how late they arrive.
    """
    job = LiveScoring(spark, resolve_work_dir(spark, "stream_score_reviews", work_dir))
    new_reviews = replay_table(spark, data_dir, "new_reviews", job.folder)
    job.start(
        new_reviews, load_saved_model(spark, data_dir, model_name)
    ).awaitTermination()
    return job.read()


def stream_information_gain(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each attribute's information gain per marketplace as reviews stream in."""
    return _run_monitor(
        GainMonitor(
            spark, resolve_work_dir(spark, "stream_information_gain", work_dir)
        ),
        data_dir,
    )


def stream_accuracy_windows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_name: str = HELPFULNESS_MODEL,
) -> DataFrame:
    """Monitor a saved tree's accuracy over sliding four-week windows as reviews stream in.

    Returns one row per window, keyed by its start date (a Monday). A late-arriving review updates all
    four of its windows. Reviews without a date are excluded.
    """
    job_dir = resolve_work_dir(spark, "stream_accuracy_windows", work_dir)
    return _run_monitor(
        AccuracyMonitor(spark, job_dir, load_saved_model(spark, data_dir, model_name)),
        data_dir,
    )


def stream_tree_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Retrain the helpfulness tree on all reviews seen so far and publish it after each micro-batch.

    Splits may change between batches. Returns the final tree, which matches one trained on the full table.
    """
    monitor = TreeRefresh(
        spark,
        resolve_work_dir(spark, "stream_tree_refresh", work_dir),
        threshold=threshold,
    )
    return format_helpfulness_nodes(_run_monitor(monitor, data_dir))


def stream_latest_labels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each review's first and latest label from an out-of-order stream of vote totals.

    Updates are ordered by event time and then ID, so a stale update that arrives late never overwrites
    the latest label.
    """
    job = LatestLabels(spark, resolve_work_dir(spark, "stream_latest_labels", work_dir))
    job.start(
        replay_table(spark, data_dir, "vote_updates", job.folder)
    ).awaitTermination()
    return job.read()


def stream_feedback_accuracy(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_name: str = HELPFULNESS_MODEL,
) -> DataFrame:
    """Evaluate live predictions against votes from the following two weeks, per submission day.

    A review's label comes from its latest update in that window. Reviews without one are not evaluated.
    """
    job = FeedbackAccuracy(
        spark, resolve_work_dir(spark, "stream_feedback_accuracy", work_dir)
    )
    new_reviews = replay_table(spark, data_dir, "new_reviews", job.folder)
    updates = replay_table(spark, data_dir, "vote_updates", job.folder)
    job.start(
        new_reviews, updates, load_saved_model(spark, data_dir, model_name)
    ).awaitTermination()
    return job.read()


def stream_online_tree(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a verdict tree in a single pass over the traits and return its nodes with their split statistics.

    Unlike ``stream_tree_refresh``, this never revises a split and does not need a table of all value
    combinations.
    """
    job = OnlineTree(
        spark,
        resolve_work_dir(spark, "stream_online_tree", work_dir),
        verdict_task(spark, data_dir),
    )
    job.start(
        replay_table(spark, data_dir, "review_traits", job.folder)
    ).awaitTermination()
    return job.read().select(
        "path",
        "depth",
        "kind",
        "split_attribute",
        "gain",
        "prediction",
        "n_rows",
        "n_seen",
        "decision.*",
    )


def _run_monitor(monitor: Monitor, data_dir: str) -> DataFrame:
    reviews = replay_table(
        monitor.spark, data_dir, "reviews", monitor.folder, columns=monitor.COLUMNS
    )
    monitor.start(reviews).awaitTermination()
    return monitor.reports.read()
