"""Streams resume after a stop without losing or repeating rows, and the online tree learns."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gainwood.operators.domains import clean_rows
from gainwood.operators.evaluation import accuracy
from gainwood.operators.ingestion import count_by_file
from gainwood.operators.model import TreeModel
from gainwood.operators.sampling import keyed_split
from gainwood.plans import streams, streams_sql, traits_sql
from gainwood.plans.common import load_saved_model, verdict_task
from gainwood.sources.review_files import ReviewFiles
from gainwood.sources.tables import SCHEMAS, read_table, table_path
from gainwood.streaming.labels import FeedbackAccuracy
from gainwood.streaming.monitors import GainMonitor, TreeRefresh
from gainwood.streaming.online_tree import OnlineTree
from gainwood.streaming.replay import files_per_batch
from gainwood.streaming.sinks import FileIngestion
from tests import made_up_tables
from tests.compare import assert_matches_sql, assert_rows, run_duckdb_query
from tests.made_up_tables import HEADER, make_review_line

FEEDS = ("reviews", "new_reviews", "vote_updates")


def delete_last_commit(work_dir: Path) -> None:
    """Leave the checkpoint as after a crash between writing a batch's output and recording the batch as done."""
    commits = work_dir / "checkpoint" / "commits"
    last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_score_reviews,
        streams.stream_information_gain,
        streams.stream_accuracy_windows,
        streams.stream_tree_refresh,
        streams.stream_latest_labels,
        streams.stream_feedback_accuracy,
    ],
)
def test_a_crashed_stream_repeats_its_batch_and_takes_up_new_rows(
    spark, data_dirs, tmp_path, job
):
    tables = made_up_tables.awkward()
    data_dir = made_up_tables.write(
        tmp_path, {name: rows for name, rows in tables.items() if name not in FEEDS}
    )

    def deliver(*parts: int) -> None:
        for name in FEEDS:
            feed = Path(table_path(data_dir, name))
            feed.mkdir(exist_ok=True)
            for part in parts:
                made_up_tables.write_rows(
                    feed / f"{part}.parquet", name, tables[name][part::4]
                )

    deliver(0, 1, 2)
    job(spark, data_dir, tmp_path / "work")
    delete_last_commit(tmp_path / "work")
    deliver(3)
    statement = getattr(streams_sql, job.__name__.upper())
    assert_matches_sql(
        job(spark, data_dir, tmp_path / "work"), statement, data_dirs["awkward"]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_files_that_arrive_in_waves_are_ingested_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = FileIngestion(spark, tmp_path / "work")
    inbox.mkdir()
    for wave in range(3):
        (inbox / f"wave {wave}.tsv").write_text(
            f"{HEADER}\n{make_review_line()}\n{make_review_line()}\ncut off\n"
        )
        job.start(ReviewFiles(spark, inbox).watch(), HEADER).awaitTermination()
        assert_rows(
            count_by_file(job.read()),
            [(f"wave {arrived}.tsv", 2, 0, 1) for arrived in range(wave + 1)],
        )
        delete_last_commit(tmp_path / "work")

    (inbox / "wave [3].tsv").write_text(f"{make_review_line()}\n")
    with pytest.raises(StreamingQueryException, match="wildcard"):
        job.start(ReviewFiles(spark, inbox).watch(), HEADER).awaitTermination()


@pytest.mark.parametrize("n_batches", [1, 3, 6])
def test_a_replay_has_no_fewer_batches_than_asked_for(n_batches):
    for n_files in range(n_batches, 200):
        assert (
            n_batches
            <= math.ceil(n_files / files_per_batch(n_files, n_batches))
            < 2 * n_batches
        )


def test_a_whole_tree_is_published_after_every_batch(spark, data_dirs, tmp_path):
    streams.stream_tree_refresh(spark, data_dirs["awkward"], tmp_path, threshold=50)
    reports = TreeRefresh(spark, tmp_path).reports
    sizes = []
    for version in reports.history():
        nodes = reports.read(version).collect()
        sizes.append(sum(node.n_rows for node in nodes if node.kind == "leaf"))
        assert sizes[-1] == next(
            node.n_rows for node in nodes if node.parent_id is None
        )
    assert len(sizes) == 3 and sizes[0] > sizes[1] > sizes[2]


def test_a_stream_with_an_interval_keeps_running(spark, data_dirs, tmp_path):
    reviews = made_up_tables.awkward()["reviews"]
    feed = tmp_path / "feed"
    feed.mkdir()
    monitor = GainMonitor(spark, tmp_path / "work", interval="100 milliseconds")
    running = monitor.start(
        spark.readStream.schema(SCHEMAS["reviews"]).parquet(str(feed))
    )
    try:
        for half in (0, 1):
            made_up_tables.write_rows(feed / "_unfinished", "reviews", reviews[half::2])
            (feed / "_unfinished").rename(feed / f"{half}.parquet")
            while (latest := monitor.reports.latest()) is None or latest.number < half:
                running.processAllAvailable()
    finally:
        running.stop()
    assert_matches_sql(
        monitor.reports.read(),
        streams_sql.STREAM_INFORMATION_GAIN,
        data_dirs["awkward"],
    )


def test_online_tree_never_takes_a_split_back_and_beats_the_majority(
    spark, data_dirs, tmp_path
):
    task = verdict_task(spark, data_dirs["sample"])
    sides = keyed_split(
        read_table(spark, data_dirs["sample"], "review_traits"), "review_id"
    )
    sides.filter("is_train").repartition(5).write.parquet(f"{tmp_path}/feed")
    feed = (
        spark.readStream.schema(sides.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/feed")
    )
    job = OnlineTree(spark, tmp_path / "work", task)
    job.start(feed).awaitTermination()
    nodes = job.read().collect()

    for version in job.versions.history():
        splits = (
            job.versions.read(version)
            .filter("kind = 'split'")
            .select("path", "split_attribute")
        )
        made_by_then = (
            node
            for node in nodes
            if node.kind == "split" and node.decision.batch_id <= version.number
        )
        assert_rows(
            splits, [(node.path, node.split_attribute) for node in made_by_then]
        )
    assert (
        sum(node.n_seen for node in nodes)
        == clean_rows(sides.filter("is_train"), task).count()
    )

    test = clean_rows(sides.filter("NOT is_train"), task)
    majority = max(row["count"] for row in test.groupBy("verdict").count().collect())
    assert (
        accuracy(TreeModel(job.read()).predict(test, task.target)).first().n_correct
        > 1.15 * majority
    )

    delete_last_commit(tmp_path / "work")
    job.start(feed).awaitTermination()
    assert_rows(job.read(), nodes)


def test_more_rows_grow_a_deeper_online_tree_within_three_points_of_the_batch_tree(
    spark, data_dirs, tmp_path
):
    task = verdict_task(spark, data_dirs["large"])
    sides = keyed_split(
        read_table(spark, data_dirs["large"], "review_traits"), "review_id"
    )
    sides.filter("is_train").write.parquet(table_path(tmp_path, "review_traits"))
    read_table(spark, data_dirs["large"], "trait_domains").write.parquet(
        table_path(tmp_path, "trait_domains")
    )
    online = streams.stream_online_tree(spark, str(tmp_path), tmp_path / "online")
    assert online.groupBy().max("depth").first()[0] > 6

    held_out = sides.filter(f"NOT is_train AND {task.target.is_declared_sql()}")
    scored = TreeModel(OnlineTree(spark, tmp_path / "online", task).read()).predict(
        held_out, task.target
    )
    *_, batch_pct = run_duckdb_query(
        traits_sql.CLASSIFY_TRAITS, data_dirs["large"]
    ).fetchall()[0]
    assert accuracy(scored).first().accuracy_pct > batch_pct - 3


def test_a_late_batch_of_feedback_costs_the_same_after_a_long_history(
    spark, data_dirs, tmp_path
):
    moment = datetime(2024, 1, 1)
    feeds = {name: tmp_path / name for name in ("new_reviews", "vote_updates")}
    job = FeedbackAccuracy(spark, tmp_path / "work")
    model = load_saved_model(spark, data_dirs["awkward"], "helpful_v6")

    def deliver(
        number: int, review_ids: Sequence[int], voted_ids: Sequence[int]
    ) -> tuple:
        reviews = [
            {"review_id": review_id, "submitted_at": moment} for review_id in review_ids
        ]
        votes = [
            {"update_id": number, "review_id": review_id, "updated_at": moment}
            for review_id in voted_ids
        ]
        for (name, feed), rows in zip(feeds.items(), (reviews, votes)):
            feed.mkdir(exist_ok=True)
            made_up_tables.write_rows(feed / f"{number}.parquet", name, rows)
        sources = (
            spark.readStream.schema(SCHEMAS[name]).parquet(str(feed))
            for name, feed in feeds.items()
        )
        running = job.start(*sources, model)
        running.awaitTermination()
        states = [state.customMetrics for state in running.lastProgress.stateOperators]
        stored = spark.read.parquet(f"{job.folder}/reviews/changes/v{number:012}-*")
        reads, writes = (
            sum(state[name] for state in states)
            for name in ("rocksdbGetCount", "rocksdbPutCount")
        )
        return reads, writes, stored.count()

    deliver(0, range(10), [])
    early = deliver(1, [10], [1, -1])
    deliver(2, range(100, 2100), range(1000, 4000))
    assert deliver(3, [11], [2, -2]) == early and min(early) > 0
    assert job.read().select("n_reviews", "n_judged").first() == (2012, 1102)


def test_feedback_looks_up_no_more_keys_than_it_writes(spark, data_dirs, tmp_path):
    moment = datetime(2024, 1, 1)
    feeds = {
        "new_reviews": [
            {"review_id": number, "submitted_at": moment} for number in range(50)
        ],
        "vote_updates": [
            {"update_id": number, "review_id": number, "updated_at": moment}
            for number in range(50, 99)
        ],
    }
    for name, rows in feeds.items():
        (tmp_path / name).mkdir()
        made_up_tables.write_rows(tmp_path / name / "0.parquet", name, rows)
    sources = (
        spark.readStream.schema(SCHEMAS[name]).parquet(str(tmp_path / name))
        for name in feeds
    )
    job = FeedbackAccuracy(spark, tmp_path / "work")
    running = job.start(
        *sources, load_saved_model(spark, data_dirs["awkward"], "helpful_v6")
    )
    running.awaitTermination()

    states = [state.customMetrics for state in running.lastProgress.stateOperators]
    assert states and all(
        0 < state["rocksdbGetCount"] <= state["rocksdbPutCount"] for state in states
    )


def test_feedback_counts_repeats_once_and_matches_nothing_to_a_null(spark, tmp_path):
    moment = datetime(2024, 1, 1)
    fortnight = timedelta(days=14)
    submitted = [
        (1, moment),
        (1, moment),
        (2, moment),
        (3, moment),
        (None, moment),
        (4, None),
    ]
    updates = [
        *[(1, 1, moment + fortnight, "1")] * 2,
        (2, 1, moment + fortnight + timedelta(microseconds=1), "0"),
        (3, 2, moment, "1"),
        (4, 2, moment, None),
        (5, 3, None, "1"),
        (6, None, moment, "1"),
        (7, 4, moment, "1"),
    ]
    fields = ("update_id", "review_id", "updated_at", "helpful_votes")
    tables = {
        "new_reviews": [
            {"review_id": review_id, "submitted_at": at} for review_id, at in submitted
        ],
        "vote_updates": [
            dict(zip(fields, update), total_votes="1") for update in updates
        ],
        "saved_trees": [
            {
                "node_id": 1,
                "model_name": "helpful_v6",
                "kind": "leaf",
                "prediction": "true",
            }
        ],
    }
    days = streams.stream_feedback_accuracy(
        spark, made_up_tables.write(tmp_path, tables), tmp_path / "work"
    )
    assert_rows(days, [(moment.date(), 4, 2, 1, 50.0), (None, 1, 0, 0, None)])


def test_online_tree_without_rows_is_an_empty_root(spark, data_dirs):
    assert_rows(
        streams.stream_online_tree(spark, data_dirs["empty"]).select("path", "kind"),
        [("", "empty")],
    )
