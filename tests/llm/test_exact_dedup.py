import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, unhex

from gainwood.llm import exact_dedup
from gainwood.llm.exact_dedup import ExactDedup
from gainwood.sources.scratch import Scratch
from gainwood.sources.versioned import VersionedTable
from tests.compare import assert_rows
from tests.llm.documents import (
    collect,
    make_documents_df,
    edge_case_rows,
    random_text,
    make_row,
    write_documents,
)

LONG_TEXT = random_text(1, 50_000)
FIRST_BATCH = [
    make_row(1, "same"),
    make_row(7, "same"),
    make_row(2, "Same"),
    make_row(3, "same "),
    make_row(4, LONG_TEXT + "a"),
    *edge_case_rows(),
]
SECOND_BATCH = [
    make_row(5, "same"),
    make_row(8, "Same"),
    make_row(None, "Same"),
    make_row(6, LONG_TEXT + "b"),
    make_row(0, LONG_TEXT + "a"),
]


def assert_duplicate_groups(job: ExactDedup, rows: list[tuple]) -> None:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected += [
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        ]
    assert_rows(
        job.verdicts().select("doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_state_survives_restart_and_batch_replay(spark, tmp_path):
    source = write_documents(tmp_path, FIRST_BATCH)
    work_dir = tmp_path / "work"
    ExactDedup(spark, source, work_dir).start().awaitTermination()
    # Delete the commit log so the stream replays a batch whose ledger is already written.
    for commit_file in (work_dir / "checkpoint/commits").iterdir():
        commit_file.unlink()
    write_documents(tmp_path, SECOND_BATCH, prefix="late")
    job = ExactDedup(spark, source, work_dir)
    query = job.start()
    query.awaitTermination()

    assert_duplicate_groups(job, FIRST_BATCH + SECOND_BATCH)
    state = query.lastProgress.stateOperators[0]
    assert state.numRowsTotal == len(
        {text or "" for _, text, *_ in FIRST_BATCH + SECOND_BATCH}
    )
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    late_duplicate = job.ledger().filter("doc_id = 0").first()
    assert (late_duplicate.first_id, late_duplicate.digest) == (
        4,
        hashlib.sha256(f"{LONG_TEXT}a".encode()).digest(),
    )
    assert set(Counter(row.text or "" for row in job.unique().collect()).values()) == {
        1
    }


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    source = write_documents(tmp_path, FIRST_BATCH + SECOND_BATCH)
    job = ExactDedup(
        spark,
        source,
        tmp_path / "work",
        digest=lambda text: unhex(F.hex(length(text) % 2)),
    )
    job.start(files_per_batch=1).awaitTermination()
    assert_duplicate_groups(job, FIRST_BATCH + SECOND_BATCH)


def test_variant_is_set_only_when_text_differs_from_anchor(spark, tmp_path):
    rows = [
        make_row(1, "ab"),
        make_row(2, "ab"),
        *[make_row(3, "cd")] * 2,
        make_row(3, "x"),
        make_row(4, None),
        make_row(5, ""),
        make_row(None, "y"),
    ]
    source = write_documents(tmp_path, rows)
    job = ExactDedup(
        spark,
        source,
        tmp_path / "work",
        digest=lambda text: unhex(F.hex(length(text) % 2)),
    )
    job.start().awaitTermination()
    expected = [
        (1, None),
        (2, None),
        (3, "cd"),
        (3, "cd"),
        (3, "x"),
        (4, ""),
        (5, ""),
        (None, None),
    ]
    assert_rows(job.ledger().select("doc_id", "variant"), expected)


def test_candidate_and_anchor_texts_are_each_shuffled_once(
    spark, tmp_path, monkeypatch, capsys, session_setting
):
    def with_explain(write_fn):
        def explain_and_write(table, df, *args):
            df.explain("formatted")
            return write_fn(table, df, *args)

        return explain_and_write

    monkeypatch.setattr(Scratch, "store", with_explain(Scratch.store))
    monkeypatch.setattr(VersionedTable, "publish", with_explain(VersionedTable.publish))
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = ExactDedup(
        spark, write_documents(tmp_path, FIRST_BATCH + SECOND_BATCH), tmp_path / "work"
    )
    job.start().awaitTermination()

    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    text_shuffles = [
        columns for columns in shuffle_inputs if re.search("text#|variant#", columns)
    ]
    assert len(text_shuffles) == 2 and not any(
        "row_id#" in columns for columns in text_shuffles
    )
    assert_duplicate_groups(job, FIRST_BATCH + SECOND_BATCH)


def test_batch_fails_when_digest_match_cannot_be_verified(spark, tmp_path):
    job = ExactDedup(
        spark,
        write_documents(tmp_path, [make_row(1, "same")], n_files=1),
        tmp_path / "work",
    )
    job.start().awaitTermination()
    (tmp_path / "documents.parquet/part-0.parquet").unlink()
    write_documents(tmp_path, [make_row(2, "same")], n_files=1, prefix="late")
    with pytest.raises(StreamingQueryException, match="has left the source"):
        job.start().awaitTermination()


def test_batch_skips_earlier_files_without_digest_matches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILE_GROUPS", 2**62)
    rows = [make_row(1, "same"), make_row(2, "other"), make_row(3, "same")]
    job = ExactDedup(spark, write_documents(tmp_path, rows[:2]), tmp_path / "work")
    job.start().awaitTermination()
    # Corrupt the file containing "other" so that any attempt to reread it fails.
    (tmp_path / "documents.parquet/part-1.parquet").write_bytes(
        b"no longer a Parquet file"
    )
    write_documents(tmp_path, rows[2:], n_files=1, prefix="late")
    job.start().awaitTermination()
    assert_duplicate_groups(job, rows)


def test_distinguishes_files_in_same_file_group(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILE_GROUPS", 1)
    rows = [make_row(1, "same"), make_row(2, "other"), make_row(3, "same")]
    job = ExactDedup(
        spark, write_documents(tmp_path, rows, n_files=3), tmp_path / "work"
    )
    job.start().awaitTermination()
    assert_duplicate_groups(job, rows)


def test_preserves_extra_columns_with_conflicting_names(spark, tmp_path):
    make_documents_df(
        spark, [make_row(1, "same"), make_row(2, "same")], clashing=["kept", "anchor"]
    ).write.parquet(f"{tmp_path}/docs")
    job = ExactDedup(spark, tmp_path / "docs", tmp_path / "work")
    job.start().awaitTermination()
    assert [(doc.doc_id, doc.kept) for doc in collect(job.unique())] == [(2, "mine")]
