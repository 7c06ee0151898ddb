"""Tests for the corpus jobs on sample and empty tables."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gainwood.llm import jobs, jobs_sql
from gainwood.sources.tables import table_path
from tests.compare import assert_rows
from tests.llm.documents import write_documents


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.find_exact_copies, jobs_sql.EXACT_COPIES),
        (jobs.mix_sources, jobs_sql.SOURCE_SIZES),
        (jobs.apply_quality_rules, jobs_sql.BASE_QUALITY_COUNTS),
    ],
    ids=["exact copies", "source sizes", "quality counts"],
)
def test_job_matches_reference_sql(spark, data_dirs, job, statement):
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dirs["sample"], "documents")).create_view(
        "documents"
    )
    expected = connection.sql(statement)
    assert_rows(
        job(spark, data_dirs["sample"]).select(expected.columns), expected.fetchall()
    )


def test_shard_manifest_covers_every_document(spark, data_dirs):
    docs = pq.read_table(table_path(data_dirs["sample"], "documents")).to_pylist()
    manifest = jobs.shard_documents(spark, data_dirs["sample"]).collect()
    content_by_id = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in content_by_id.items()
    ]
    assert sorted(entry[:3] for entry in manifest) == sorted(expected)
    assert sorted(entry.slot * 8 + entry.shard for entry in manifest) == list(
        range(len(docs))
    )


def test_quality_rules_agree_with_quality_labels(spark, data_dirs):
    labels_df = jobs.read_table(spark, data_dirs["sample"], "labels")
    evaluated_df = (
        jobs.apply_quality_rules(spark, data_dirs["sample"])
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        (doc.quality, doc.kept) for doc in evaluated_df.collect()
    )
    assert (
        confusion_matrix[0, True] == 0 < confusion_matrix[0, False]
        and confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    )


@pytest.mark.parametrize(
    "job, label", [(jobs.score_quality, "quality"), (jobs.score_toxicity, "toxic")]
)
def test_held_out_recall_is_high_for_both_classes(spark, data_dirs, job, label):
    labels_df = jobs.read_table(spark, data_dirs["large"], "labels")
    held_out = (
        job(spark, data_dirs["large"])
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion_matrix = Counter((doc[label], doc.predicted) for doc in held_out)
    assert all(
        confusion_matrix[value, value]
        >= 0.9 * (confusion_matrix[value, 0] + confusion_matrix[value, 1])
        > 0
        for value in (0, 1)
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.find_near_copies,
        jobs.remove_repeated_lines,
        jobs.shard_documents,
        jobs.mix_sources,
        jobs.tokenize_documents,
        jobs.score_quality,
        jobs.apply_quality_rules,
        jobs.find_exact_copies,
        jobs.score_toxicity,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    write_documents(tmp_path, [], n_files=1)
    pq.write_table(
        pa.table({"doc_id": pa.array([], pa.int64())}), tmp_path / "labels.parquet"
    )
    assert job(spark, str(tmp_path)).collect() == []
