import pytest

from gainwood.llm import corpus as corpus_module
from gainwood.llm.corpus import Corpus
from tests.llm.documents import make_row, write_documents


@pytest.fixture
def docs(spark, tmp_path):
    return spark.read.parquet(
        write_documents(tmp_path, [make_row(n, "same") for n in range(300)])
    )


def test_parquet_scan_is_not_copied(docs):
    assert (
        Corpus.of(docs.filter("doc_id > 3").select("doc_id", "text")).rows.inputFiles()
        == docs.inputFiles()
    )


def test_rows_from_same_source_row_get_unique_ids(spark, tmp_path, docs):
    assert (
        Corpus.of(spark.read.parquet(*[f"{tmp_path}/documents.parquet"] * 2))
        .select()
        .distinct()
        .count()
        == 600
    )
    assert (
        Corpus.of(docs.selectExpr("*", "explode(array(1, 1))"))
        .select()
        .distinct()
        .count()
        == 600
    )


@pytest.mark.parametrize("max_masks", [0, 1000])
def test_split_returns_same_rows_with_and_without_broadcast(
    docs, monkeypatch, session_setting, max_masks
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(corpus_module, "MAX_BROADCAST_MASKS", max_masks)
    corpus = Corpus.of(docs)
    selected, remaining = corpus.split(corpus.select("doc_id").filter("doc_id % 7 < 2"))
    assert sorted(doc.doc_id for doc in selected.docs.collect()) == [
        n for n in range(300) if n % 7 < 2
    ]
    assert sorted(doc.doc_id for doc in remaining.docs.collect()) == [
        n for n in range(300) if n % 7 >= 2
    ]
    assert (
        "hashpartitioning"
        in selected.docs._jdf.queryExecution().executedPlan().toString()
    ) == (max_masks == 0)
