"""Integration tests for the corpus pipeline stages. All documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from gainwood.llm.jobs import DOCUMENT_COLUMNS
from gainwood.llm.tokenization import SentencePiece
from tests.llm.documents import (
    make_documents_df,
    edge_case_rows,
    random_text,
    make_row,
    write_documents,
)


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    footer = random_text(500, 20)
    clean_rows = [
        make_row(n, random_text(n, 120), source="ab"[n % 2]) for n in range(20)
    ]
    dirty_rows = [
        make_row(20, "too short"),
        make_row(21, random_text(21).replace(" ", "### ")),
        make_row(22, f"{random_text(22, 100)}\n{footer}", source="a"),
        make_row(23, f"{random_text(23, 120)}\n{footer}", source="b"),
        make_row(24, random_text(0, 120)),
        make_row(25, random_text(1, 120) + " edited"),
    ]
    write_documents(tmp_path, clean_rows + dirty_rows)
    actual = SentencePiece().decode(corpus_pipeline.run(spark, str(tmp_path))).collect()
    # Both sources end up with the same word count, so a (weight 3) is sampled twice and b once.
    retained_rows = [
        *clean_rows,
        dirty_rows[2],
        make_row(23, random_text(23, 120), source="b"),
    ]
    expected = Counter({row: 2 if row[3] == "a" else 1 for row in retained_rows})
    assert (
        Counter(tuple(doc[name] for name in DOCUMENT_COLUMNS) for doc in actual)
        == expected
    )


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_rules", [None, 9003, 9004, *[9005] * 4]),
        ("line_dedup", [None, None, 9000, 9001, 9002, 9003, 9004, 9005, 9005]),
        ("near_dedup", [None, 9000, 9003, 9004, 9005, 9005]),
        ("mix_sources", None),
        ("tokenize", [row[0] for row in edge_case_rows()]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, name, kept_ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = make_documents_df(
        spark, edge_case_rows(), clashing=["kept", "copies", "token_ids"]
    )
    result_df = stage(spark, docs_df, "unused")
    id_counts = Counter(doc.doc_id for doc in result_df.collect())
    assert (
        id_counts == Counter(kept_ids)
        if kept_ids
        else id_counts.keys() == {None, 9003, 9004, 9005}
    )
    assert (
        name == "tokenize"
        or result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
    )
    assert stage(spark, docs_df.limit(0), "unused").collect() == []
