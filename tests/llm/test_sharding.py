from collections import Counter

import pyarrow.parquet as pq
import pytest

from gainwood.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.documents import (
    collect,
    make_documents_df,
    edge_case_rows,
    random_text,
    make_row,
)

ROWS = [
    make_row(doc_id, random_text(doc_id, 5)) for doc_id in range(90)
] + edge_case_rows()


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(size).selectExpr(
        "id", f"{permutation.forward('id')} AS position"
    )
    rows = permuted_df.selectExpr(
        "*", f"{permutation.backward('position')} AS back"
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_is_uncorrelated_with_input_order_and_across_seeds(spark):
    first_expr, second_expr = (
        FeistelPermutation(5000, seed).forward("id") for seed in (1, 2)
    )
    permuted_df = spark.range(5000).selectExpr(
        "id", f"{first_expr} AS a", f"{second_expr} AS b"
    )
    assert all(
        abs(correlation) < 0.06
        for correlation in permuted_df.selectExpr("corr(id, a)", "corr(a, b)").first()
    )


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    spark, session_setting
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = make_documents_df(spark, ROWS, clashing=["shard", "Slot", "row_number"])
    rows = collect(assign_shards(docs_df, 8))
    assert Counter(row[:5] for row in rows) == Counter(ROWS)
    assert sorted(row.slot * 8 + row.shard for row in rows) == list(range(len(ROWS)))
    assert all(row.row_number == row.doc_id for row in rows if row.doc_id in range(90))
    assert Counter(collect(assign_shards(docs_df.repartition(5), 8))) == Counter(rows)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, ROWS).select("doc_id", "text"), 3),
        f"{tmp_path}/out",
        rows_per_file=10,
    )
    files = sorted((tmp_path / "out/shard=0").glob("block=*/*.parquet"))
    assert len(files) == 4
    assert [
        slot
        for path in files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ] == list(range(34))
    written_rows = (
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "text").collect()
    )
    assert Counter(map(tuple, written_rows)) == Counter(row[:2] for row in ROWS)
