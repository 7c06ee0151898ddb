import math
from collections import Counter

import pytest

from gainwood.llm.mixing import cyclic_weights, apply_mix, plan_mix
from gainwood.operators.frames import create_local_frame
from tests.compare import assert_rows
from tests.llm.documents import (
    collect,
    make_documents_df,
    edge_case_rows,
    random_text,
    make_row,
    split_words,
)


def make_weights_df(spark, weights: dict):
    rows = [{"source": source, "weight": weight} for source, weight in weights.items()]
    return create_local_frame(spark, rows, "source STRING, weight DOUBLE")


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents_df(
        spark,
        [
            make_row(1, "", source=source)
            for source in (None, "b", "Z", "😀", "\uffee", "b")
        ],
    )
    assert_rows(
        cyclic_weights(docs_df, (3, 1, 2)),
        [("Z", 3.0), ("b", 1.0), ("\uffee", 2.0), ("😀", 3.0), (None, 1.0)],
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 40, "c": 60, "unweighted": 10, "wordless": 0}
    docs_df = make_documents_df(
        spark,
        [
            make_row(1, random_text(1, size), source=source)
            for source, size in sizes.items()
        ],
    )
    plan_df = plan_mix(
        docs_df,
        make_weights_df(spark, {"a": 6, "b": 2, "c": 1, "wordless": 1, "absent": 9}),
        1.5,
        2,
    )
    # Of the 180-word budget, a's share of 108 is capped at 20; b's share then rises to 107 and is capped at 80.
    expected = [
        ("a", 20.0),
        ("b", 80.0),
        ("c", 80.0),
        ("unweighted", 0.0),
        ("wordless", 0.0),
    ]
    assert_rows(plan_df.select("source", "target"), expected)


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(
    spark, session_setting
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        make_row(n, random_text(n, 5 + n % 40), source="hot" if n % 3 else "cold")
        for n in range(600)
    ] + edge_case_rows()
    docs_df = make_documents_df(
        spark, rows, clashing=["size", "target", "copies", "copy"]
    )
    weights_df = make_weights_df(spark, {"hot": 2, "cold": 3, "web": 50, None: 1})
    plan = collect(plan_mix(docs_df, weights_df, 1, 2))
    assert Counter(row[:5] for row in plan) == Counter(rows)
    assert all(row.size == len(split_words(row.text)) for row in plan)
    assert all(row.copies == 0 for row in plan if not row.size)
    for source in ("hot", "cold", "web", None):
        source_rows = [row for row in plan if row.source == source and row.size]
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=1
        )
        max_size = max(row.size for row in source_rows)
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=max_size
        )

    actual = collect(apply_mix(plan_mix(docs_df.repartition(7), weights_df, 1, 2)))
    expected = Counter(
        (*row[:5], copy_index + 1) for row in plan for copy_index in range(row.copies)
    )
    assert Counter((*row[:5], row["copy"]) for row in actual) == expected
