import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gainwood.llm import quantile_sketch
from gainwood.llm.kernels.signals import COUNTS, count_signals
from gainwood.llm.quality_rules import QualityRules
from tests.compare import assert_rows
from tests.llm.documents import (
    collect,
    make_documents_df,
    edge_case_rows,
    random_text,
    make_row,
    split_words,
)


def count_by_hand(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def make_tabular_text(seed: int) -> str:
    return random_text(seed).replace(" ", "| ", 30 + seed % 20)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab#é😀\u00a0\x1c  \n\n\t\r\x0b", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_signal_counts_match_reference(texts):
    assert count_signals(pa.array(texts, pa.string())).to_pylist() == list(
        map(count_by_hand, texts)
    )


def test_sketches_merge_exactly_and_estimate_quantiles_within_tolerance(spark):
    rng = random.Random(1)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)]
    df = spark.createDataFrame(
        pa.table({"part": [n % 3 for n in range(2001)], "x": [*values, None]})
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, "x", ["part"]), []
    )
    assert_rows(merged_df, quantile_sketch.build_sketch(df, "x", []).collect())
    n, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], low=0.1, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert n == 2000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_outliers_are_detected_per_language_and_source(spark):
    baseline_rows = [make_row(n, random_text(n)) for n in range(400)] + [
        make_row(n, make_tabular_text(n), source="tables") for n in range(400, 500)
    ]
    expected_outliers = {
        make_row(1001, make_tabular_text(1)): ["symbols"],
        make_row(1002, make_tabular_text(1), source="tables"): [],
        make_row(
            1003, make_tabular_text(1), source="too small to have cutoffs of its own"
        ): ["symbols"],
        make_row(1004, random_text(4, 240).replace(" ", "", 160)): ["word_length"],
        make_row(1005, random_text(5) + "\nagain" * 4): ["duplicate_lines"],
        make_row(1006, random_text(6) + " 100%"): [],
    }
    rows = [
        *baseline_rows,
        *expected_outliers,
        make_row(1007, random_text(7, 49)),
        make_row(1008, random_text(8, 50)),
        *edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows, clashing=["kept", "n_words", "cohort"])
    evaluated_rows = collect(QualityRules().judge(docs_df))
    assert Counter(row[:5] for row in evaluated_rows) == Counter(rows)
    for row in evaluated_rows:
        assert {name: row[name] for name in COUNTS} == count_by_hand(row.text)
        assert row.base_failed == (row.n_words < 50)
        assert row.outliers == expected_outliers.get(row[:5], [])
        assert row.kept == (not row.base_failed and not row.outliers)
    retained_rows = collect(QualityRules().filter(docs_df))
    assert Counter(row[:5] for row in retained_rows) == Counter(
        row[:5] for row in evaluated_rows if row.kept
    )

    upper_cutoffs = dict(
        QualityRules()
        .cutoffs(docs_df)
        .filter("signal = 'symbols'")
        .select("source", "high")
        .collect()
    )
    assert upper_cutoffs["web"] < 0.2 and upper_cutoffs["tables"] > 1


def test_repeated_word_ratio_of_exactly_half_passes(spark):
    rows = [
        make_row(n, f"{random_text(1, 25)} {random_text(2, n)} {random_text(1, 25)}")
        for n in (49, 50)
    ]
    assert_rows(
        QualityRules()
        .judge(make_documents_df(spark, rows))
        .select("doc_id", "base_failed"),
        [(49, True), (50, False)],
    )
