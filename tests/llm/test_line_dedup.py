import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from gainwood.llm import suffix_array
from gainwood.llm.line_dedup import dedup_lines
from gainwood.sources.scratch import Scratch
from tests.compare import assert_rows
from tests.llm.documents import (
    collect,
    make_documents_df,
    edge_case_rows,
    random_text,
    make_row,
    split_words,
)


def longest_earlier_match(suffix: list, earlier_suffixes: list[list]) -> int:
    return max(
        (len(os.path.commonprefix([suffix, other])) for other in earlier_suffixes),
        default=0,
    )


def reference_dedup(
    texts: list[str], min_chars: int, min_lines: int, boilerplate_copies: int
) -> list[tuple[str, list]]:
    line_counts = Counter(line for text in texts for line in text.split("\n"))
    boilerplate = {
        line
        for line, n in line_counts.items()
        if n >= boilerplate_copies and split_words(line)
    }
    results, earlier_suffixes = [], []
    for lines in (text.split("\n") for text in texts):
        runs = []
        for start in range(len(lines)):
            stop = start + longest_earlier_match(lines[start:], earlier_suffixes)
            earlier_suffixes.append(lines[start:])
            run = lines[start:stop]
            is_significant = sum(
                len(line) + 1 for line in run
            ) >= min_chars or boilerplate.intersection(run)
            if (
                len(run) >= min_lines
                and is_significant
                and not (runs and runs[-1][1] == stop)
            ):
                runs.append((start, stop))
        retained_lines = (
            line
            for i, line in enumerate(lines)
            if not any(start <= i < stop for start, stop in runs)
        )
        results.append(("\n".join(retained_lines), runs))
    return results


def test_suffixes_are_sorted_and_matched_across_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "BLOCK_SIZE", 7)
    rng = random.Random(1)
    sequences = [
        rng.choices("abc", [6, 3, 1], k=rng.randint(1, 17)) for _ in range(30)
    ] + [["a"] * 16]
    values = sorted(value for sequence in sequences for value in sequence)
    symbols, suffixes, start = [], {}, 0
    for sequence in sequences:
        for offset, value in enumerate(sequence):
            location = {
                "position": start + offset,
                "start": start,
                "stop": start + len(sequence),
            }
            symbols.append(location | {"symbol": values.index(value)})
            suffixes[start + offset] = sequence[offset:]
        start += len(sequence) + 1

    in_text_order = list(suffixes.values())
    in_sorted_order = sorted(suffixes.values())
    matches = [
        (position, longest_earlier_match(suffixes[position], in_text_order[:n]))
        for n, position in enumerate(suffixes)
    ]
    with Scratch(spark) as scratch:
        suffix_index = suffix_array.SuffixArray(
            scratch.store(spark.createDataFrame(pa.Table.from_pylist(symbols))), scratch
        )
        ranks = [
            (position, in_sorted_order.index(suffix))
            for position, suffix in suffixes.items()
        ]
        assert_rows(suffix_index.suffixes().select("position", "rank"), ranks)
        assert_rows(
            suffix_index.earlier_matches(), [match for match in matches if match[1]]
        )


@pytest.mark.parametrize(
    "copies",
    [1000, 55, 10],
    ids=["no boilerplate", "some boilerplate", "much boilerplate"],
)
def test_removed_runs_match_reference(spark, copies):
    rng = random.Random(2)
    line_pool = ["", "Yes.", "né", "x" * 12, "y" * 25]
    texts = [
        "\n".join(rng.choices([*line_pool, f"own {n}"], k=rng.randint(1, 8)))
        for n in range(80)
    ]
    rows = [make_row(doc_id, text) for doc_id, text in enumerate(texts)]
    docs_df = make_documents_df(spark, rng.sample(rows, len(rows)))
    actual = sorted(
        collect(
            dedup_lines(docs_df, min_chars=20, min_lines=2, boilerplate_copies=copies)
        )
    )
    assert [
        (doc.text, list(map(tuple, doc.removed_runs))) for doc in actual
    ] == reference_dedup(texts, 20, 2, copies)


def test_long_repeats_are_matched_in_few_passes(spark, monkeypatch):
    rng = random.Random(3)
    first = rng.choices(range(3), k=300)
    sequences = [
        first,
        *([*first[:length], 3] for length in (15, 16, 17, 255, 256, 257)),
        first[:256],
        first[40:56],
    ]
    values = sorted(value for sequence in sequences for value in sequence)
    symbols = []
    expected = []
    text = "|".join("".join(map(str, sequence)) for sequence in sequences)
    for sequence in sequences:
        start = symbols[-1]["stop"] + 1 if symbols else 0
        stop = start + len(sequence)
        for position, value in enumerate(sequence, start):
            symbols.append(
                dict(
                    position=position,
                    start=start,
                    stop=stop,
                    symbol=values.index(value),
                )
            )
            if length := sum(
                text.index(text[position : end + 1]) < position
                for end in range(position, stop)
            ):
                expected.append((position, length))

    with Scratch(spark) as scratch:
        symbols_df = scratch.store(spark.createDataFrame(pa.Table.from_pylist(symbols)))
        stored_levels = []
        original_store = scratch.store
        monkeypatch.setattr(
            scratch,
            "store",
            lambda level_df: stored_levels.append(level_df) or original_store(level_df),
        )
        suffix_index = suffix_array.SuffixArray(symbols_df, scratch)
        assert len(stored_levels) <= 4
        assert_rows(suffix_index.earlier_matches().filter("length > 0"), expected)


def test_handles_edge_cases_and_keeps_first_occurrence(spark):
    footer = random_text(1, 20)
    rows = [
        make_row(1, f"one\nYes.\n{footer}"),
        make_row(2, "Yes.\ntwo"),
        make_row(None, f"Yes.\n{footer}\nthree"),
        *edge_case_rows(),
    ]
    actual = collect(
        dedup_lines(
            make_documents_df(spark, rows, clashing=["removed_runs", "lines", "gap"])
        )
    )
    expected = Counter(row[:2] for row in rows)
    expected.subtract({rows[2][:2]: 1, (9005, random_text(9005)): 2})
    assert Counter(doc[:2] for doc in actual) == expected + Counter(
        {(None, "three"): 1, (9005, ""): 2}
    )


def test_short_boilerplate_footer_is_kept_only_in_first_document(spark):
    footer = "Thanks for visiting!"
    rows = [
        make_row(n, f"head {n}\n{footer}\ntail {n}" if n % 3 == 0 else f"body {n}")
        for n in range(60)
    ]
    expected = [
        (n, f"head {n}\ntail {n}", [(1, 2)]) if n and n % 3 == 0 else (n, text, [])
        for n, text, *_ in rows
    ]
    actual = sorted(collect(dedup_lines(make_documents_df(spark, rows[::-1]))))
    assert [
        (doc.doc_id, doc.text, list(map(tuple, doc.removed_runs))) for doc in actual
    ] == expected


def test_short_run_is_removed_only_if_it_contains_frequent_nonblank_line(spark):
    run_counts = {"Often.": 10, "Home\n\n語": 10, "Seldom.": 9, "": 20, " \t\r": 20}
    occurrences = [
        (run, copy_index) for run, n in run_counts.items() for copy_index in range(n)
    ]
    texts = [f"head {n}\n{run}\ntail {n}" for n, (run, _) in enumerate(occurrences)]
    deduplicated_ids = {
        n
        for n, (run, copy_index) in enumerate(occurrences)
        if copy_index and run in ("Often.", "Home\n\n語")
    }
    actual = sorted(
        collect(
            dedup_lines(
                make_documents_df(
                    spark, [make_row(n, text) for n, text in enumerate(texts)]
                )
            )
        )
    )
    assert [doc.text for doc in actual] == [
        f"head {n}\ntail {n}" if n in deduplicated_ids else text
        for n, text in enumerate(texts)
    ]
