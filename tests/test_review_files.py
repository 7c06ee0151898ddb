"""Tests for reading folders of review files. All lines, including the malformed ones, are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from gainwood.operators.features import HELPFULNESS
from gainwood.operators.ingestion import count_by_file, feature_rows, quarantined_lines
from gainwood.plans.common_sql import PARSED_LINES_CTES
from gainwood.plans.files import evaluate_files, ingest_review_files, tree_from_files
from gainwood.plans.files_sql import INGEST_REVIEW_FILES
from gainwood.sources.line_archive import restore_files
from gainwood.sources.review_files import ReviewFiles, extract_fields
from gainwood.sources.tables import SCHEMAS, read_table
from gainwood.sources.versioned import VersionedTable
from gainwood.streaming.sinks import FileIngestion
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up_tables import HEADER, make_review_line

FIRST = make_review_line(review_id="1")
SECOND = make_review_line(review_id="2")
MALFORMED_LINES = [
    "",
    "\t" * 20,
    "\t".join("-" * 13),
    make_review_line(review_body="", review_date=""),
]


def write_review_files(
    spark, folder: Path, files: dict[str, list[str]], line_end: str = "\n"
) -> ReviewFiles:
    for name, lines in files.items():
        content = "".join(line + line_end for line in lines).encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return ReviewFiles(spark, folder)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_drops_all_header_lines(spark, tmp_path, line_end):
    files = {"a.tsv": [HEADER, FIRST, HEADER], "b+ 100%=[x].tsv.gz": [HEADER, SECOND]}
    source = write_review_files(spark, tmp_path, files, line_end)
    assert_rows(source.data_lines(), [("a.tsv", FIRST), ("b+ 100%=[x].tsv.gz", SECOND)])


def test_first_record_is_treated_as_header_unless_header_is_specified(spark, tmp_path):
    source = write_review_files(spark, tmp_path, {"a.tsv": [FIRST, SECOND, FIRST]})
    assert_rows(source.data_lines(), [("a.tsv", SECOND)])
    assert source.data_lines(HEADER).count() == 3


def test_header_and_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", "700")
    session_setting("spark.sql.files.openCostInBytes", "1")
    line_counts = {"0": 0, "a": 180, "b": 270, "c": 360}
    files = {
        f"{name}.tsv": [f"{name} {n}" for n in range(n_lines)]
        for name, n_lines in line_counts.items()
    }
    source = write_review_files(spark, tmp_path, files)
    assert source.header() == "a 0"
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_rows(source.numbered_lines(), expected)


def test_fields_are_extracted_by_position_only(spark, tmp_path):
    lines = [
        make_review_line(
            review_id="quote", review_headline='"open', review_body=' "kept" '
        ),
        make_review_line(review_id="", review_body=""),
        make_review_line(review_id="tab", review_body="cut\tshort"),
        make_review_line(review_id="no date", review_body="last").removesuffix("\t-"),
    ]
    records_df = extract_fields(
        write_review_files(spark, tmp_path, {"a.tsv": lines}).data_lines(HEADER)
    )
    expected = [("quote", ' "kept" '), ("", ""), ("tab", "cut"), ("no date", "last")]
    assert_rows(records_df.select("review_id", "review_body"), expected)


@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_count_fails_on_malformed_line_unless_in_drop_mode(spark, tmp_path, line):
    lines_df = write_review_files(
        spark, tmp_path, {"a.tsv": [HEADER, FIRST, line]}
    ).data_lines()
    with pytest.raises(PySparkException, match="malformed line .* in a.tsv"):
        extract_fields(lines_df).count()
    assert extract_fields(lines_df, on_malformed="drop").count() == 1


def test_short_header_is_not_counted_as_malformed(spark, tmp_path):
    result = evaluate_files(
        write_review_files(spark, tmp_path, {"a.tsv": ["title", FIRST, SECOND]})
    ).first()
    assert (result.n_malformed, result.n_train + result.n_test) == (0, 2)


def test_restored_files_contain_archived_lines_in_order(spark, data_dirs, tmp_path):
    archive_df = read_table(spark, data_dirs["sample"], "review_lines").orderBy("line")
    restored_rows = []
    for path in Path(restore_files(archive_df, str(tmp_path)).folder).rglob("part-*"):
        name = path.parents[1].name.removeprefix("file=").removesuffix(".parts")
        content = (
            gzip.decompress(path.read_bytes())
            if name.endswith(".gz")
            else path.read_bytes()
        )
        restored_rows += [
            (name, *numbered)
            for numbered in enumerate(content.decode().split("\n")[:-1], start=1)
        ]
    assert_rows(archive_df, restored_rows)


def test_large_files_are_restored_as_multiple_part_files(spark, data_dirs, tmp_path):
    archive_df = read_table(spark, data_dirs["sample"], "review_lines")
    source = restore_files(archive_df, str(tmp_path), lines_per_part=200)
    assert len(source.lines().inputFiles()) >= archive_df.count() / 200
    assert source.header() == HEADER
    assert_rows(source.numbered_lines(), archive_df.collect())


def test_special_file_names_and_bom_round_trip_in_batch_and_streaming(spark, tmp_path):
    names = [
        "_a.tsv",
        ".a.tsv.gz",
        "10:30.tsv",
        "a*.tsv",
        "007",
        "a b%20+=.tsv",
        "{a,b}[c]?\\",
        "x.parts",
        "_SUCCESS",
    ]
    names += ["b.tsv.bz2", "b.tsv.deflate", "b.tsv._COPYING_"]
    lines = [f"\ufeff{HEADER}", FIRST, f"\ufeff\ufeff{SECOND}", "\ufeff"]
    rows = [
        (name, *numbered) for name in names for numbered in enumerate(lines, start=1)
    ]
    restore_files(
        spark.createDataFrame(rows, SCHEMAS["review_lines"]),
        str(tmp_path),
        lines_per_part=2,
    )
    source = ReviewFiles(spark, tmp_path / "files")
    assert_rows(source.numbered_lines(), rows)
    assert source.header() == lines[0]

    job = FileIngestion(spark, tmp_path / "work")
    job.start(source.watch(), HEADER).awaitTermination()
    assert_rows(count_by_file(job.read()), [(name, 3, 0, 1) for name in names])


def test_reads_large_number_of_files(spark, tmp_path):
    archive_df = spark.range(1001).selectExpr(
        "concat(id, '.tsv') AS file_name", "1L AS line_no", "string(id) AS line"
    )
    restore_files(archive_df, str(tmp_path))
    assert_rows(
        ReviewFiles(spark, tmp_path / "files").lines(),
        [(f"{n}.tsv", str(n)) for n in range(1001)],
    )


def test_warns_about_files_ignored_by_spark(spark, tmp_path):
    names = ["a.tsv", "_b.tsv", ".c.tsv", "d.tsv._COPYING_", "_SUCCESS", ".x.crc"]
    with pytest.warns(
        UserWarning, match=r"does not read \.c\.tsv, _b\.tsv, d\.tsv\._COPYING_ in"
    ):
        write_review_files(spark, tmp_path, dict.fromkeys(names, [FIRST]))


def test_saved_trees_match_reference_trees_built_from_returned_counts(
    spark, data_dirs, tmp_path
):
    result_df = tree_from_files(spark, data_dirs["sample"], tmp_path)
    counts_sql = f"SELECT {', '.join(HELPFULNESS.columns)}, count(*) AS n_rows FROM ({INGEST_REVIEW_FILES}) GROUP BY ALL"
    for threshold in (100, 10000):
        cells_df = result_df.filter(f"threshold = {threshold}")
        assert_matches_sql(
            cells_df.filter("n_rows > 0").select(*HELPFULNESS.columns, "n_rows"),
            counts_sql,
            data_dirs["sample"],
        )
        cells = cells_df.collect()
        assert len(cells) == 72
        assert all(
            abs(cell.n_train - 0.7 * cell.n_rows) <= 2.5 * cell.n_rows**0.5
            for cell in cells
        )
        tree = brute_force.id3(
            [cell.asDict() for cell in cells for _ in range(cell.n_train)],
            HELPFULNESS,
            threshold,
        )
        nodes_df = (
            VersionedTable(spark, tmp_path / "nodes")
            .read()
            .filter(f"model_name = 'helpful_{threshold}'")
        )
        assert_rows(
            nodes_df.select(
                "path", "kind", "split_attribute", "gain", "prediction", "n_rows"
            ),
            tree,
        )
        predictions = dict(
            nodes_df.selectExpr("path", "boolean(prediction)")
            .filter("kind != 'split'")
            .collect()
        )
        assert all(cell.prediction == predictions[cell.path] for cell in cells)
        n_correct = sum(
            cell.n_test for cell in cells if cell.prediction == cell.helpful
        )
        assert cells[0].accuracy_pct == pytest.approx(
            100 * n_correct / sum(cell.n_test for cell in cells)
        )


def test_ingestion_is_idempotent_for_valid_and_quarantined_rows(
    spark, data_dirs, tmp_path
):
    first_run = ingest_review_files(spark, data_dirs["awkward"], tmp_path).collect()
    ingest_review_files(spark, data_dirs["awkward"], tmp_path)
    ingested_df = VersionedTable(spark, f"{tmp_path}/ingested").read()
    assert_rows(feature_rows(ingested_df), first_run)
    malformed_sql = f"WITH {PARSED_LINES_CTES} SELECT file_name, line FROM lines WHERE role = 'malformed'"
    assert_matches_sql(
        quarantined_lines(ingested_df), malformed_sql, data_dirs["awkward"]
    )
