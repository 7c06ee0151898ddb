"""Tests for the command-line interface, using synthetic review files."""

import re

import pytest

from gainwood.cli import main
from gainwood.operators.sampling import keyed_split
from gainwood.plans import statistics_sql, traits_sql
from gainwood.plans.catalog import JOBS
from gainwood.sources.tables import TRAITS, table_path
from gainwood.sources.versioned import VersionedTable
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up_tables import HEADER, make_review_line

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folder(tmp_path):
    lines = [
        make_review_line(
            review_id=str(n),
            vine="NY"[n % 2],
            helpful_votes="01"[n % 2],
            total_votes="1",
        )
        for n in range(40)
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.tsv").write_text("\n".join([HEADER, *lines, "cut off"]))
    return str(tmp_path / "files")


def test_helpfulness_fails_on_malformed_line_unless_in_drop_mode(folder, capsys):
    with pytest.raises(SystemExit, match=r"malformed line .* in a.tsv: \[cut off\]"):
        main(["helpfulness", folder])
    main(["helpfulness", folder, "--threshold", "5", "--on-malformed", "drop"])
    stdout = capsys.readouterr().out
    assert "Accuracy: 100.0000%" in stdout and "1 malformed" in stdout


def test_helpfulness_trains_without_ids_and_saved_tree_scores_new_reviews(
    spark, data_dirs, tmp_path, capsys
):
    lines = [
        make_review_line(
            review_id="", vine="NY"[n % 2], helpful_votes="01"[n % 2], total_votes="1"
        )
        for n in range(60)
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.tsv").write_text("\n".join([HEADER, *lines]))
    main(
        [
            "helpfulness",
            f"{tmp_path}/files",
            "--threshold",
            "5",
            "--tree",
            f"{tmp_path}/tree",
        ]
    )
    stdout = capsys.readouterr().out
    assert "Accuracy: 100.0000%" in stdout
    assert re.search(
        r"all \(\d\d rows\): split on vine\n  vine = false .*: predict false\n  vine = true",
        stdout,
    )

    new_reviews_path = table_path(data_dirs["awkward"], "new_reviews")
    main(
        [
            "score",
            new_reviews_path,
            f"{tmp_path}/tree",
            "--reviews",
            "--output",
            f"{tmp_path}/scored",
        ]
    )
    scored_df = VersionedTable(spark, f"{tmp_path}/scored").read()
    assert_rows(
        scored_df.select("vine", "prediction").distinct(),
        [(True, "true"), (False, "false")],
    )


def test_missing_folder_error_includes_path(tmp_path):
    with pytest.raises(SystemExit, match="does not exist.*nowhere"):
        main(["helpfulness", f"{tmp_path}/nowhere"])


def test_validate_reports_first_malformed_line_and_exits_with_error(folder, capsys):
    with pytest.raises(SystemExit, match="malformed lines: 1"):
        main(["validate", folder])
    assert "|a.tsv|42|1|1|40|42|40|0|false|" in capsys.readouterr().out.replace(" ", "")


def test_ingest_writes_rows_to_table(spark, folder, tmp_path):
    main(["ingest", folder, f"{tmp_path}/table"])
    assert VersionedTable(spark, f"{tmp_path}/table").read().count() == 41


def test_watch_ingests_each_file_once(folder, tmp_path, capsys):
    for _ in range(2):
        main(["watch", folder, f"{tmp_path}/work"])
        assert "|a.tsv|40|20|1|" in capsys.readouterr().out.replace(" ", "")


def test_classify_accepts_any_table_and_score_applies_trained_tree(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["awkward"]
    base_args = [
        "classify",
        table_path(data_dir, "review_traits"),
        "--domains",
        table_path(data_dir, "trait_domains"),
    ]
    task_args = [
        "--attributes",
        *TRAITS,
        "--target",
        "verdict",
        "--key",
        "review_id",
        "--threshold",
        "100",
    ]
    main(
        [
            *base_args,
            *task_args,
            "--work-dir",
            str(tmp_path),
            "--output",
            f"{tmp_path}/matrix",
        ]
    )
    confusion_matrix_df = VersionedTable(spark, f"{tmp_path}/matrix").read()
    assert_matches_sql(confusion_matrix_df, traits_sql.CLASSIFY_TRAITS, data_dir)

    main(
        [
            "score",
            table_path(data_dir, "review_traits"),
            f"{tmp_path}/nodes",
            "--output",
            f"{tmp_path}/scored",
        ]
    )
    scored_df = keyed_split(
        VersionedTable(spark, f"{tmp_path}/scored").read(), "review_id"
    )
    n_correct = sum(
        row.n_rows
        for row in confusion_matrix_df.filter("verdict = prediction").collect()
    )
    assert (
        scored_df.filter("NOT is_train AND verdict = prediction").count() == n_correct
    )


def test_run_executes_job_by_name(spark, data_dirs, tmp_path):
    main(["run", "information_gain", data_dirs["awkward"], "--output", str(tmp_path)])
    assert_matches_sql(
        VersionedTable(spark, tmp_path).read(),
        statistics_sql.INFORMATION_GAIN,
        data_dirs["awkward"],
    )
    with pytest.raises(SystemExit, match="takes no seed"):
        main(["run", "information_gain", data_dirs["awkward"], "--seed", "1"])


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
