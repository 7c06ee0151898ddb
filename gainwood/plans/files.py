"""Jobs that process directories of raw review files.

``count_holdout_cells_from_files``, ``evaluate_files``, ``train_on_files`` and ``ingest_files`` take such a
directory. The others start from the ``review_lines`` table, restoring the files first where needed.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.functions.information import percentage
from gainwood.functions.nodes import DEFAULT_THRESHOLD
from gainwood.operators.counts import (
    count_holdout_cells,
    holdout_rows,
    merge_counts,
    with_empty_cells,
)
from gainwood.operators.experiments import evaluate_thresholds
from gainwood.operators.features import HELPFUL, HELPFULNESS, featurize
from gainwood.operators.frames import extend, replicate_rows
from gainwood.operators.ingestion import (
    DESTINATION,
    feature_rows,
    route_lines,
    validate_lines,
)
from gainwood.operators.model import TreeModel
from gainwood.operators.sampling import keyed_split, random_split
from gainwood.operators.small_trees import grow_trees
from gainwood.plans.common import THRESHOLDS, restore_review_files
from gainwood.sources import review_files
from gainwood.sources.line_archive import read_archive_header
from gainwood.sources.review_files import ReviewFiles
from gainwood.sources.tables import read_table
from gainwood.sources.versioned import VersionedTable
from gainwood.sources.workspace import materialize, resolve_work_dir


def count_holdout_cells_from_files(
    files: ReviewFiles,
    on_malformed: Literal["fail", "drop"] = "fail",
    header: str | None = None,
    seed: int = DEFAULT_SEED,
    split: Literal["by-id", "random"] = "by-id",
) -> DataFrame:
    """Return hold-out counts for every cell, including empty ones, each with the total ``n_malformed`` line count.

    The 70/30 split is either keyed by review ID, which keeps duplicates together, or random per record,
    which needs no ID. The files are read once, so each record's train/test assignment is consistent downstream.
    """
    lines = files.data_lines(header)
    records = review_files.extract_fields(
        lines, on_malformed="keep" if on_malformed == "drop" else on_malformed
    )
    split_df = (
        random_split(records, seed=seed)
        if split == "random"
        else keyed_split(records, "review_id", seed=seed)
    )
    features = featurize(split_df, ["IF(is_record, is_train, NULL) AS is_train"])
    cells = count_holdout_cells(
        features, HELPFULNESS, n_malformed="count_if(is_train IS NULL)"
    )
    # Put the total on all 36 cells so it can be carried through training as a constant grouping key.
    return extend(
        with_empty_cells(cells, HELPFULNESS),
        n_malformed="coalesce(sum(n_malformed) OVER (), 0L)",
    )


def evaluate_files(
    files: ReviewFiles, thresholds: Sequence[int] = (DEFAULT_THRESHOLD,), **read_options
) -> DataFrame:
    """Train a tree for each threshold and report its hold-out accuracy.

    ``read_options`` is passed to ``count_holdout_cells_from_files``.
    """
    metrics = evaluate_thresholds(
        count_holdout_cells_from_files(files, **read_options),
        HELPFULNESS,
        thresholds,
        by=["n_malformed"],
    )
    return metrics.select(
        "threshold",
        "n_malformed",
        "n_train",
        "n_test",
        "n_nodes",
        "n_correct",
        "accuracy_pct",
    )


def train_on_files(
    files: ReviewFiles,
    nodes: VersionedTable,
    thresholds: Sequence[int] = (DEFAULT_THRESHOLD,),
    **read_options,
) -> DataFrame:
    """Train a tree for each threshold, save it as ``helpful_THRESHOLD``, and evaluate the reloaded model.

    Returns one row per threshold, cell and label with ``n_train``, ``n_test``, the ``path`` and ``prediction``
    of its leaf, and the tree's ``accuracy_pct``. ``read_options`` is passed to ``count_holdout_cells_from_files``.
    """
    cells = materialize(
        merge_counts(
            count_holdout_cells_from_files(files, **read_options),
            HELPFUL,
            [*HELPFULNESS.names, "n_malformed"],
        )
    )
    cells = extend(
        replicate_rows(cells, "threshold", thresholds),
        model_name="concat('helpful_', threshold)",
    )
    saved_nodes = nodes.publish(
        grow_trees(
            cells, HELPFULNESS, "threshold", by=["threshold", "model_name"]
        ).drop("cells")
    )
    scored = TreeModel(saved_nodes, by=["model_name"], columns=["path"]).predict(
        holdout_rows(cells, HELPFUL), HELPFUL
    )
    n_correct, n_test = (
        f"sum({n}) OVER (PARTITION BY threshold)"
        for n in ("IF(is_correct, n_test, 0L)", "n_test")
    )
    return extend(scored, accuracy_pct=percentage(n_correct, n_test))


def ingest_files(
    files: ReviewFiles, table_path: str, header: str | None = None
) -> DataFrame:
    """Publish the files' feature rows and malformed lines as a new table version, and return that version."""
    table = VersionedTable(files.spark, table_path)
    return table.publish(
        route_lines(files.data_lines(header)), partition_by=[DESTINATION]
    )


def helpfulness_from_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from raw files to hold-out accuracy, at the default threshold and a lower one.

    Returns one row per threshold. Malformed lines are dropped and counted, whereas ``evaluate_files``
    fails on them by default.
    """
    return evaluate_files(
        restore_review_files(spark, data_dir, work_dir), THRESHOLDS, on_malformed="drop"
    )


def tree_from_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train, save and evaluate two trees on a random train/test split of the raw records.

    The split does not use IDs. The trees are written to the ``nodes`` table. Returns one row per
    threshold and combination of attribute values and label, including combinations with no reviews.
    """
    work_dir = resolve_work_dir(spark, "tree_from_files", work_dir)
    files = restore_review_files(spark, data_dir, work_dir)
    nodes = VersionedTable(spark, f"{work_dir}/nodes")
    scored = train_on_files(
        files, nodes, THRESHOLDS, on_malformed="drop", seed=seed, split="random"
    )
    count_exprs = ("n_train + n_test AS n_rows", "n_train", "n_test")
    return scored.selectExpr(
        "threshold",
        *HELPFULNESS.columns,
        *count_exprs,
        "path",
        "prediction",
        "accuracy_pct",
    )


def ingest_review_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the raw files into a typed feature table and quarantine malformed lines.

    Returns the stored feature rows, one per record. Every line ends up as a dropped header, a feature
    row or a quarantined line.
    """
    work_dir = resolve_work_dir(spark, "ingest_review_files", work_dir)
    return feature_rows(
        ingest_files(
            restore_review_files(spark, data_dir, work_dir), f"{work_dir}/ingested"
        )
    )


def validate_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the strict reader would accept each file, and count unparseable numeric values.

    Only malformed lines fail validation. Unparseable ratings and votes would silently fall back to defaults,
    so they are counted too.
    """
    lines = read_table(spark, data_dir, "review_lines")
    return validate_lines(lines, read_archive_header(lines))


def scan_text(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read every line of the raw files, compressed or not, with its source file name."""
    return restore_review_files(spark, data_dir, work_dir).lines()


def drop_header(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the lines of the raw files, dropping every occurrence of the header."""
    return restore_review_files(spark, data_dir, work_dir).data_lines()


def extract_fields(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract the model's input fields from every well-formed line of the raw files.

    Fields remain strings, and empty strings are not converted to null.
    """
    records = review_files.extract_fields(
        drop_header(spark, data_dir, work_dir), on_malformed="drop"
    )
    return records.select(*review_files.MODEL_FIELDS)
