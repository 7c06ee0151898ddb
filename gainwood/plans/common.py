"""Input loaders and output formatting shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gainwood.functions.nodes import DEFAULT_THRESHOLD
from gainwood.operators.counts import count_holdout_cells
from gainwood.operators.domains import declared_task
from gainwood.operators.features import HELPFULNESS, N_HELPFUL, featurize
from gainwood.operators.model import TreeModel
from gainwood.operators.sampling import keyed_split
from gainwood.sources.line_archive import restore_files
from gainwood.sources.review_files import ReviewFiles
from gainwood.sources.tables import TRAITS, read_table
from gainwood.sources.workspace import resolve_work_dir
from gainwood.task import Task

# Threshold for small segments, and for comparing the fully grown tree with the default one.
FINE_THRESHOLD = 100
THRESHOLDS = (DEFAULT_THRESHOLD, FINE_THRESHOLD)
# Per-product trees use a lower threshold because most products have few reviews.
PRODUCT_THRESHOLD = 20
# Names of the saved models that jobs use by default.
HELPFULNESS_MODEL = "helpful_v6"
VERDICT_MODEL = "verdict_v1"


def restore_review_files(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> ReviewFiles:
    """Restore the original directory of text files from the ``review_lines`` table."""
    return restore_files(
        read_table(spark, data_dir, "review_lines"),
        resolve_work_dir(spark, "review_files", work_dir),
    )


def review_features(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the attributes and label for each row of the review archive."""
    return featurize(read_table(spark, data_dir, "reviews"), keep)


def split_features(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``review_features`` with an ``is_train`` flag derived from ``review_id``."""
    return featurize(
        keyed_split(read_table(spark, data_dir, "reviews"), "review_id"),
        [*keep, "is_train"],
    )


def holdout_cells(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the review archive into cells, counting the training and test sets in a single pass."""
    return count_holdout_cells(split_features(spark, data_dir, by), HELPFULNESS, by)


def verdict_task(spark: SparkSession, data_dir: str) -> Task:
    """Build the task that predicts the editors' verdict from the traits, using their declared domains."""
    return declared_task(
        read_table(spark, data_dir, "trait_domains"), TRAITS, "verdict"
    )


def load_saved_model(spark: SparkSession, data_dir: str, model_name: str) -> TreeModel:
    """Load a saved tree model by name."""
    nodes = read_table(spark, data_dir, "saved_trees")
    return TreeModel(nodes.filter(nodes.model_name == model_name))


def format_helpfulness_nodes(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format the node table of helpfulness trees for reporting."""
    return nodes.selectExpr(
        *by,
        "path",
        "depth",
        "kind",
        "split_attribute",
        "gain",
        "CAST(prediction AS BOOLEAN) AS prediction",
        "n_rows",
        f"{N_HELPFUL} AS n_helpful",
    )
