"""Train and apply a single ID3 tree on any categorical table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.functions.nodes import DEFAULT_THRESHOLD
from gainwood.functions.sql import quote
from gainwood.operators.counts import MAX_CELLS, count_cells
from gainwood.operators.deep_trees import Threshold, grow_deep_trees
from gainwood.operators.domains import validate_rows, clean_rows, encode_rows
from gainwood.operators.evaluation import confusion_matrix
from gainwood.operators.frames import summarize
from gainwood.operators.model import TreeModel
from gainwood.operators.sampling import keyed_split
from gainwood.operators.small_trees import grow_trees
from gainwood.sources.versioned import VersionedTable
from gainwood.sources.workspace import materialize_rows
from gainwood.task import Task


def train_tree(
    df: DataFrame, task: Task, threshold: int = DEFAULT_THRESHOLD, weight: str = "1L"
) -> DataFrame:
    """Train an ID3 tree, counting each row ``weight`` times, and return its node table.

    The task's cell count determines which implementation is used; both produce the same tree.
    A null or undeclared value fails the job.
    """
    if task.n_cells <= MAX_CELLS:
        weighted_df = summarize(
            df, [*task.names, task.target.name], _weight=f"sum({weight})"
        )
        cells = count_cells(
            clean_rows(weighted_df, task, on_invalid="fail"), task, weight="_weight"
        )
        return grow_trees(cells, task, threshold).drop("cells")
    encoded_df = encode_rows(df, task, [f"{weight} AS weight"], on_invalid="fail")
    return grow_deep_trees(encoded_df, task, threshold, weight="weight").drop("tree")


def relative_threshold(n_rows: int) -> int:
    """Return 0.1% of the training row count, with a minimum of 100, to keep tree size independent of data size."""
    return max(100, n_rows // 1000)


def predict_holdout(
    df: DataFrame,
    task: Task,
    threshold: int = DEFAULT_THRESHOLD,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Train on the rows where ``is_train`` is true and score the holdout rows.

    The input is materialized so that its upstream query, which usually scans far more data, runs only once.
    """
    df = materialize_rows(df, partition_by="is_train")
    model = TreeModel(
        train_tree(df.filter("is_train"), task, threshold), columns=columns
    )
    return model.predict(df.filter("NOT is_train"), task.target)


def classify_table(
    df: DataFrame,
    task: Task,
    key_col: str,
    threshold: Threshold,
    work_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split an unvalidated table by key, train a tree and return the test set's confusion matrix.

    Invalid training rows are written to the ``quarantine`` table in ``work_dir``, and the tree to ``nodes``.
    Test rows only need a declared class: an invalid value matters only if the row's decision path uses it.
    The input is scanned once, and each row is materialized in the representation its role requires.
    """
    spark = df.sparkSession
    role_sql = """CASE WHEN given.is_train THEN IF(invalid_columns IS NULL, 'train', 'quarantine')
                   ELSE IF(label < 0, 'unused', 'test') END"""
    tagged_df = validate_rows(keyed_split(df, key_col, seed=seed), task).selectExpr(
        f"{role_sql} AS role",
        "IF(role = 'train', codes, NULL) AS codes",
        "label",
        "IF(role = 'quarantine', given, NULL) AS given",
        "invalid_columns",
        f"IF(role = 'test', struct({', '.join(f'given.{quote(name)}' for name in task.columns)}), NULL) AS tested",
    )
    tagged_df = materialize_rows(tagged_df, partition_by="role")
    invalid_df = (
        tagged_df.filter("role = 'quarantine'")
        .select("given.*", "invalid_columns")
        .drop("is_train")
    )
    VersionedTable(spark, f"{work_dir}/quarantine").publish(invalid_df)
    train_df = tagged_df.filter("role = 'train'").select("codes", "label")
    nodes = VersionedTable(spark, f"{work_dir}/nodes").publish(
        grow_deep_trees(train_df, task, threshold).drop("tree")
    )
    test_df = tagged_df.filter("role = 'test'").select("tested.*")
    return confusion_matrix(TreeModel(nodes).predict(test_df, task.target), task.target)
