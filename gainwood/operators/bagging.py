"""Bagging: train trees on bootstrap samples and predict by majority vote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gainwood.functions.draws import DEFAULT_SEED, poisson
from gainwood.functions.information import majority
from gainwood.functions.sql import array, literal_array, quote
from gainwood.operators.counts import class_counts_sql
from gainwood.operators.deep_trees import Threshold, grow_deep_trees
from gainwood.operators.domains import clean_rows, encode_rows
from gainwood.operators.encoded import count_tree_votes
from gainwood.operators.frames import extend, replicate_rows, spread, summarize
from gainwood.operators.model import TreeModel
from gainwood.operators.tree import STRUCTURE_COLUMNS
from gainwood.sources.workspace import materialize_rows
from gainwood.task import Attribute, Task

# Maximum number of nodes to send to every task (16 MB of arrays).
MAX_SHIPPED_NODES = 500_000


def train_bagged_trees(
    rows: DataFrame,
    task: Task,
    key: str,
    threshold: Threshold,
    n_trees: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train trees on bootstrap samples of the clean rows and return their nodes by ``tree``. ``key`` must be unique.

    Sampling assigns each row a Poisson(1) weight, so no rows are copied and all trees train in the same passes.
    """
    encoded = spread(encode_rows(rows, task, [f"{quote(key)} AS key"]))
    return grow_deep_trees(
        encoded, task, threshold, n_trees, weight=poisson(seed, "tree", "key")
    )


def predict_by_vote(
    rows: DataFrame, nodes: DataFrame, task: Task, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, the majority-vote ``prediction`` and its ``n_votes`` for each clean row.

    A tree abstains when a row reaches an empty node. Ties go to the class that sorts first. A forest
    that is too large to send to the tasks is joined to the rows instead.
    """
    passthrough_cols = [quote(name) for name in keep]
    if nodes.count() <= MAX_SHIPPED_NODES:
        forest = nodes.select(*STRUCTURE_COLUMNS, "prediction").toArrow().to_pylist()
        vote_counts = count_tree_votes(
            spread(encode_rows(rows, task, passthrough_cols)), task, forest
        )
    else:
        vote_counts = _vote_by_joins(rows, nodes, task, keep)
    classes = sorted(task.target.values)
    votes = array(f"votes[{task.target.values.index(label)}]" for label in classes)
    top_class = majority(
        f"CAST({votes} AS ARRAY<BIGINT>)", literal_array(classes, task.target.data_type)
    )
    return vote_counts.selectExpr(
        *passthrough_cols,
        f"IF(array_max(votes) > 0, {top_class}, NULL) AS prediction",
        "int(array_max(votes)) AS n_votes",
    )


def _vote_by_joins(
    rows: DataFrame, nodes: DataFrame, task: Task, keep: Sequence[str]
) -> DataFrame:
    projected = clean_rows(rows, task).select(
        *map(quote, dict.fromkeys([*keep, *task.names]))
    )
    rows_with_id = materialize_rows(
        extend(projected, _voter="monotonically_increasing_id()")
    )
    tree_ids = [tree_id for (tree_id,) in nodes.select("tree").distinct().collect()]
    routed = TreeModel(nodes, by=["tree"]).route(
        replicate_rows(rows_with_id, "tree", tree_ids)
    )
    return summarize(
        routed,
        ["_voter", *keep],
        votes=class_counts_sql(Attribute("prediction", task.target.texts)),
    )
