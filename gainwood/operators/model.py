"""Score rows with decision trees stored as a node table."""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from gainwood.functions.sql import quote
from gainwood.operators.frames import extend
from gainwood.operators.joins import MAX_BROADCAST_ROWS
from gainwood.operators.routing import route_by_joins, route_by_lookups
from gainwood.operators.tree import STRUCTURE_COLUMNS, Tree
from gainwood.task import Attribute

# Maximum number of nodes inlined as query plan literals. Their SQL text is parsed and shipped with every stage.
MAX_INLINE_NODES = 20_000


class TreeModel:
    """A scoring model backed by a node table, with one tree per ``by`` group.

    A row starts at the root of its group's tree. At a split it moves to the child whose
    ``branch_value`` equals the row's split attribute value, compared as strings. It stops at a
    non-split node or when no child matches; nulls and missing columns never match.
    Only leaves produce predictions: there is no fallback to a parent.

    ``columns`` lists extra node columns to add to the output. A small node table is inlined as
    literal lookups. A larger one stays distributed and is joined level by level, using a broadcast join
    for levels of up to ``max_broadcast_nodes`` nodes and a salted join otherwise. If the whole table
    exceeds that limit, small trees are each packed into one row and joined once instead.
    """

    def __init__(
        self,
        nodes: DataFrame,
        by: Sequence[str] = (),
        columns: Sequence[str] = (),
        max_broadcast_nodes: int = MAX_BROADCAST_ROWS,
    ):
        self.nodes = nodes.selectExpr(
            *map(quote, [*by, *STRUCTURE_COLUMNS, *columns]),
            "IF(kind = 'leaf', prediction, NULL) AS prediction",
        )
        self._by = list(by)
        self._outcome = ["node_id", "prediction", *columns]
        self._max_broadcast_nodes = max_broadcast_nodes

    @cached_property
    def tree(self) -> Tree:
        """The model's single tree, collected to the driver for structural analysis even if too large to inline."""
        if self._by:
            raise ValueError("this needs a model of a single tree")
        if self._trees is None:
            return Tree([row.asDict() for row in self.nodes.collect()])
        return self._trees.get((), Tree([]))

    def route(self, df: DataFrame) -> DataFrame:
        """Add the ``node_id``, string ``prediction``, extra columns and ``depth`` of each row's terminal node.

        These overwrite existing columns of the same name, and are null for rows whose group has no tree.
        """
        passthrough_cols = [
            name for name in df.columns if name not in (*self._outcome, "depth")
        ]
        if self._trees is None:
            return route_by_joins(
                df,
                passthrough_cols,
                self.nodes,
                self._outcome,
                self._by,
                self._max_broadcast_nodes,
            )
        return route_by_lookups(
            df, passthrough_cols, self.nodes, self._outcome, self._by, self._trees
        )

    def predict(self, df: DataFrame, target: Attribute) -> DataFrame:
        """Apply ``route``, cast the prediction to the target type, and add ``is_correct`` if ``df`` has the target."""
        if target.name in (*self._outcome, "depth"):
            raise ValueError(
                f"rename the target, as scoring adds a column called {target.name}"
            )
        scored = extend(
            self.route(df), prediction=f"CAST(prediction AS {target.data_type})"
        )
        if target.name not in df.columns:
            return scored
        return extend(
            scored, is_correct=f"coalesce(prediction = {target.value_sql()}, false)"
        )

    @cached_property
    def _trees(self) -> dict[tuple, Tree] | None:
        """The trees keyed by group, or ``None`` if the node table is too large to inline."""
        limit = min(MAX_INLINE_NODES, self._max_broadcast_nodes)
        rows = self.nodes.take(limit + 1)
        if len(rows) > limit:
            return None
        nodes_by_group = defaultdict(list)
        for row in rows:
            nodes_by_group[row[: len(self._by)]].append(row.asDict())
        return {key: Tree(nodes) for key, nodes in nodes_by_group.items()}
