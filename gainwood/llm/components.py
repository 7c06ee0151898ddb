"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame

from gainwood.operators.frames import extend, summarize
from gainwood.operators.joins import lookup_join
from gainwood.sources.scratch import Scratch


class ConnectedComponents:
    """Incremental connected components over integer nodes. Each is identified by its smallest node, its *root*.

    Each iteration hooks every root to its smallest neighbour and compresses paths by pointer jumping,
    so the iteration count is logarithmic in the component size. To handle skew, the edges of high-degree
    nodes are aggregated map-side, and joins on those nodes are broadcast or salted.
    """

    def __init__(self, scratch: Scratch):
        self._scratch = scratch
        self._roots = None

    def link(self, edges: DataFrame) -> None:
        """Merge the components of nodes ``a`` and ``b`` for each edge."""
        edges = self._scratch.store(edges)
        while not (
            edges := self._scratch.store(self._between_classes(edges))
        ).isEmpty():
            new_roots = self._flatten(
                summarize(edges, ["b"], root="min(a)").toDF("node", "root")
            )
            if self._roots:
                new_roots = self._scratch.store(
                    new_roots.unionByName(
                        _replace_with_parent(self._roots, "root", new_roots, "node")
                    )
                )
            self._roots = new_roots

    def label(self, df: DataFrame, salt_expr: str) -> DataFrame:
        """Add the ``root`` of each row's ``node``. ``salt_expr`` salts the join and should vary within a node."""
        df = extend(df, root="node")
        return (
            _replace_with_parent(df, "root", self._roots, salt_expr)
            if self._roots
            else df
        )

    def _between_classes(self, edges: DataFrame) -> DataFrame:
        if self._roots:
            edges = _replace_with_parent(
                _replace_with_parent(edges, "a", self._roots, "b"),
                "b",
                self._roots,
                "a",
            )
        return (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    def _flatten(self, parents: DataFrame) -> DataFrame:
        while True:
            parents = self._scratch.store(parents)
            if (
                parents.selectExpr("root AS node")
                .distinct()
                .join(parents, "node", "semi")
                .isEmpty()
            ):
                return parents
            parents = _replace_with_parent(parents, "root", parents, "node")


def _replace_with_parent(
    df: DataFrame, node_col: str, parents: DataFrame, salt_expr: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if it has one."""
    joined_df = lookup_join(
        df,
        parents.selectExpr(f"node AS {node_col}", "root AS parent"),
        node_col,
        salt_expr,
    )
    return extend(joined_df, **{node_col: f"coalesce(parent, {node_col})"}).select(
        df.columns
    )
