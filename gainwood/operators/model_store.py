"""Versioned storage for node tables: a store with one tree per group, and a registry of named models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gainwood.functions.sql import literal, quote
from gainwood.operators.frames import extend
from gainwood.operators.model import TreeModel
from gainwood.operators.prefix_sums import number_rows
from gainwood.operators.tree import STRUCTURE_COLUMNS
from gainwood.sources.versioned import VersionedTable
from gainwood.sources.workspace import materialize_rows


def append_trees(
    existing_nodes: DataFrame, new_nodes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Append newly trained trees, one per ``by`` group, to a node table. The ``by`` columns must be non-null.

    New node IDs continue from the highest existing ID, with parents numbered before their children.
    """
    id_offset = existing_nodes.selectExpr("coalesce(max(node_id) + 1, 0)").first()[0]
    new_nodes = materialize_rows(
        new_nodes.select(*map(quote, by), *STRUCTURE_COLUMNS, "prediction", "depth")
    )
    numbered = number_rows(new_nodes, "number", [*map(quote, by), "depth", "node_id"])
    parents = numbered.selectExpr(
        *map(quote, by), "node_id AS parent_id", "number AS parent_number"
    )
    with_parents = numbered.join(parents, [*by, "parent_id"], "left")
    renumbered = extend(
        with_parents,
        node_id=f"number + {id_offset}L",
        parent_id=f"parent_number + {id_offset}L",
    )
    return existing_nodes.union(renumbered.select(*map(quote, existing_nodes.columns)))


class TreeStore:
    """A node table with one tree per key value, such as a product. Its size may grow with the data."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._table = VersionedTable(spark, path)
        self._key = key

    def create(self, nodes: DataFrame) -> None:
        """Initialize the store with ``nodes`` if it does not exist yet."""
        if self._table.latest() is None:
            self._table.publish(nodes)

    def replace(self, keys: DataFrame, new_nodes: DataFrame) -> None:
        """Replace all trees for ``keys`` with ``new_nodes`` in one atomic commit, so no tree is ever partial."""
        existing_nodes = self.read()
        retained_nodes = existing_nodes.join(keys, self._key, "left_anti").select(
            *map(quote, existing_nodes.columns)
        )
        self._table.publish(append_trees(retained_nodes, new_nodes, [self._key]))

    def read(self) -> DataFrame:
        """Read the latest committed version of the node table."""
        return self._table.read()


class ModelRegistry:
    """Named models in one node table, plus a release table recording each model's target and release time."""

    def __init__(self, spark: SparkSession, path: str):
        self.nodes = VersionedTable(spark, f"{path}/saved_trees")
        self.releases = VersionedTable(spark, f"{path}/tree_releases")

    def create(self, nodes: DataFrame, releases: DataFrame) -> None:
        """Initialize the node and release tables, skipping any that already exist."""
        for table, df in ((self.nodes, nodes), (self.releases, releases)):
            if table.latest() is None:
                table.publish(df)

    def model(self, name: str | None) -> TreeModel:
        """Load a model by name. A model with no nodes produces null predictions."""
        return TreeModel(self.nodes.read().filter(f"model_name = {literal(name)}"))

    def live_name(self, target: str, apart_from: str | None = None) -> str | None:
        """Return the name of the latest released model for a target, or ``None``. Ties go to the greatest name."""
        released = self.releases.read().filter(
            f"target_name = {literal(target)} AND released_at IS NOT NULL AND NOT model_name <=> {literal(apart_from)}"
        )
        return released.selectExpr(
            "max(struct(released_at, model_name)).model_name"
        ).first()[0]

    def register(
        self, name: str, target: str, new_nodes: DataFrame, release: bool
    ) -> None:
        """Register a newly trained tree unless its name already exists, optionally as the latest release.

        Nodes are committed first, so an interruption never leaves a registered model without its tree.
        """
        name_filter = f"model_name = {literal(name)}"
        if (nodes := self.nodes.read()).filter(name_filter).isEmpty():
            self.nodes.publish(
                append_trees(
                    nodes, extend(new_nodes, model_name=literal(name)), ["model_name"]
                )
            )
        if (releases := self.releases.read()).filter(name_filter).isEmpty():
            next_release_time = "greatest(convert_timezone('UTC', localtimestamp()), max(released_at) + INTERVAL 1 SECOND)"
            entry = releases.selectExpr(
                f"{literal(name)} AS model_name",
                f"{literal(target)} AS target_name",
                f"IF({literal(release)}, {next_release_time}, NULL) AS released_at",
            )
            self.releases.publish(releases.unionByName(entry))


def content_addressed_name(nodes: DataFrame, target: str) -> str:
    """Build a model name by hashing a tree's nodes and training counts, so the same tree is never stored twice."""
    return nodes.selectExpr(
        f"concat({literal(target)}, '_', lower(hex(bit_xor(xxhash64(path, kind, split_attribute, class_counts)))))"
    ).first()[0]
