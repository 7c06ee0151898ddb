"""In-memory representation of a single decision tree."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

# Node table columns needed to route rows through the tree.
STRUCTURE_COLUMNS = ("node_id", "parent_id", "branch_value", "kind", "split_attribute")


class Tree:
    """A tree whose nodes are dicts of column values, rooted at the node with the lowest ``node_id``."""

    def __init__(self, nodes: Sequence[dict]):
        self.root = min(nodes, key=lambda node: node["node_id"], default=None)
        self._children = defaultdict(list)
        for node in nodes:
            if node is not self.root and node["branch_value"] is not None:
                self._children[node["parent_id"]].append(node)

    def children(self, node: dict) -> list[dict]:
        """Return the node's children, or an empty list if it does not split."""
        has_split = node["kind"] == "split" and node["split_attribute"] is not None
        return self._children[node["node_id"]] if has_split else []

    def lineages(self) -> Iterator[tuple[dict, ...]]:
        """Yield the path from the root to each reachable node, in breadth-first order."""
        paths = [(self.root,)] if self.root else []
        while paths:
            yield from paths
            paths = [
                (*path, child) for path in paths for child in self.children(path[-1])
            ]

    def outline(
        self, node: dict | None = None, branch_label: str = "all", depth: int = 0
    ) -> Iterator[str]:
        """Render a trained tree as text, yielding one line per node, indented under its parent."""
        node = node or self.root
        descriptions = {
            "split": f"split on {node['split_attribute']}",
            "leaf": f"predict {node['prediction']}",
        }
        yield f"{'  ' * depth}{branch_label} ({node['n_rows']} rows): {descriptions.get(node['kind'], 'no prediction')}"
        for child in self.children(node):
            yield from self.outline(
                child, f"{node['split_attribute']} = {child['branch_value']}", depth + 1
            )
