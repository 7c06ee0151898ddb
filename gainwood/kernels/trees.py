"""Vectorized tree traversal for encoded rows, over multiple trees or repeatedly over one tree."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gainwood.kernels.arrays import from_bytes, to_bytes, to_lists, to_matrix

Batches = Iterator[pa.RecordBatch]


class FlatTrees(NamedTuple):
    """Trees flattened into arrays indexed by node."""

    roots: np.ndarray  # node index of each tree's root
    attribute: np.ndarray  # split attribute of each node, or -1 for terminal nodes
    first_branch: np.ndarray  # offset of each node's first branch in ``branches``
    branches: np.ndarray  # child node index of each branch
    outcome: (
        np.ndarray
    )  # output value for rows that end at each node, or -1 if there is none
    n_values: np.ndarray  # cardinality of each attribute's domain
    n_classes: int


class TargetNodes(NamedTuple):
    """Nodes to aggregate in one pass. ``trees`` holds only the paths to them, and its outcomes index ``node_ids``."""

    trees: FlatTrees
    tree_ids: np.ndarray  # sorted ascending, aligned with the roots
    node_ids: np.ndarray


def traverse_trees(
    trees: FlatTrees, codes: np.ndarray, row_idx: np.ndarray, tree_idx: np.ndarray
) -> np.ndarray:
    """Return the outcome for each (row, tree) pair, where ``row_idx`` indexes the rows of ``codes``."""
    node_idx = trees.roots[tree_idx]
    (active,) = np.nonzero(trees.attribute[node_idx] >= 0)
    while len(active):
        parents = node_idx[active]
        children = trees.branches[
            trees.first_branch[parents]
            + codes[row_idx[active], trees.attribute[parents]]
        ]
        node_idx[active] = children
        active = active[trees.attribute[children] >= 0]
    return trees.outcome[node_idx]


def pack_blocks(n_classes: int, batches: Batches) -> Batches:
    """Pack each batch of ``codes``, ``label``, ``weights`` and ``first_tree`` into one row containing the
    serialized ``block``, its ``n_rows``, and the weighted ``class_counts`` per tree.
    """
    for batch in batches:
        codes = to_matrix(batch["codes"])
        labels = batch["label"].to_numpy()
        weights = to_matrix(batch["weights"])
        class_counts = weights.T @ np.eye(n_classes, dtype=np.int64)[labels]
        block = to_bytes(codes, labels, weights, batch["first_tree"].to_numpy())
        yield pa.record_batch(
            {
                "block": [block],
                "n_rows": [len(batch)],
                "class_counts": [class_counts.tolist()],
            }
        )


def count_tables(targets: TargetNodes, batches: Batches) -> Batches:
    """Aggregate packed blocks into ``class_counts`` for each observed ``node_id`` and ``value``.

    ``value`` is an index into the concatenated domains of all attributes.
    """
    trees = targets.trees
    counts = np.zeros(
        (len(targets.node_ids), trees.n_values.sum(), trees.n_classes), np.int64
    )
    value_offsets = trees.n_values.cumsum() - trees.n_values
    for block in (block.as_py() for batch in batches for block in batch["block"]):
        codes, labels, weights, first_tree = from_bytes(block)
        row_idx, tree_offset = np.nonzero(weights)
        tree_id = first_tree.astype(np.int64)[row_idx] + tree_offset
        tree_idx = targets.tree_ids[:-1].searchsorted(tree_id)
        target_idx = traverse_trees(trees, codes, row_idx, tree_idx)
        is_target = (target_idx >= 0) & (targets.tree_ids[tree_idx] == tree_id)
        row_idx = row_idx[is_target]
        tree_offset = tree_offset[is_target]
        target_idx = target_idx[is_target]
        cell_idx = (value_offsets + codes) * trees.n_classes + labels[:, None]
        flat_idx = target_idx[:, None] * counts[0].size + cell_idx[row_idx]
        np.add.at(
            counts.reshape(-1),
            flat_idx.ravel(),
            weights[row_idx, tree_offset].astype(np.int64).repeat(codes.shape[1]),
        )
    nodes, values = np.nonzero(counts.any(axis=2))
    yield pa.record_batch(
        {
            "node_id": targets.node_ids[nodes],
            "value": values,
            "class_counts": to_lists(counts[nodes, values]),
        }
    )


def count_votes(trees: FlatTrees, batches: Batches) -> Batches:
    """Replace each row's ``codes`` with ``votes``, the number of trees that predict each class."""
    for batch in batches:
        row_idx, tree_idx = np.indices((len(batch), len(trees.roots))).reshape(2, -1)
        predictions = traverse_trees(
            trees, to_matrix(batch["codes"]), row_idx, tree_idx
        ).reshape(len(batch), -1, 1)
        votes = (predictions == np.arange(trees.n_classes)).sum(axis=1)
        yield batch.drop_columns("codes").append_column("votes", to_lists(votes))


def count_swapped_hits(trees: FlatTrees, batches: Batches) -> Batches:
    """Count correct predictions on the original rows, then with each attribute in turn taken from ``shuffled``."""
    for batch in batches:
        codes, shuffled, labels = (
            to_matrix(batch["codes"]),
            to_matrix(batch["shuffled"]),
            batch["label"].to_numpy(),
        )
        row_idx, attr_idx = np.arange(len(batch)), np.arange(codes.shape[1])
        n_correct, *n_correct_swapped = (
            np.sum(
                traverse_trees(
                    trees,
                    np.where(attr_idx == swapped_idx, shuffled, codes),
                    row_idx,
                    np.zeros_like(row_idx),
                )
                == labels
            )
            for swapped_idx in (-1, *attr_idx)
        )
        totals = {
            "n_rows": np.full_like(attr_idx, len(batch)),
            "n_correct": np.full_like(attr_idx, n_correct),
        }
        yield pa.record_batch(
            {"position": attr_idx, **totals, "n_correct_swapped": n_correct_swapped}
        )
