"""ID3 expressions for creating and splitting tree nodes, shared by all trainers.

A node is a struct, and a tree is a table with one row per node:

- ``node_id``, ``parent_id``: the root has the lowest id and no parent. A child's id is a hash of its
  parent's id and its branch, so executors can assign ids without coordination.
- ``branch_value``: the value of the parent's split attribute that leads to this node, as a string.
- ``kind``: ``split``, ``leaf``, or ``empty`` for a declared value with no training rows.
- ``split_attribute``, ``gain``: set on splits. A split without them is *open*, i.e. not yet expanded.
- ``prediction``: the majority class of a leaf, as a string.
- ``depth``, ``path``: the node's location in the tree, such as 2 and ``/star_bucket=2/vine=true``.
- ``n_rows``, ``class_counts``: counts of the training rows that reach the node.
- ``unused``: the indices of the task's attributes that the node can still split on.
"""

from gainwood.functions.information import (
    snap_to_zero,
    argmax_with_tolerance,
    majority,
    node_kind,
    split_gain,
    total,
)
from gainwood.functions.sql import constant, let, literal_array, struct
from gainwood.task import Task

# A node with at most this many training rows becomes a leaf.
DEFAULT_THRESHOLD = 10000

NODE_FIELDS = {
    "node_id": "BIGINT",
    "parent_id": "BIGINT",
    "branch_value": "STRING",
    "kind": "STRING",
    "split_attribute": "STRING",
    "prediction": "STRING",
    "depth": "INT",
    "path": "STRING",
    "gain": "DOUBLE",
    "n_rows": "BIGINT",
    "class_counts": "ARRAY<BIGINT>",
    "unused": "ARRAY<INT>",
}
NODE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in NODE_FIELDS.items()
)


def root_node(
    task: Task,
    threshold: int | str,
    counts: str,
    node_id: str = "0L",
    allowed: str | None = None,
) -> str:
    """Build a root node from class counts. ``allowed`` restricts the tree to an array of attribute indices."""
    unused = allowed or f"sequence(0, {len(task.attributes) - 1})"
    return _new_node(
        task, threshold, counts, unused, node_id=node_id, depth="0", path="''"
    )


def update_node_counts(task: Task, threshold: int | str, node: str, counts: str) -> str:
    """Replace the class counts of a childless node and reapply the stopping rule."""
    location_fields = {
        name: f"{node}.{name}"
        for name in ("node_id", "parent_id", "branch_value", "depth", "path")
    }
    return _new_node(task, threshold, counts, f"{node}.unused", **location_fields)


def attribute_gains(counts: str, tables: str, unused: str) -> str:
    """Compute each attribute's gain from an array of contingency tables; null for attributes not in ``unused``."""
    gain = split_gain(counts, "_table")
    return f"transform({tables}, (_table, _position) -> IF(array_contains({unused}, _position), {gain}, NULL))"


def split_node(
    task: Task, threshold: int | str, node: str, tables: str, gains: str | None = None
) -> str:
    """Split a node on its best attribute, returning an array of the node followed by one child per declared value.

    ``tables`` holds the node's contingency table for each attribute. Gains are computed from these tables
    unless ``gains`` is provided. The best attribute is selected even if its gain is zero.
    """
    attribute_name = f"{constant(task.names, 'ARRAY<STRING>')}[_best]"
    values = f"{constant([attribute.texts for attribute in task.attributes], 'ARRAY<ARRAY<STRING>>')}[_best]"
    split_fields = {
        "kind": "'split'",
        "split_attribute": attribute_name,
        "prediction": "CAST(NULL AS STRING)",
        "gain": snap_to_zero("_gains[_best]"),
    }
    parent = struct(
        **{field: split_fields.get(field, f"{node}.{field}") for field in NODE_FIELDS}
    )
    child = _new_node(
        task,
        threshold,
        counts="_tables[_best][_code]",
        unused=f"array_remove({node}.unused, _best)",
        node_id=f"shiftrightunsigned(xxhash64({node}.node_id, _code), 1)",
        parent_id=f"{node}.node_id",
        branch_value="_value",
        depth=f"{node}.depth + 1",
        path=f"concat({node}.path, '/', {attribute_name}, '=', _value)",
    )
    return let(
        f"concat(array({parent}), transform({values}, (_value, _code) -> {child}))",
        _tables=tables,
        _gains=gains
        or attribute_gains(f"{node}.class_counts", "_tables", f"{node}.unused"),
        _best=argmax_with_tolerance("_gains"),
    )


def extend_route(route: str, unused: str, child_unused: str, place: str) -> str:
    """Derive the route of the node at index ``place`` in a ``split_node`` result from the split node's route.

    A *route* encodes the path from the root as integers: an attribute index and a value index per edge.
    """
    return f"IF({place} = 0, {route}, concat({route}, array_except({unused}, {child_unused}), array({place} - 1)))"


def _new_node(
    task: Task, threshold: int | str, counts: str, unused: str, **place: str
) -> str:
    """Build a node, using the stopping rule to mark it as empty, a leaf or an open split."""
    classes = literal_array(task.target.texts, "STRING")
    kind = node_kind(counts, "_n_rows", threshold, f"size({unused})")
    fields = {
        name: f"CAST(NULL AS {data_type})" for name, data_type in NODE_FIELDS.items()
    }
    fields.update(
        place,
        kind=kind,
        prediction=f"IF({kind} = 'leaf', {majority(counts, classes)}, NULL)",
        n_rows="_n_rows",
        class_counts=counts,
        unused=unused,
    )
    return let(struct(**fields), _n_rows=total(counts))
