"""Reference implementations of the tree algorithms on lists of dicts, used to verify the Spark operators."""

import math
from collections import Counter

from gainwood.task import Task


def text(value) -> str | None:
    if value is None:
        return None
    return str(value).lower() if isinstance(value, bool) else str(value)


def is_clean(row: dict, task: Task) -> bool:
    return all(
        row[column.name] in column.values for column in (*task.attributes, task.target)
    )


def entropy(counts) -> float:
    return sum(n / sum(counts) * math.log2(sum(counts) / n) for n in counts if n)


def gain(table: list[list[int]]) -> float:
    """Compute the information gain of a contingency table with one list of class counts per value."""
    totals = [sum(column) for column in zip(*table)]
    return entropy(totals) - sum(
        sum(counts) / sum(totals) * entropy(counts) for counts in table if any(counts)
    )


def id3(
    rows: list[dict], task: Task, threshold: int, attributes=None, path: str = ""
) -> list[tuple]:
    """Train an ID3 tree and return ``(path, kind, split_attribute, gain, prediction, n_rows)`` for each node."""
    attributes = task.attributes if attributes is None else attributes

    def count_classes(subset: list[dict]) -> list[int]:
        return [
            sum(row[task.target.name] == label for row in subset)
            for label in task.target.values
        ]

    def split_rows(attribute) -> list[list[dict]]:
        return [
            [row for row in rows if row[attribute.name] == value]
            for value in attribute.values
        ]

    counts = count_classes(rows)
    if not rows:
        return [(path, "empty", None, None, None, 0)]
    if len(rows) <= threshold or len(rows) in counts or not attributes:
        return [
            (
                path,
                "leaf",
                None,
                None,
                text(task.target.values[counts.index(max(counts))]),
                len(rows),
            )
        ]
    gains = {
        attribute: gain([count_classes(branch) for branch in split_rows(attribute)])
        for attribute in attributes
    }
    best = next(
        attribute
        for attribute in attributes
        if gains[attribute] >= max(gains.values()) - 1e-12
    )
    nodes = [
        (
            path,
            "split",
            best.name,
            gains[best] if gains[best] >= 1e-9 else 0.0,
            None,
            len(rows),
        )
    ]
    remaining = [attribute for attribute in attributes if attribute != best]
    for value, branch in zip(best.values, split_rows(best)):
        nodes += id3(
            branch, task, threshold, remaining, f"{path}/{best.name}={text(value)}"
        )
    return nodes


def trace_path(nodes: list[dict], row: dict) -> list[dict]:
    """Return the nodes on a row's decision path through a stored tree."""
    path = [min(nodes, key=lambda node: node["node_id"])]
    while (
        path[-1]["kind"] == "split"
        and (value := text(row.get(path[-1]["split_attribute"]))) is not None
    ):
        branch = (path[-1]["node_id"], value)
        child = next(
            (
                node
                for node in nodes
                if (node["parent_id"], node["branch_value"]) == branch
            ),
            None,
        )
        if child is None:
            break
        path.append(child)
    return path


def predict(nodes: list[dict], row: dict) -> str | None:
    last_node = trace_path(nodes, row)[-1]
    return last_node["prediction"] if last_node["kind"] == "leaf" else None


def prune(samples: list[tuple[list[dict], str]]) -> list[tuple]:
    """Apply reduced-error pruning to a subtree, given ``(decision path, label)`` samples that start at its root.

    Returns ``(node_id, kind, prediction, n_rows, n_errors, was_pruned)`` tuples, with the subtree root first.
    """
    node = samples[0][0][0]
    prediction = node["prediction"] if node["kind"] == "leaf" else None
    n_errors = sum(len(path) == 1 and label != prediction for path, label in samples)
    child_samples = [(path[1:], label) for path, label in samples if len(path) > 1]
    descendants = []
    for child_id in {path[0]["node_id"] for path, _ in child_samples}:
        subtree = prune(
            [sample for sample in child_samples if sample[0][0]["node_id"] == child_id]
        )
        n_errors += subtree[0][4]
        descendants += subtree
    majority_label, n_majority = Counter(
        sorted(label for _, label in samples)
    ).most_common(1)[0]
    if node["kind"] == "split" and len(samples) - n_majority <= n_errors:
        return [
            (
                node["node_id"],
                "leaf",
                majority_label,
                len(samples),
                len(samples) - n_majority,
                True,
            )
        ]
    return [
        (node["node_id"], node["kind"], prediction, len(samples), n_errors, False),
        *descendants,
    ]
