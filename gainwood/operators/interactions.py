"""Pairwise attribute redundancy and interaction scores, and forward feature selection."""

from collections.abc import Sequence
from itertools import combinations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from gainwood.functions.information import GAIN_TOLERANCE, snap_to_zero, entropy, total
from gainwood.functions.sql import constant
from gainwood.operators.counts import count_classes, summed_counts_sql
from gainwood.operators.domains import encode_rows, encoded_target
from gainwood.operators.frames import extend, create_local_frame, spread
from gainwood.operators.gain import score_attributes
from gainwood.task import Task


def score_attribute_pairs(df: DataFrame, task: Task) -> DataFrame:
    """Score all attribute pairs in one pass over the clean rows, with ``attribute_a`` preceding ``attribute_b``.

    ``joint_gain`` is the gain of the pair treated as one attribute, ``interaction`` is the joint gain minus
    both individual gains, and ``mutual_information`` is measured between the two attributes.
    """
    pairs = list(combinations(range(len(task.attributes)), 2))
    pairs_sql = constant(
        [{"first": a, "second": b} for a, b in pairs],
        "ARRAY<STRUCT<first INT, second INT>>",
    )
    paired = spread(encode_rows(df, task)).selectExpr(
        "*", f"posexplode({pairs_sql}) AS (_pair, _of)"
    )
    # Pack the pair index and both value codes into a single long, which is the cheapest grouping key.
    radix = max(1, *(len(attribute.values) for attribute in task.attributes))
    keyed = extend(
        paired,
        _key=f"(_pair * {radix}L + codes[_of.first]) * {radix} + codes[_of.second]",
    )
    target = encoded_target(task)
    cells = count_classes(keyed, target, ["_key"]).selectExpr(
        f"int(_key DIV {radix**2}) AS _pair",
        f"_key DIV {radix} AS _a",
        f"pmod(_key, {radix}) AS _b",
        "class_counts",
    )
    # The windows process only one row per combination of two declared values.
    marginals = extend(
        cells.repartition("_pair"),
        _of_a=summed_counts_sql(target, over="OVER (PARTITION BY _pair, _a)"),
        _of_b=summed_counts_sql(target, over="OVER (PARTITION BY _pair, _b)"),
    )
    scores = score_attributes(
        marginals,
        target,
        ["_pair"],
        _left_by_a=f"sum(n_value * {entropy('_of_a')}) / sum(n_value)",
        _left_by_b=f"sum(n_value * {entropy('_of_b')}) / sum(n_value)",
        _overlap=f"sum(n_value * log2(n_value / {total('_of_a')} / {total('_of_b')})) / sum(n_value)",
    )
    pair_names = constant(list(combinations(task.names, 2)), "ARRAY<ARRAY<STRING>>")
    return scores.selectExpr(
        f"{pair_names}[_pair][0] AS attribute_a",
        f"{pair_names}[_pair][1] AS attribute_b",
        "gain AS joint_gain",
        f"{snap_to_zero('_left_by_a + _left_by_b - conditional_entropy - entropy')} AS interaction",
        f"{snap_to_zero('_overlap + log2(n_rows)')} AS mutual_information",
    )


def select_forward(df: DataFrame, task: Task, n_steps: int) -> DataFrame:
    """Greedily select attributes, at each step adding the one that maximizes ``joint_gain`` on the clean rows.

    Each ``step`` scores all remaining candidates in one pass over the cached rows. ``n_combinations``
    is the number of distinct value combinations observed for the selected attributes.
    """
    encoded = spread(encode_rows(df, task)).persist(StorageLevel.MEMORY_AND_DISK)
    steps = []
    try:
        for step in range(1, min(n_steps, len(task.attributes)) + 1):
            best = _best_next_attribute(
                encoded, task, [prior_step["attribute"] for prior_step in steps]
            )
            if best is None:
                break
            steps.append({"step": step, **best})
    finally:
        encoded.unpersist()
    return create_local_frame(
        df.sparkSession,
        steps,
        "step INT, attribute STRING, joint_gain DOUBLE, n_combinations BIGINT",
    )


def _best_next_attribute(
    encoded: DataFrame, task: Task, selected: Sequence[str]
) -> dict | None:
    selected_cols = {
        f"code_{position}": f"codes[{position}]"
        for position in map(task.names.index, selected)
    }
    exploded = extend(encoded, **selected_cols).selectExpr(
        "label", *selected_cols, "posexplode(codes) AS (position, code)"
    )
    candidates = exploded.filter(
        ~exploded.position.isin([task.names.index(name) for name in selected])
    )
    target = encoded_target(task)
    joint_counts = count_classes(
        candidates, target, [*selected_cols, "position", "code"]
    )
    scores = score_attributes(
        joint_counts, target, ["position"], n_combinations="count(*)"
    ).collect()
    if not scores:
        return None
    min_entropy = min(row.conditional_entropy for row in scores)
    best = min(
        (
            row
            for row in scores
            if row.conditional_entropy <= min_entropy + GAIN_TOLERANCE
        ),
        key=lambda row: row.position,
    )
    return {
        "attribute": task.names[best.position],
        "joint_gain": best.gain,
        "n_combinations": best.n_combinations,
    }
