"""Entropy, conditional entropy and information gain of attributes, for any number of groups at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gainwood.functions.information import (
    snap_to_zero,
    entropy,
    argmax_with_tolerance,
    split_gain,
    total,
    weighted_entropy,
)
from gainwood.functions.sql import array, literal, literal_array, quote
from gainwood.operators.counts import count_cells, count_values, summed_counts_sql
from gainwood.operators.frames import extend, summarize
from gainwood.task import Attribute, Task


def score_attributes(
    value_counts: DataFrame,
    target: Attribute,
    by: Sequence[str] = ("attribute",),
    **extra_aggs: str,
) -> DataFrame:
    """Compute information gain from ``class_counts``, given one input row per attribute value.

    Each ``by`` group is one attribute. The result has ``class_counts``, ``n_rows``, ``entropy``,
    ``conditional_entropy``, ``gain`` and any ``extra_aggs``, which may reference the per-value row count
    ``n_value``. All metrics are computed from plain sums, so attributes may have any cardinality.
    """
    value_stats = extend(
        value_counts,
        n_value=total("class_counts"),
        _bits=weighted_entropy("class_counts"),
    )
    totals = summarize(
        value_stats,
        by,
        class_counts=summed_counts_sql(target),
        _bits_left="sum(_bits)",
        **extra_aggs,
    )
    return totals.selectExpr(
        "* EXCEPT (_bits_left)",
        f"{total('class_counts')} AS n_rows",
        f"{entropy('class_counts')} AS entropy",
        "_bits_left / greatest(n_rows, 1L) AS conditional_entropy",
        f"{snap_to_zero('entropy - conditional_entropy')} AS gain",
    )


def with_attribute_gain(value_counts: DataFrame, target: Attribute) -> DataFrame:
    """Add the ``gain`` of each ``attribute`` to its per-value ``class_counts``. Requires low-cardinality attributes."""
    attribute_window = "OVER (PARTITION BY attribute)"
    contingency_tables = extend(
        value_counts,
        _all_counts=summed_counts_sql(target, over=attribute_window),
        _value_counts=f"collect_list(class_counts) {attribute_window}",
    )
    gain_sql = snap_to_zero(split_gain("_all_counts", "_value_counts"))
    return contingency_tables.selectExpr(
        "* EXCEPT (_all_counts, _value_counts)", f"{gain_sql} AS gain"
    )


def gain_from_cells(cells: DataFrame, task: Task, by: Sequence[str] = ()) -> DataFrame:
    """Apply ``score_attributes`` to every group and ``attribute`` of a task, starting from cell counts."""
    return score_attributes(
        count_values(cells, task, by), task.target, [*by, "attribute"]
    )


def information_gain(
    df: DataFrame, task: Task, by: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Count cells in a single pass over ``df`` and score them with ``gain_from_cells``."""
    return gain_from_cells(count_cells(df, task, by, weight), task, by)


def best_split(gains: DataFrame, task: Task, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``n_rows``, its highest-gain ``attribute`` and that attribute's ``gain``."""
    gain_aggs = (
        f"max(IF(attribute = {literal(name)}, entropy - conditional_entropy, NULL))"
        for name in task.names
    )
    groups = summarize(gains, by, n_rows="max(n_rows)", _gains=array(gain_aggs))
    return extend(groups, _best=argmax_with_tolerance("_gains")).selectExpr(
        *map(quote, by),
        "n_rows",
        f"{literal_array(task.names, 'STRING')}[_best] AS attribute",
        f"{snap_to_zero('_gains[_best]')} AS gain",
    )
