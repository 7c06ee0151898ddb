"""Per-group class counts, the sufficient statistics for entropy, information gain and tree training.

Counts are stored in a ``class_counts`` array column with one entry per target class. A *cell* is one
combination of values of all the task's attributes, so cell counts fully summarize a table: the
helpfulness task has 36 cells regardless of the number of reviews. Counting uses map-side partial
aggregation, so a skewed group costs no more to shuffle than any other.
"""

from collections.abc import Iterable, Sequence
from itertools import islice, product

from pyspark.sql import DataFrame

from gainwood.functions.information import majority, node_kind, total
from gainwood.functions.sql import (
    array,
    as_text,
    constant,
    literal,
    literal_array,
    quote,
)
from gainwood.operators.frames import (
    extend,
    aliased_columns,
    unpivot_as_text,
    summarize,
)
from gainwood.task import Attribute, Task

# Maximum number of cells stored in a single row. Tasks with more cells are trained level by level.
MAX_CELLS = 1024

_COUNT_COLUMNS = ("class_counts", "test_counts")


def class_counts_sql(target: Attribute, weight: str = "1L") -> str:
    """Return a SQL aggregate that counts rows per class, ignoring rows with an undeclared class."""
    sum_exprs = (
        f"sum(IF({target.value_sql()} = {literal(value)}, {weight}, 0L))"
        for value in target.values
    )
    return _counts_array(sum_exprs)


def summed_counts_sql(
    target: Attribute, counts_col: str = "class_counts", over: str = ""
) -> str:
    """Return a SQL aggregate that sums class counts element-wise, or a window function given an ``OVER`` clause."""
    return _counts_array(
        f"sum({counts_col}[{index}]) {over}" for index in range(len(target.values))
    )


def zero_counts_sql(target: Attribute) -> str:
    """Return a SQL array literal with a zero count for each class."""
    return literal_array([0] * len(target.values), "BIGINT")


def get_count_columns(counts: DataFrame) -> list[str]:
    """Return the count columns (``class_counts``, ``test_counts``) present in the DataFrame."""
    return [name for name in _COUNT_COLUMNS if name in counts.columns]


def count_classes(
    df: DataFrame, target: Attribute, by: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Compute ``class_counts`` per group, weighting each row by ``weight``."""
    return summarize(df, by, class_counts=class_counts_sql(target, weight))


def count_cells(
    df: DataFrame, task: Task, by: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Compute ``class_counts`` for each observed cell in each group."""
    return count_classes(df, task.target, [*by, *task.names], weight)


def count_holdout_cells(
    df: DataFrame, task: Task, by: Sequence[str] = (), **aggregations: str
) -> DataFrame:
    """Compute training ``class_counts`` and ``test_counts`` per cell, based on the ``is_train`` column.

    Both are computed in one pass, so training and evaluation always agree on a row's split.
    Rows with a null ``is_train`` contribute only to the additional ``aggregations``.
    """
    return summarize(
        df,
        [*by, *task.names],
        class_counts=class_counts_sql(task.target, "IF(is_train, 1L, 0L)"),
        test_counts=class_counts_sql(task.target, "IF(NOT is_train, 1L, 0L)"),
        **aggregations,
    )


def merge_counts(
    counts: DataFrame, target: Attribute, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up counts to the coarser grouping ``by``."""
    return summarize(
        counts,
        by,
        **{name: summed_counts_sql(target, name) for name in get_count_columns(counts)},
    )


def declared_cells_sql(task: Task, limit: int | None = None) -> str:
    """Return a SQL array with one struct per combination of attribute values, optionally only the first ``limit``."""
    if (limit or task.n_cells) > MAX_CELLS:
        raise ValueError(
            f"the task has {task.n_cells} cells, and at most {MAX_CELLS} can be listed"
        )
    combinations = islice(
        product(*(attribute.values for attribute in task.attributes)), limit
    )
    fields = ", ".join(
        f"{quote(attribute.name)}: {attribute.data_type}"
        for attribute in task.attributes
    )
    return constant(
        [dict(zip(task.names, values)) for values in combinations],
        f"ARRAY<STRUCT<{fields}>>",
    )


def with_empty_cells(cells: DataFrame, task: Task, by: Sequence[str] = ()) -> DataFrame:
    """Append a zero-count row for each declared cell in each group, so aggregates include unobserved values."""
    return _append_zero_counts(cells, task, by, declared_cells_sql(task))


def with_placeholder_cell(cells: DataFrame, task: Task) -> DataFrame:
    """Append one zero-count row, so every experiment configuration produces a tree even on empty input."""
    return _append_zero_counts(cells, task, (), declared_cells_sql(task, limit=1))


def count_values(cells: DataFrame, task: Task, by: Sequence[str] = ()) -> DataFrame:
    """Compute each attribute's contingency table: ``class_counts`` by group, ``attribute`` and ``value``."""
    unpivoted_df = unpivot_as_text(cells, task.names, keep=[*by, "class_counts"])
    return merge_counts(unpivoted_df, task.target, [*by, "attribute", "value"])


def count_column_values(
    df: DataFrame, columns: Sequence[str], target: Attribute, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``count_values`` from raw rows, when column count or cardinality is too high to benefit from cells."""
    return count_classes(
        unpivot_as_text(df, columns, keep=[*by, target.name]),
        target,
        [*by, "attribute", "value"],
    )


def weighted_rows(
    counts: DataFrame, target: Attribute, counts_col: str = "class_counts"
) -> DataFrame:
    """Explode counts into one row per class, including zero counts, adding the target column and ``n_rows``."""
    explode_expr = f"inline(arrays_zip({target.domain_sql()}, {counts_col})) AS ({quote(target.name)}, n_rows)"
    return counts.selectExpr("*", explode_expr)


def holdout_rows(cells: DataFrame, target: Attribute) -> DataFrame:
    """Explode hold-out cells like ``weighted_rows``, adding ``n_train`` and ``n_test``."""
    zipped_counts = f"arrays_zip({target.domain_sql()}, class_counts, test_counts)"
    return cells.selectExpr(
        "*", f"inline({zipped_counts}) AS ({quote(target.name)}, n_train, n_test)"
    )


def class_distribution(counts: DataFrame, target: Attribute) -> DataFrame:
    """Return ``n_rows`` per group and class, with the group total ``n_group`` and their ratio ``share``."""
    return weighted_rows(counts, target).selectExpr(
        "* EXCEPT (class_counts)",
        f"{total('class_counts')} AS n_group",
        "try_divide(n_rows, n_group) AS share",
    )


def majority_class(counts: DataFrame, target: Attribute) -> DataFrame:
    """Return each group's ``n_rows``, its most frequent class ``majority`` and that class's count ``n_majority``."""
    return counts.selectExpr(
        "* EXCEPT (class_counts)",
        f"{total('class_counts')} AS n_rows",
        f"{majority('class_counts', target.domain_sql())} AS majority",
        "array_max(class_counts) AS n_majority",
    )


def enumerate_possible_nodes(cells: DataFrame, task: Task, threshold: int) -> DataFrame:
    """List every possible tree node for the task, with the ``kind`` assigned by the stopping rule.

    Attributes that a node constrains are shown as string values, and unconstrained ones as ``*``.
    """
    cube = with_empty_cells(cells, task).cube(*map(quote, task.names))
    nodes = cube.agg(
        *aliased_columns(
            class_counts=summed_counts_sql(task.target),
            n_free="bit_count(grouping_id())",
        )
    )
    return extend(nodes, n_rows=total("class_counts")).selectExpr(
        *(f"coalesce({as_text(name)}, '*') AS {quote(name)}" for name in task.names),
        "n_rows",
        "class_counts",
        f"{node_kind('class_counts', 'n_rows', threshold, 'n_free')} AS kind",
        f"IF(kind = 'leaf', {majority('class_counts', task.target.domain_sql())}, NULL) AS prediction",
    )


def _append_zero_counts(
    cells: DataFrame, task: Task, by: Sequence[str], cells_expr: str
) -> DataFrame:
    groups = (
        cells.select(*map(quote, by)).distinct()
        if by
        else cells.sparkSession.range(0, 1, numPartitions=1)
    )
    zero_exprs = (
        f"{zero_counts_sql(task.target)} AS {name}" for name in get_count_columns(cells)
    )
    empty_cells = groups.selectExpr(
        *map(quote, by), f"inline({cells_expr})", *zero_exprs
    )
    return cells.unionByName(empty_cells, allowMissingColumns=True)


def _counts_array(sum_exprs: Iterable[str]) -> str:
    return f"CAST({array(f'coalesce({sum_expr}, 0L)' for sum_expr in sum_exprs)} AS ARRAY<BIGINT>)"
