"""Feature screening: score unused columns, alternative bucket bounds and words, and measure drift over time."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame

from gainwood.functions.information import (
    GAIN_TOLERANCE,
    snap_to_zero,
    subtract_counts,
    split_gain,
    total,
)
from gainwood.functions.sql import (
    array,
    constant,
    literal,
    literal_array,
    quote,
    struct,
)
from gainwood.kernels.words import count_words
from gainwood.operators.counts import (
    count_cells,
    count_classes,
    count_column_values,
    merge_counts,
    zero_counts_sql,
)
from gainwood.operators.frames import extend, spread
from gainwood.operators.gain import score_attributes
from gainwood.task import Attribute, Task

# Entropy of an attribute's value distribution, as an aggregate expression for ``score_attributes``.
_VALUE_ENTROPY = "IF(count(*) = 1, 0D, log2(sum(n_value)) - sum(n_value * log2(n_value)) / sum(n_value))"


def score_columns(
    df: DataFrame, columns: Sequence[str], target: Attribute
) -> DataFrame:
    """Score columns of any cardinality as candidate attributes, treating null as a separate value.

    An ID column has high gain only because most of its values are unique. Use ``n_values``,
    ``n_single`` and ``gain_ratio`` (gain divided by the column's ``split_entropy``) to detect this.
    """
    scores = score_attributes(
        count_column_values(df, columns, target),
        target,
        n_values="count(*)",
        n_single="count_if(n_value = 1)",
        split_entropy=_VALUE_ENTROPY,
    )
    return extend(scores, gain_ratio="try_divide(gain, split_entropy)")


def score_bucket_bounds(
    df: DataFrame, value_col: str, target: Attribute, step: int, max_bound: int
) -> DataFrame:
    """Score every three-bucket split of a non-negative column at multiples of ``step`` up to ``max_bound``.

    Rows are aggregated once into bins between the candidate bounds. ``is_best`` flags the pair of
    bounds with the highest gain, breaking ties by the lowest bounds.
    """
    binned_df = extend(
        df, _from=f"least({quote(value_col)} DIV {step} * {step}, {max_bound})"
    )
    bin_counts = count_classes(binned_df, target, ["_from"])
    pairs = [
        {"low_bound": low, "high_bound": high}
        for low, high in combinations(range(step, max_bound + 1, step), 2)
    ]
    bucketed_df = bin_counts.selectExpr(
        "*",
        f"inline({constant(pairs, 'ARRAY<STRUCT<low_bound INT, high_bound INT>>')})",
    )
    bucketed_df = extend(
        bucketed_df, bucket="int(_from >= low_bound) + int(_from >= high_bound)"
    )
    bound_cols = ["low_bound", "high_bound"]
    size_cols = enumerate(["n_short", "n_medium", "n_long"])
    scores = score_attributes(
        merge_counts(bucketed_df, target, [*bound_cols, "bucket"]),
        target,
        bound_cols,
        **{
            name: f"sum(IF(bucket = {bucket}, n_value, 0L))"
            for bucket, name in size_cols
        },
    )
    # These unpartitioned windows process only one row per pair of bounds.
    scores = extend(
        scores,
        _ties=f"conditional_entropy <= min(conditional_entropy) OVER () + {literal(GAIN_TOLERANCE)}",
    )
    return extend(
        scores,
        is_best="row_number() OVER (ORDER BY _ties DESC, low_bound, high_bound) = 1",
    ).drop("_ties")


def score_words(df: DataFrame, text_col: str, target: Attribute) -> DataFrame:
    """Return each ``word`` with the ``class_counts`` of rows containing it and the ``gain`` of splitting on it.

    Only ASCII letters are lowercased. Class totals require a separate scan, which skips the text column.
    """
    totals_sql = literal_array(count_classes(df, target).first().class_counts, "BIGINT")
    text_df = df.selectExpr(
        f"{quote(text_col)} AS text", f"{target.code_sql()} AS label"
    )
    batch_counts = spread(text_df.filter("text IS NOT NULL AND label >= 0")).mapInArrow(
        partial(count_words, len(target.values)),
        "word STRING, class_counts ARRAY<BIGINT>",
    )
    contingency_sql = array(
        ["class_counts", subtract_counts(totals_sql, "class_counts")]
    )
    return extend(
        merge_counts(batch_counts, target, ["word"]),
        gain=snap_to_zero(split_gain(totals_sql, contingency_sql)),
    )


def monthly_drift(
    df: DataFrame, task: Task, date_col: str, lookback_months: int = 12
) -> DataFrame:
    """Score each attribute per ``month`` of a non-null date column and measure its ``drift``.

    Drift is the total variation distance between the attribute's distribution in that month and its
    pooled distribution over the preceding ``lookback_months``. It is null if those months have no rows.
    """
    cells = count_cells(
        extend(df, month=f"trunc({quote(date_col)}, 'month')"), task, ["month"]
    )
    # Expand each cell to every declared value, zero-filling non-matches, so values missing from a month get a row.
    domains_sql = array(
        struct(
            attribute=literal(attribute.name),
            value=literal(text),
            _held=f"{attribute.code_sql()} = {code}",
        )
        for attribute in task.attributes
        for code, text in enumerate(attribute.texts)
    )
    exploded_df = extend(
        cells.selectExpr("*", f"inline({domains_sql})"),
        class_counts=f"IF(_held, class_counts, {zero_counts_sql(task.target)})",
    )
    value_counts = merge_counts(
        exploded_df, task.target, ["month", "attribute", "value"]
    )
    value_counts = extend(
        value_counts,
        _n=total("class_counts"),
        _month_number="12 * year(month) + month(month)",
    )
    # These windows process only one row per month and value.
    lookback_frame = f"ORDER BY _month_number RANGE BETWEEN {lookback_months} PRECEDING AND 1 PRECEDING"
    value_counts = extend(
        value_counts,
        _n_before=f"sum(_n) OVER (PARTITION BY attribute, value {lookback_frame})",
    )
    month_window = "OVER (PARTITION BY month, attribute)"
    value_counts = extend(
        value_counts,
        _shift=f"abs(_n / sum(_n) {month_window} - _n_before / sum(_n_before) {month_window})",
    )
    return score_attributes(
        value_counts,
        task.target,
        ["month", "attribute"],
        drift=snap_to_zero("sum(_shift) / 2"),
    )
