"""Entropy, information gain and ID3 decision rules, as expressions over class counts.

*Class counts* are an ``ARRAY<BIGINT>`` with one entry for each class, in the order of the target's
domain. A *contingency table* is an array of class counts, one for each value of an attribute.
"""

from gainwood.functions.sql import literal

# Gains within this tolerance are tied, so floating-point summation order never determines a split.
GAIN_TOLERANCE = 1e-12
# Results with an absolute value below this are reported as zero.
ZERO_TOLERANCE = 1e-9


def total(counts: str) -> str:
    """Sum class counts to get the total row count."""
    return f"aggregate({counts}, 0L, (_sum, _term) -> _sum + _term)"


def add_counts(counts: str, other_counts: str) -> str:
    """Add two arrays of class counts element-wise."""
    return f"zip_with({counts}, {other_counts}, (_own, _other) -> _own + _other)"


def subtract_counts(counts: str, other_counts: str) -> str:
    """Subtract ``other_counts`` from ``counts`` element-wise."""
    return f"zip_with({counts}, {other_counts}, (_own, _other) -> _own - _other)"


def entropy(counts: str) -> str:
    """Compute Shannon entropy in bits: exactly 0 for one class or no rows, and exactly 1 for two balanced classes."""
    probabilities = (
        f"transform(filter({counts}, _n -> _n > 0L), _n -> _n / {total(counts)})"
    )
    return f"aggregate({probabilities}, 0D, (_bits, _share) -> _bits - _share * log2(_share))"


def weighted_entropy(counts: str) -> str:
    """Compute entropy times the row count, which can be summed across the values of an attribute."""
    n_log_n = "IF(_n > 1L, double(_n) * log2(double(_n)), 0D)"
    total_n_log_n = f"aggregate({counts}, 0L, (_sum, _n) -> _sum + _n, _n -> {n_log_n})"
    return (
        f"({total_n_log_n} - aggregate({counts}, 0D, (_sum, _n) -> _sum + {n_log_n}))"
    )


def split_gain(counts: str, contingency_table: str) -> str:
    """Compute a split's information gain, in bits, from the parent's class counts and a contingency table."""
    child_entropy = f"aggregate({contingency_table}, 0D, (_left, _branch) -> _left + {weighted_entropy('_branch')})"
    return f"(({weighted_entropy(counts)} - {child_entropy}) / greatest({total(counts)}, 1L))"


def snap_to_zero(value: str) -> str:
    """Round near-zero values to zero to keep floating-point noise out of reports."""
    return f"IF(abs({value}) < {literal(ZERO_TOLERANCE)}, 0D, {value})"


def argmax_with_tolerance(scores: str, tolerance: float = GAIN_TOLERANCE) -> str:
    """Return the zero-based index of the first score within ``tolerance`` of the maximum, ignoring nulls."""
    ties = f"transform({scores}, _score -> _score >= array_max({scores}) - {literal(tolerance)})"
    return f"(CAST(array_position({ties}, true) AS INT) - 1)"


def majority(counts: str, classes: str) -> str:
    """Return the majority class from the ``classes`` array. Ties resolve to the first class."""
    return f"element_at({classes}, CAST(array_position({counts}, array_max({counts})) AS INT))"


def node_kind(
    counts: str, n_rows: str, threshold: int | str, n_unused_attributes: str
) -> str:
    """Apply the stopping rule to classify a node as ``empty`` (no rows), ``split`` or ``leaf``.

    A node splits if it has more rows than the threshold, more than one class and an unused attribute.
    """
    should_split = f"{n_rows} > {threshold} AND {n_rows} > array_max({counts}) AND {n_unused_attributes} > 0"
    return f"CASE WHEN {n_rows} = 0L THEN 'empty' WHEN {should_split} THEN 'split' ELSE 'leaf' END"


def percentage(numerator: str, denominator: str) -> str:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"
