"""Expressions that derive attributes and a label from the raw text fields of a review.

Nulls are treated as empty strings, whitespace is not trimmed, and attributes and labels are never null.
"""

from collections.abc import Sequence

from gainwood.functions.sql import literal

# Helpfulness model defaults: the fallback for unparseable ratings, the helpful vote ratio that a
# review must exceed, and the minimum lengths of medium and long review bodies.
FALLBACK_STARS = 5
HELPFUL_CUTOFF = 0.5
BODY_BOUNDS = (100, 300)

_INTEGER = literal(r"\A[+-]?0*[0-9]{1,10}\z")


def parse_int(text: str) -> str:
    """Parse an optional sign and ASCII digits as a 32-bit integer; return null on overflow or any other text.

    A plain cast would accept padding, and a failed cast throws internally, costing about 15 times as
    much. Values are therefore validated before casting. Single digits, the most common case, skip the regex.
    """
    is_digit = f"octet_length({text}) = 1 AND contains('0123456789', {text})"
    # A value fits in 32 bits if only sign bits remain above the lowest 31 bits.
    is_int32 = f"{text} RLIKE {_INTEGER} AND shiftright(try_cast({text} AS BIGINT), 31) IN (-1, 0)"
    return f"IF(({is_digit}) OR ({is_int32}), try_cast({text} AS INT), NULL)"


def parse_yes_no_flag(text: str) -> str:
    """Return true for ``Y`` or ``y`` and false for anything else, including ``yes`` and ``true``."""
    return f"coalesce({text} IN ('Y', 'y'), false)"


def stars(text: str) -> str:
    """Parse the rating as an integer without a range check, using ``FALLBACK_STARS`` if it is unparseable."""
    return f"coalesce({parse_int(text)}, {FALLBACK_STARS})"


def star_bucket(text: str) -> str:
    """Bucket the rating: 1 for one star, 5 for five stars or an unparseable value, and 2 for any other integer."""
    return f"CASE {stars(text)} WHEN 5 THEN 5 WHEN 1 THEN 1 ELSE 2 END"


def helpful_vote_ratio(helpful_votes: str, total_votes: str) -> str:
    """Divide helpful votes by total votes; return null if either is unparseable or the total is zero.

    Distinct ratios of 32-bit integers are far enough apart that comparing this double with a decimal
    cutoff gives the same result as comparing the exact fractions.
    """
    return f"try_divide({parse_int(helpful_votes)}, {parse_int(total_votes)})"


def helpful_label(
    helpful_votes: str, total_votes: str, cutoff: float = HELPFUL_CUTOFF
) -> str:
    """Return true if the helpful vote ratio is non-null and strictly greater than the cutoff."""
    return f"coalesce({helpful_vote_ratio(helpful_votes, total_votes)} > {literal(cutoff)}, false)"


def text_length(text: str) -> str:
    """Return the length in UTF-16 code units, so a character above U+FFFF counts twice."""
    return f"coalesce(shiftright(octet_length(encode({text}, 'UTF-16BE')), 1), 0)"


def body_bucket(text: str, bounds: Sequence[int] = BODY_BOUNDS) -> str:
    """Bucket text by length: 1 plus the number of bounds less than or equal to its length."""
    buckets = list(enumerate(sorted(bounds), start=2))
    cases_desc = " ".join(
        f"WHEN {_has_min_length(text, bound)} THEN {bucket}"
        for bucket, bound in reversed(buckets)
    )
    return (
        f"CASE WHEN octet_length({text}) < {min(bounds)} THEN 1 {cases_desc} ELSE 1 END"
    )


def _has_min_length(text: str, min_length: int) -> str:
    """Check whether ``text_length`` is at least ``min_length``, re-encoding only borderline texts.

    A code unit takes one to three UTF-8 bytes and a character has at least one code unit, so the
    byte count (free to compute) or the character count is sufficient for nearly every text.
    """
    n_bytes = f"octet_length({text})"
    return (
        f"({n_bytes} >= {min_length} AND "
        f"({n_bytes} >= {3 * min_length} OR length({text}) >= {min_length} OR {text_length(text)} >= {min_length}))"
    )
