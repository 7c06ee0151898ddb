"""A distributed suffix array over many sequences, built by prefix doubling (Manber and Myers, 1993).

One pass does several doublings at once (Dementiev, Kärkkäinen, Mehnert and Sanders, 2008).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gainwood.llm.kernels import intervals
from gainwood.operators.frames import extend, summarize
from gainwood.operators.joins import DEFAULT_SALTS, salted_lookup_join
from gainwood.operators.prefix_sums import prefix_sum
from gainwood.sources.scratch import Scratch

# Ranks per block when merging intervals, and the factor by which blocks grow in each later pass.
BLOCK_SIZE = 2048
# Prefix length growth factor per pass. Each pass adds a dozen jobs, plus two joins in the plan that compares adjacent
# suffixes. Planning and tracking these takes driver memory regardless of input size.
FAN_OUT = 16


class SuffixArray:
    """All suffixes of a set of sequences, in sorted order.

    ``symbols`` has one row per element: its global ``position``, the global ``start`` and ``stop`` of
    its sequence, and its ``symbol``, encoded as the number of elements with a smaller value.
    Sequences must be separated by an unused position.

    A suffix's *rank* is the number of smaller suffixes. Level ``k`` ranks suffixes by their first
    ``FAN_OUT ** k`` symbols, using ``FAN_OUT`` ranks from the previous level. Sequences shorter than the
    prefix length are excluded from later passes, so a few long ones do not force reprocessing of the rest.
    """

    def __init__(self, symbols: DataFrame, scratch: Scratch):
        self._scratch = scratch
        self._size, max_length = symbols.selectExpr(
            "count(*)", "coalesce(max(stop - start), 1)"
        ).first()
        self._levels = []
        level = symbols.selectExpr(
            "position", "start", "stop", "symbol", "symbol AS rank"
        )
        while (width := FAN_OUT ** len(self._levels)) < max_length:
            self._levels.append(scratch.store(_with_part_ranks(level, width)))
            level = _extend_prefixes(self._levels[-1], width)
        self._levels.append(scratch.store(level) if self._levels else level)

    def suffixes(self) -> DataFrame:
        """Return each suffix's ``position``, ``length``, first ``symbol`` and ``rank``. Equal suffixes share a rank."""
        finished = (
            level.filter(f"stop - start < {FAN_OUT**k}")
            for k, level in enumerate(self._levels[1:-1], 1)
        )
        parts = (
            part.selectExpr("position", "stop - position AS length", "symbol", "rank")
            for part in finished
        )
        last_level = self._levels[-1].selectExpr(
            "position", "stop - position AS length", "symbol", "rank"
        )
        return reduce(DataFrame.union, parts, last_level)

    def earlier_matches(self) -> DataFrame:
        """Return the ``length`` of the longest substring at each ``position`` that also occurs at an earlier one."""
        suffixes = self.suffixes()
        entries = self._scratch.store(
            summarize(suffixes, ["rank", "symbol"], first="min(position)", n="count(*)")
        )
        joined = salted_lookup_join(
            suffixes,
            entries.filter("n > 1").select("rank", "first"),
            "rank",
            "position",
        )
        matches = joined.filter("position > first").select("position", "length")

        lcps = self._common_prefixes(entries).selectExpr(
            "stack(2, rank_a, a, 0L, shared, rank_b, b, shared, 0L) AS (rank, position, before, after)"
        )
        unresolved = summarize(
            lcps, ["rank", "position"], before="max(before)", after="max(after)"
        )
        block_size = 1
        while block_size < self._size:
            block_size *= BLOCK_SIZE
            blocks = extend(unresolved, block=f"rank div {block_size}").groupBy("block")
            merged = self._scratch.store(
                blocks.applyInArrow(intervals.merge_intervals, intervals.SCHEMA)
            )
            matches = matches.union(
                merged.filter("length IS NOT NULL").select("position", "length")
            )
            unresolved = merged.filter("length IS NULL")
        return matches

    def _common_prefixes(self, entries: DataFrame) -> DataFrame:
        """Compute the longest common prefix (LCP) length of adjacent distinct suffixes with the same first symbol.

        ``shared`` accumulates from the top level down: each matching part at level ``k`` adds ``FAN_OUT ** k`` symbols.
        """
        left = entries.selectExpr(
            "symbol",
            "rank AS rank_a",
            "first AS a",
            "rank + n AS rank_b",
            "0L AS shared",
        )
        pairs = left.join(
            entries.selectExpr("symbol", "rank AS rank_b", "first AS b"),
            ["symbol", "rank_b"],
        )
        n_equal = "coalesce(array_position(array_append(zip_with(x, y, (p, q) -> p <=> q), false), false) - 1, 0)"
        for k, level in reversed(list(enumerate(self._levels[:-1]))):
            width = FAN_OUT**k
            complete_parts = f"slice(parts, 1, CAST(least((stop - position) div {width}, {FAN_OUT}) AS INT))"
            ranks = level.filter(f"stop - position >= {width}").selectExpr(
                "position", complete_parts
            )
            probes = extend(pairs, at_a="a + shared", at_b="b + shared")
            probes = probes.join(ranks.toDF("at_a", "x"), "at_a", "left").join(
                ranks.toDF("at_b", "y"), "at_b", "left"
            )
            pairs = probes.selectExpr(
                "rank_a", "a", "rank_b", "b", f"shared + {width} * {n_equal} AS shared"
            )
        return pairs


def _with_part_ranks(level: DataFrame, width: int) -> DataFrame:
    """Add ``parts``, the ranks that form each next-level prefix. A list truncated at the sequence end sorts first."""
    window = f"PARTITION BY stop, position % {width} ORDER BY position"
    frame = f"ROWS BETWEEN CURRENT ROW AND {FAN_OUT - 1} FOLLOWING"
    return extend(level, parts=f"collect_list(rank) OVER ({window} {frame})")


def _extend_prefixes(level: DataFrame, width: int) -> DataFrame:
    """Compute the next level by adding to each suffix's rank the number of tied suffixes with smaller ``parts``.

    The count is range-partitioned to avoid skew, so no single task handles every continuation of a very
    frequent symbol. Frequent prefixes are salted.
    """
    suffixes = extend(
        level.filter(f"stop - start >= {width}"),
        salt=f"pmod(hash(stop), {DEFAULT_SALTS})",
    )
    prefix_counts = summarize(suffixes, ["rank", "parts", "salt"], n="count(*)")
    ranks = prefix_sum(
        prefix_counts, "before", col("n"), ["parts", "salt"], by=["rank"]
    ).selectExpr(
        "parts", "salt", "rank + min(before) OVER (PARTITION BY parts) AS rank"
    )
    return (
        suffixes.drop("rank")
        .join(ranks, ["parts", "salt"])
        .select("position", "start", "stop", "symbol", "rank")
    )
