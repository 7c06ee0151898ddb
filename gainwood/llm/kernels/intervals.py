"""Bottom-up merging of the longest common prefix (LCP) intervals in one block of a suffix array."""

import pyarrow as pa

SCHEMA = "rank BIGINT, position BIGINT, before BIGINT, after BIGINT, length BIGINT"


def merge_intervals(block: pa.Table) -> pa.Table:
    """Merge every LCP interval fully contained in the block.

    Each row is a suffix with its ``rank``, its ``position`` in the text, and its LCP lengths with the
    rows ``before`` and ``after`` it. Two adjacent rows merge when their LCP is at least as long as the
    LCPs with their other neighbours. The one later in the text is emitted with that ``length`` as its
    longest match with any earlier suffix, and the earlier one represents both from then on.
    Rows of intervals that cross the block boundary are emitted with a null length, to be merged again.
    """
    block = block.sort_by("rank")
    stack, matches = [], []
    columns = (
        block[name].to_pylist() for name in ("rank", "position", "before", "after")
    )
    for rank, position, prev_lcp, next_lcp in zip(*columns):
        while stack and prev_lcp >= max(stack[-1][2], next_lcp, 1):
            rank, prev_position, outer_lcp, _, _ = stack.pop()
            matches.append((None, max(position, prev_position), None, None, prev_lcp))
            position = min(position, prev_position)
            prev_lcp = outer_lcp
        if prev_lcp or next_lcp:
            stack.append((rank, position, prev_lcp, next_lcp, None))
    rows = stack + matches
    names = ("rank", "position", "before", "after", "length")
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], pa.int64())
            for index, name in enumerate(names)
        }
    )
