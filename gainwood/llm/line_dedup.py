"""Deduplication of repeated runs of lines using a suffix array over line IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from gainwood.functions.sql import let, struct
from gainwood.llm.corpus import Corpus
from gainwood.llm.suffix_array import SuffixArray
from gainwood.operators.frames import extend, summarize
from gainwood.operators.joins import salted_lookup_join
from gainwood.operators.prefix_sums import prefix_sum
from gainwood.sources.scratch import Scratch
from gainwood.sources.workspace import materialize_rows

_LINES = r"split(text, '\n')"
_NO_RUNS = "CAST(array() AS ARRAY<STRUCT<start: INT, stop: INT>>)"


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 50,
    min_lines: int = 1,
    boilerplate_copies: int = 10,
) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each row's ``text``, keeping all rows.

    A run is removed if it has at least ``min_lines`` lines and ``min_chars`` characters, counting one
    per line ending. ``min_chars`` only guards against coincidental matches, so it does not apply to
    runs containing boilerplate: a non-blank line that occurs at least ``boilerplate_copies`` times in
    the corpus. A common footer is therefore removed however short it is, while a blank or rare short
    line is kept unless it is part of a longer duplicate run. The first occurrence of every line is
    kept. ``removed_runs`` lists the maximal removed runs, which may overlap, as ``[start, stop)``
    ranges of the original zero-based line numbers.

    Lines are split on ``\\n`` and compared without normalization, using 128 bits of their SHA-256;
    blank lines are included. "Earlier" means earlier in the same document or in a document with a
    smaller ``doc_id`` (nulls last). Ties are broken by a hash of the text; among duplicate rows, one
    is treated as the first occurrence. A run never spans documents and has no maximum length. Null
    and empty texts are unchanged, a text with all lines removed becomes empty, and empty input
    returns an empty result.
    """
    if min(min_chars, min_lines, boilerplate_copies) < 1:
        raise ValueError(
            "min_chars, min_lines and boilerplate_copies must be at least 1"
        )
    corpus = Corpus.of(docs)
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.store(
            _split_at_unique_lines(
                _find_repeated_lines(corpus, scratch), min_chars, boilerplate_copies
            )
        )
        matches = extend(
            SuffixArray(lines, scratch).earlier_matches(), end="position + length"
        )
        maximal_matches = summarize(matches, ["end"], position="min(position)").join(
            lines, "position"
        )
        run_expr = struct(start="line", stop="CAST(line + end - position AS INT)")
        removable_matches = maximal_matches.filter(
            f"end - position >= lines_needed AND end - position >= {min_lines}"
        )
        runs = materialize_rows(
            summarize(
                removable_matches,
                ["row_id"],
                removed_runs=f"sort_array(collect_list({run_expr}))",
            )
        )

    changed, unchanged = corpus.split(runs)
    deduplicated = extend(changed.attach(runs), text=_text_between_runs())
    return deduplicated.union(
        extend(unchanged.docs.drop("removed_runs"), removed_runs=_NO_RUNS)
    )


def _find_repeated_lines(corpus: Corpus, scratch: Scratch) -> DataFrame:
    """Return lines that occur ``n`` > 1 times, with their corpus ``position`` and line ID (``symbol``)."""
    digest_expr = "substring(unhex(sha2(line, 256)), 1, 16)"
    line_expr = struct(
        digest=digest_expr, chars="length(line) + 1", has_word=r"line RLIKE '\\S'"
    )
    texts = corpus.select("doc_id", "text").filter("text IS NOT NULL")
    hashed_docs = extend(
        texts,
        content="xxhash64(text)",
        lines=f"transform({_LINES}, line -> {line_expr})",
    )
    hashed_docs = scratch.store(extend(hashed_docs.drop("text"), n_lines="size(lines)"))
    sort_keys = [asc_nulls_last("doc_id"), "content", "row_id"]
    offsets = prefix_sum(
        hashed_docs.drop("lines"), "offset", col("n_lines") + 1, sort_keys
    )
    lines = hashed_docs.select("row_id", "lines").join(
        offsets.select("row_id", "offset"), "row_id"
    )
    lines = lines.selectExpr("row_id", "offset", "posexplode(lines) AS (line, content)")
    lines = lines.selectExpr("row_id", "line", "offset + line AS position", "content.*")

    counts = summarize(
        hashed_docs.selectExpr("inline(lines)"), ["digest"], n="count(*)"
    )
    symbols = prefix_sum(
        scratch.store(counts.filter("n > 1")), "symbol", col("n"), ["digest"]
    )
    return (
        salted_lookup_join(lines, symbols, "digest", "position")
        .filter("symbol IS NOT NULL")
        .drop("digest")
    )


def _split_at_unique_lines(
    lines: DataFrame, min_chars: int, boilerplate_copies: int
) -> DataFrame:
    """Split documents into sequences at unique lines, which cannot be part of a duplicate run.

    ``lines_needed`` is the number of lines a run starting at this line needs to reach ``min_chars``,
    or null if it never does. A boilerplate line counts as ``min_chars`` on its own.
    """
    partition_clause = "PARTITION BY row_id, stretch"
    lookahead_window = f"{partition_clause} ORDER BY chars_before RANGE BETWEEN CURRENT ROW AND {min_chars - 1} FOLLOWING"
    lines = extend(
        lines, chars=f"IF(has_word AND n >= {boilerplate_copies}, {min_chars}, chars)"
    ).drop("has_word", "n")
    lines = extend(
        lines,
        stretch="line - row_number() OVER (PARTITION BY row_id ORDER BY line)",
        chars_before="sum(chars) OVER (PARTITION BY row_id ORDER BY line) - chars",
    )
    return extend(
        lines,
        start=f"min(position) OVER ({partition_clause})",
        stop=f"max(position) OVER ({partition_clause}) + 1",
        lines_needed=f"IF(sum(chars) OVER ({lookahead_window}) >= {min_chars}, count(*) OVER ({lookahead_window}), NULL)",
    ).drop("stretch", "chars", "chars_before")


def _text_between_runs() -> str:
    gap_start = "coalesce(get(removed_runs, gap - 1).stop, 0)"
    gap_end = "coalesce(get(removed_runs, gap).start, size(lines))"
    gaps = f"transform(sequence(0, size(removed_runs)), gap -> slice(lines, {gap_start} + 1, greatest({gap_end} - {gap_start}, 0)))"
    return let(rf"array_join(flatten({gaps}), '\n')", lines=_LINES)
