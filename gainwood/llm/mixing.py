"""Mixing sources to target weights by systematic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.functions.sql import literal, literal_array
from gainwood.llm.corpus import Corpus
from gainwood.operators.frames import extend, summarize
from gainwood.operators.joins import group_key, lookup_join
from gainwood.operators.prefix_sums import number_rows, prefix_sum
from gainwood.sources.workspace import materialize_rows

_WORD = r"[^\x20\x09-\x0D]+"
_SOURCE = f"{group_key(['source'])} AS origin"
# Fixed-point scale for expected copy counts, so that sums are exact regardless of summation order.
_STEPS_PER_COPY = 10**12


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), "place", [asc_nulls_last("source")]
    )
    return sources.selectExpr(
        "source",
        f"{literal_array(pattern, 'DOUBLE')}[place % {len(pattern)}] AS weight",
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's word count (``size``), its source's ``source_size`` and ``target``, and its sampled ``copies``.

    A total of ``budget`` times the corpus word count is allocated across sources by ``weights``
    (``source``, ``weight``), with each source capped at ``max_epochs`` times its own size. A
    document's expected copy count is ``target / source_size``. These counts form consecutive
    intervals from one random offset per source, and a document is sampled once for each integer its
    interval crosses. Documents are sorted by size, so a source deviates from its target by less than
    its longest document. The plan is deterministic for a given seed.

    Null is treated as a regular source. Sources without a positive weight are not sampled. Null and
    empty texts have size 0 and no copies. Duplicate rows are sampled as separate documents, and ties
    are broken by a hash of ``doc_id`` and text. Empty input returns an empty plan.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    corpus = Corpus.of(docs)
    size_expr = (
        f"CAST(coalesce(regexp_count(text, {literal(_WORD)}), 0) AS BIGINT) AS size"
    )
    doc_sizes = materialize_rows(
        corpus.select(_SOURCE, size_expr, f"xxhash64({seed}L, doc_id, text) AS draw")
    )
    targets = _source_targets(doc_sizes, weights, budget, max_epochs)
    expected_copies = extend(
        lookup_join(doc_sizes, targets, "origin", "row_id"),
        expected=f"CAST(IF(size > 0, target / source_size, 0) * {_STEPS_PER_COPY}L AS DECIMAL(28, 0))",
    )
    intervals = extend(
        prefix_sum(
            expected_copies,
            "start",
            col("expected"),
            ["size", "draw", "row_id"],
            by=["origin"],
        ),
        phase=f"(start + pmod(xxhash64({seed}L, origin), {_STEPS_PER_COPY}L)) % {_STEPS_PER_COPY}L",
    )
    copies_expr = f"(phase + expected) div {_STEPS_PER_COPY}L AS copies"
    return corpus.attach(
        intervals.selectExpr("row_id", "size", "source_size", "target", copies_expr)
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by exploding each ``plan_mix`` row into ``copies`` rows with a 1-based ``copy`` index."""
    return extend(plan.filter("copies > 0"), copy="explode(sequence(1, copies))")


def _source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute per-source word targets by water-filling, reallocating excess budget from capped to uncapped sources."""
    source_weights = summarize(
        weights.filter("weight > 0").selectExpr(_SOURCE, "weight"),
        ["origin"],
        weight="max(weight)",
    )
    sources = materialize_rows(
        extend(
            summarize(doc_sizes, ["origin"], source_size="sum(size)").join(
                source_weights, "origin", "left"
            ),
            weight="CAST(coalesce(weight, 0) AS DECIMAL(28, 12))",
        )
    )
    cap_expr = f"source_size * {literal(float(max_epochs))}"
    words_per_weight = 0.0
    while True:
        is_capped = f"{literal(words_per_weight)} * weight > {cap_expr}"
        total_size, capped_size, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(IF({is_capped}, source_size, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        next_words_per_weight = (
            (budget * total_size - max_epochs * capped_size) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.selectExpr(
                "origin",
                "source_size",
                f"least({literal(words_per_weight)} * weight, {cap_expr}) AS target",
            )
        words_per_weight = next_words_per_weight
