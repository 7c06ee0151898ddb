"""Rule-based quality filtering with adaptive cutoffs per language and source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gainwood.functions.sql import array, literal, struct
from gainwood.llm import quantile_sketch
from gainwood.llm.corpus import Corpus
from gainwood.llm.kernels.signals import COUNTS, count_signals
from gainwood.llm.kernels.texts import text_udf
from gainwood.operators.frames import extend, summarize
from gainwood.operators.joins import group_key, lookup_join
from gainwood.sources.workspace import materialize_rows


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of text counts that flags low quality when unusually high or, if ``two_sided``, unusually low.

    ``min_spread`` is a floor on the interquartile range, which can be near zero, as in prose where
    most documents contain no symbols. Without it, a single symbol would make a document an outlier.
    """

    name: str
    ratio: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal(
        "word_length", "try_divide(word_chars, n_words)", 0.2, two_sided=True
    ),
    QualitySignal("symbols", "try_divide(n_symbols, n_words)", 0.02),
    QualitySignal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.07),
    QualitySignal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.07),
)


@dataclass(frozen=True)
class QualityRules:
    """Rejects documents that are too short, too repetitive, or outliers for their language and source.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams. In addition, each signal gets a quantile
    sketch over all documents per language and source, with cutoffs ``reach`` interquartile ranges
    beyond the quartiles. Unlike a fixed percentile, this rejects nothing from a group without
    outliers. A group with fewer than ``min_group_size`` texts falls back to its language's cutoffs,
    computed by merging the sketches of all sources in that language.

    A null language or source is a regular grouping value. Null and empty texts have counts of 0 and
    fail the base rules. Long texts are not truncated. A value equal to a cutoff passes. Duplicate rows
    are all counted and get the same result. Empty input returns an empty result.
    """

    signals: Sequence[QualitySignal] = SIGNALS
    reach: float = 6.0
    min_group_size: int = 100
    min_words: int = 50
    max_repeat_percent: int = 50

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the text counts, ``base_failed``, ``outliers`` (out-of-range signal names) and ``kept`` to each row."""
        corpus = Corpus.of(docs)
        return corpus.attach(self._verdicts(corpus))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass all rules, unmodified."""
        corpus = Corpus.of(docs)
        return corpus.only(self._verdicts(corpus).filter("kept")).docs

    def cutoffs(self, docs: DataFrame) -> DataFrame:
        """Return the ``low`` and ``high`` cutoffs per ``lang``, ``source`` and ``signal``."""
        cutoffs = self._cutoffs(_count(Corpus.of(docs))).selectExpr(
            "cohort.*", "explode(cutoffs) AS (signal, range)"
        )
        return cutoffs.select("lang", "source", "signal", "range.*")

    def _verdicts(self, corpus: Corpus) -> DataFrame:
        doc_counts = _count(corpus)
        outliers = array(
            f"IF({signal.ratio} NOT BETWEEN cutoffs[{name}].low AND cutoffs[{name}].high, {name}, NULL)"
            for signal in self.signals
            for name in [literal(signal.name)]
        )
        evaluated = extend(
            lookup_join(
                doc_counts,
                materialize_rows(self._cutoffs(doc_counts)),
                "cohort",
                "row_id",
            ),
            base_failed=f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words",
            outliers=f"array_compact({outliers})",
        )
        kept_expr = "NOT base_failed AND size(outliers) = 0 AS kept"
        return evaluated.selectExpr(
            "row_id", *COUNTS, "base_failed", "outliers", kept_expr
        )

    def _cutoffs(self, doc_counts: DataFrame) -> DataFrame:
        signal_structs = array(
            struct(
                signal=struct(
                    name=literal(s.name),
                    min_spread=literal(s.min_spread),
                    two_sided=literal(s.two_sided),
                ),
                value=s.ratio,
            )
            for s in self.signals
        )
        values = doc_counts.selectExpr(
            "cohort", "struct(cohort.lang) AS language", f"inline({signal_structs})"
        )
        sketches = materialize_rows(
            quantile_sketch.build_sketch(
                values, "value", ["cohort", "language", "signal"]
            )
        )
        language_cutoffs = self._fences(
            quantile_sketch.merge(sketches, ["language", "signal"]), ["language"]
        )
        language_cutoffs = materialize_rows(
            language_cutoffs.selectExpr("language", "cutoffs AS pooled")
        )
        joined = lookup_join(
            self._fences(sketches, ["cohort", "language"]),
            language_cutoffs,
            "language",
            "cohort",
        )
        return joined.selectExpr(
            "cohort", f"IF(n < {self.min_group_size}, pooled, cutoffs) AS cutoffs"
        )

    def _fences(self, sketches: DataFrame, by: Sequence[str]) -> DataFrame:
        quartiles = quantile_sketch.estimate_quantiles(
            sketches, [*by, "signal"], q1=0.25, q3=0.75
        )
        margin = f"{literal(self.reach)} * greatest(q3 - q1, signal.min_spread)"
        bounds = struct(
            low=f"IF(signal.two_sided, q1 - {margin}, 0D)", high=f"q3 + {margin}"
        )
        return summarize(
            quartiles,
            by,
            n="max(n)",
            cutoffs=f"map_from_entries(collect_list((signal.name, {bounds})))",
        )


def _count(corpus: Corpus) -> DataFrame:
    counts_col = text_udf(
        count_signals, ", ".join(f"{name} BIGINT" for name in COUNTS)
    )("text")
    doc_counts = corpus.select(
        f"{group_key(['lang', 'source'])} AS cohort", counts_col.alias("counts")
    )
    return materialize_rows(doc_counts.select("row_id", "cohort", "counts.*"))
