"""From raw documents to token ids: quality rules, line dedup, near-dedup, source mixing and tokenization.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gainwood.llm.jobs import DOCUMENT_COLUMNS, plan_production_mix, read_table
from gainwood.llm.line_dedup import dedup_lines
from gainwood.llm.mixing import apply_mix
from gainwood.llm.near_dedup import NearDedup
from gainwood.llm.quality_rules import QualityRules
from gainwood.llm.tokenization import SentencePiece
from gainwood.operators.frames import extend
from gainwood.sources.scratch import Scratch
from gainwood.sources.workspace import resolve_work_dir


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules. Null and empty texts are dropped; duplicate rows pass or fail together."""
    return QualityRules().filter(docs.select(*DOCUMENT_COLUMNS))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    Duplicate rows and documents that lose all their words are dropped. Null and empty texts pass through.
    """
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS)).filter(
        r"size(removed_runs) = 0 OR text RLIKE '\\S'"
    )
    return extend(deduped_df, n_chars="CAST(length(text) AS BIGINT)").select(
        *DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Duplicate rows share a cluster, as do all texts without words."""
    return NearDedup().filter(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix. Null counts as its own source; texts without words are dropped."""
    return apply_mix(plan_production_mix(docs.select(*DOCUMENT_COLUMNS))).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, keeping duplicate rows. Null text yields null; empty text yields no ids."""
    return SentencePiece().encode(docs.select(*DOCUMENT_COLUMNS)).drop("text")


STAGES = [
    ("quality_rules", reject_junk),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result as Parquet and the final one to ``output``.

    Every stage processes untruncated texts, uses its operator's tie-breaking rules, drops input columns
    outside the ``documents`` schema, and returns an empty result for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = resolve_work_dir(spark, "tokens", output)
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        last_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


def main() -> None:
    """Run the pipeline on the cluster specified by the standard Spark configuration."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(),
        args.data_dir,
        args.output,
    )


if __name__ == "__main__":
    main()
