"""Jobs that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from gainwood.llm.exact_dedup import ExactDedup
from gainwood.llm.line_dedup import dedup_lines
from gainwood.llm.mixing import cyclic_weights, plan_mix
from gainwood.llm.near_dedup import NearDedup
from gainwood.llm.quality_classifier import QualityClassifier
from gainwood.llm.quality_rules import QualityRules
from gainwood.llm.sharding import assign_shards
from gainwood.llm.tokenization import SentencePiece
from gainwood.llm.toxicity import ToxicityClassifier
from gainwood.sources.tables import table_path
from gainwood.sources.workspace import resolve_work_dir
from gainwood.streaming.replay import DEFAULT_BATCHES, files_per_batch, count_data_files

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

N_SHARDS = 8
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables defined in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Run ``plan_mix`` with a 150% word budget, source weights cycling through 3, 1, 2, and at most two epochs."""
    return plan_mix(docs, cyclic_weights(docs, MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_EPOCHS)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for eight shuffled shards: each document's shard, slot, stored size and checksum.

    ``size`` is the text's byte length plus a separator. ``law`` names the balancing strategy. Shards are
    balanced by row count, so adding a shard redistributes all rows and ``grown_shard`` is always null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "row_number",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's word count and target, and the words and copies sampled."""
    plan_df = plan_production_mix(read_table(spark, data_dir, "documents"))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, its ``kept`` flag and any rejection reasons."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = QualityRules().judge(read_table(spark, data_dir, "documents"))
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "outliers")


def find_exact_copies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the table's files and map each document to the one retained from its group of exact duplicates."""
    source = table_path(data_dir, "documents")
    job = ExactDedup(spark, source, resolve_work_dir(spark, "exact-copies", work_dir))
    job.start(
        files_per_batch(count_data_files(spark, source), DEFAULT_BATCHES)
    ).awaitTermination()
    return job.verdicts().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a similarity threshold of 0.8, identifying each cluster by its retained document."""
    clusters_df = NearDedup().classes(read_table(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "class_id", "class_size", "kept")


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, returning each text and the removed runs' positions."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "removed_runs"
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs, token count, and whether decoding reproduces the text."""
    encoded_df = SentencePiece(model_path).encode(
        read_table(spark, data_dir, "documents")
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network trained without the ``held_out`` third of the labels."""
    return _fit_and_score(
        spark, data_dir, QualityClassifier, n_folds=3, held_out_fold=1
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` fifth of the labels."""
    return _fit_and_score(
        spark, data_dir, ToxicityClassifier, n_folds=5, held_out_fold=0
    )


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    model_cls: type,
    n_folds: int,
    held_out_fold: int,
) -> DataFrame:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out_expr = f"crc32(CAST(doc_id AS STRING)) % {n_folds} <=> {held_out_fold}"
    scored_df = model_cls.fit(docs, labels.filter(f"NOT {held_out_expr}")).score(docs)
    return scored_df.selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "score", "predicted"
    )
