"""Derive linked metadata (WAT) and plain-text (WET) records from WARC responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from gainwood.functions.sql import quote
from gainwood.llm.kernels.derivatives import ROW_SCHEMA, derive_all, split_archives
from gainwood.llm.kernels.records import RECORD_END
from gainwood.llm.kernels.texts import text_udf


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of plain or gzipped WARC files into rows of source ``path`` and binary ``record``.

    Files named ``*.gz``, the usual format for published crawls, are streamed and have no size limit. Other
    files are loaded in full, up to Spark's 2 GB limit, because the text reader would split them mid-record.

    A file with a malformed or truncated record yields the preceding records and then one null record. If a
    ``*.gz`` file cannot be decompressed, the job fails unless ``spark.sql.files.ignoreCorruptFiles`` is set.
    """
    gzip_parts = spark.read.text(
        path, lineSep=RECORD_END.decode(), pathGlobFilter="*.gz"
    )
    binary_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter("NOT endswith(_metadata.file_name, '.gz')")
    )
    parts = gzip_parts.selectExpr(
        "_metadata.file_path AS path", "CAST(value AS BINARY) AS part"
    )
    parts = parts.union(binary_files.select("_metadata.file_path", "content"))
    return parts.mapInArrow(split_archives, "path STRING, record BINARY")


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for each response in ``record``, plus a ``conversion`` record if it has text.

    The metadata record is JSON with all WARC and HTTP headers of the response and the page's title,
    meta tags and links. The conversion record is the visible text of an HTML or plain-text payload.
    Both reference the response in ``WARC-Refers-To`` and include its URI, date and digests, which are
    also returned as columns; missing digests are computed. Record ids are derived from the content, so
    task retries write identical bytes. No shuffle is needed, and other columns are copied to each row.

    ``problem`` reports a digest mismatch or an undecodable payload. A null, empty or malformed record
    produces one row with only ``problem`` set, and other record types are skipped. An empty page
    produces an empty conversion, long pages are not truncated, and duplicate responses produce
    duplicate records. Empty input returns an empty result.
    """
    derived = inline(
        text_udf(derive_all, f"ARRAY<{ROW_SCHEMA}>")(col("record").cast("binary"))
    )
    passthrough_cols = records.drop(*records.select(derived).columns).columns
    return records.select(*map(quote, passthrough_cols), derived)


def write_derivatives(
    derivatives: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write WARC files to a new directory: ``record_type=metadata/`` (WAT) and ``record_type=conversion/`` (WET)."""
    trimmed = f"CAST(substring(record, 1, length(record) - {len(RECORD_END)}) AS STRING) AS value"
    writer = (
        derivatives.filter("record IS NOT NULL")
        .selectExpr("record_type", trimmed)
        .write.partitionBy("record_type")
    )
    writer.text(path, compression, lineSep=RECORD_END.decode())
