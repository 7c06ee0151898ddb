"""Readers for raw review exports: directories of unquoted TSV files, optionally compressed.

Spark's CSV reader is unsuitable because it keeps mid-file headers, skips blank lines and pads
short ones, whereas these lines need to be detected and counted.
"""

import warnings
from collections.abc import Sequence
from itertools import count
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from gainwood.functions.sql import literal
from gainwood.sources.folders import HadoopFolder

# The fields of an export line, in order.
FIELDS = (
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)
# The fields used by the helpfulness model.
MODEL_FIELDS = (
    "review_id",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_body",
)
# A valid record has every field up to and including review_body, not counting trailing empty fields.
MIN_FIELDS = FIELDS.index("review_body") + 1
# Suffix appended to a file name to name the directory containing its parts.
PARTS_SUFFIX = ".parts"

# Trimming decodes the whole line, so only trim the few lines that end in a tab.
_TRIMMED_LINE = r"IF(endswith(line, '\t'), trim(TRAILING '\t' FROM line), line)"
# Find the tab before review_body instead of splitting, since filters and projections do not share subexpressions.
_IS_RECORD = rf"(octet_length(substring_index(line, '\t', {MIN_FIELDS - 1})) < octet_length({_TRIMMED_LINE}))"
# If a file name contains one of these characters, Spark's file stream reads the other files in its batch twice.
_GLOB_METACHAR_PATTERN = r"[*?{}\[\]\\]"
# File names that Spark ignores, and the subset that are Hadoop writer artifacts containing no data.
_HIDDEN_FILES_GLOB = "{_*,.*,*._COPYING_}"
_METADATA_FILE_MARKERS = ("_SUCCESS", "_temporary", ".crc")


class ReviewFiles:
    """A directory of review files, read as rows of ``file_name`` and ``line``. Lines may end in LF or CRLF.

    Subdirectories are read recursively. Parts stored as ``file=NAME.parts/part=NUMBER/ANYTHING`` are read
    as a single logical file ``NAME``, which allows a large compressed file to be read in parallel.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        if skipped := self.skipped():
            warnings.warn(
                f"Spark does not read {', '.join(skipped)} in {folder}; rename them",
                stacklevel=2,
            )

    def skipped(self) -> list[str]:
        """List directory entries that may contain data but that Spark ignores because of their names."""
        hidden = HadoopFolder(self.spark, self.folder).names(_HIDDEN_FILES_GLOB)
        return [name for name in hidden if not name.endswith(_METADATA_FILE_MARKERS)]

    def listing(self) -> DataFrame:
        """Return the ``file_name``, ``part`` and ``path`` of every physical file."""
        files = self.spark.read.format("binaryFile").load(
            self.folder, recursiveFileLookup=True
        )
        return _with_file_metadata(files).select(
            "file_name", "block.part", "block.path"
        )

    def lines(self) -> DataFrame:
        """Return all lines from all files."""
        return self._scan(self.spark.read).select("file_name", "line")

    def data_lines(self, header: str | None = None) -> DataFrame:
        """Return all non-header lines. The header is read from the files if not provided."""
        return drop_header(self.lines(), self.header() if header is None else header)

    def header(self) -> str | None:
        """Return the first line of the first non-empty file by name, or ``None`` if there are no lines."""
        sorted_files = self.listing().orderBy("file_name", "part", "path")
        for offset in count():
            if (file_info := sorted_files.offset(offset).first()) is None:
                return None
            first_block = self._scan(self.spark.read).filter(
                f"block.path = {literal(file_info.path)} AND block.start = 0"
            )
            if (first_row := first_block.select("line").first()) is not None:
                return first_row.line

    def numbered_lines(self) -> DataFrame:
        """Return all lines with a 1-based ``line_no`` within each file.

        Spark reads large files in blocks. A first pass counts the lines in each block so that the
        second can assign line numbers without sorting a whole file in a single task.
        """
        block_keys = ["file_name", "block"]
        lines = self._scan(self.spark.read).withColumn(
            "serial", monotonically_increasing_id()
        )
        block_stats = lines.groupBy(block_keys).agg(
            F.count("*").alias("n_lines"), F.max("serial").alias("last_serial")
        )
        last_line_no = "sum(n_lines) OVER (PARTITION BY file_name ORDER BY block)"
        offsets = block_stats.selectExpr(
            *block_keys, f"{last_line_no} - last_serial AS shift"
        )
        return lines.join(offsets, block_keys).selectExpr(
            "file_name", "serial + shift AS line_no", "line"
        )

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream lines from files as they arrive. The query fails if a file name contains a glob metacharacter."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        # By default, Spark skips files last modified more than a week before the newest file.
        lines = self._scan(
            self.spark.readStream.options(maxFileAge="36500d", **options)
        )
        is_safe_name = f"block.part IS NOT NULL OR file_name NOT RLIKE {literal(_GLOB_METACHAR_PATTERN)}"
        message = "concat('rename ', file_name, ' without wildcard characters')"
        return lines.filter(f"assert_true({is_safe_name}, {message}) IS NULL").select(
            "file_name", "line"
        )

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return _with_file_metadata(
            reader.text(self.folder, recursiveFileLookup=True)
        ).withColumnRenamed("value", "line")


def drop_header(lines: DataFrame, header: str | None) -> DataFrame:
    """Filter out every line equal to the header, regardless of its position in the file."""
    return lines if header is None else lines.filter(f"line != {literal(header)}")


def extract_fields(
    lines: DataFrame,
    fields: Sequence[str] = MODEL_FIELDS,
    on_malformed: Literal["fail", "drop", "keep"] = "fail",
) -> DataFrame:
    """Parse the requested fields of each line into string columns and add an ``is_record`` flag.

    Depending on ``on_malformed``, a line with too few fields fails the job, is dropped, or is kept with
    ``is_record`` set to false. Quotes are treated literally, values are not trimmed, and extra fields are ignored.
    """
    if on_malformed == "fail":
        message = f"concat('malformed line with fewer than {MIN_FIELDS} fields in ', file_name, ': [', line, ']')"
        # Assert in a filter so that column pruning cannot remove the check.
        lines = lines.filter(f"assert_true({_IS_RECORD}, {message}) IS NULL")
    elif on_malformed == "drop":
        lines = lines.filter(_IS_RECORD)
    elif on_malformed != "keep":
        raise ValueError(
            f"on_malformed must be 'fail', 'drop' or 'keep', not {on_malformed!r}"
        )
    return lines.selectExpr(
        "*", rf"split(line, '\t', {len(FIELDS) + 1}) AS _fields"
    ).selectExpr(
        "* EXCEPT (_fields)",
        f"{_IS_RECORD} AS is_record",
        *(f"get(_fields, {FIELDS.index(name)}) AS {name}" for name in fields),
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each row's ``file_name`` and a ``block`` struct that orders the input splits within a file."""
    file_dir, part_dir = (
        f"substring_index(substring_index(_metadata.file_path, '/', {-depth}), '/', 1)"
        for depth in (3, 2)
    )
    is_multipart = f"contains(substring_index(_metadata.file_path, '/', -3), '{PARTS_SUFFIX}/part=')"
    # Decode twice: Spark escapes the name when creating the partition directory and again when reporting the path.
    logical_name = _percent_decode(
        _percent_decode(
            f"substr({file_dir}, 6, length({file_dir}) - {len('file=' + PARTS_SUFFIX)})"
        )
    )
    part_number = f"IF({is_multipart}, try_cast(substring_index({part_dir}, '=', -1) AS BIGINT), NULL)"
    return df.selectExpr(
        "*",
        f"IF({is_multipart}, {logical_name}, {_percent_decode('_metadata.file_name')}) AS file_name",
        f"struct({part_number} AS part, _metadata.file_path AS path, _metadata.file_block_start AS start) AS block",
    )


def _percent_decode(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"
