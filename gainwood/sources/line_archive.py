"""Review files archived as a table of ``file_name``, ``line_no`` and ``line``."""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from gainwood.functions.sql import literal
from gainwood.sources.folders import HadoopFolder
from gainwood.sources.review_files import PARTS_SUFFIX, ReviewFiles

# About 170 MB of review lines.
LINES_PER_PART = 500_000

_CODEC_FILTERS = {
    "gzip": "endswith(file_name, '.gz')",
    "none": "NOT endswith(file_name, '.gz')",
}
_BYTE_ORDER_MARK = literal("\ufeff")


def read_archive_header(archive: DataFrame) -> str | None:
    """Return the first line of the first file by name, or ``None`` if the archive is empty."""
    # Look up the row's key first to avoid reading the text of every line.
    first_key = (
        archive.select("file_name", "line_no").orderBy("file_name", "line_no").first()
    )
    if first_key is None:
        return None
    return (
        archive.filter(
            f"file_name = {literal(first_key.file_name)} AND line_no = {first_key.line_no}"
        )
        .first()
        .line
    )


def restore_files(
    archive: DataFrame, work_dir: str, lines_per_part: int = LINES_PER_PART
) -> ReviewFiles:
    """Restore the archived files to ``files`` under ``work_dir``, gzipping those whose names end in ``.gz``.

    Every file uses the multipart layout described in ``ReviewFiles``, even if it has only one part. This limits
    each task to one part, avoids per-file renames, and prevents a file's name from marking it as hidden or
    affecting codec detection. The directory is moved into place only once complete, and is reused if it exists.
    """
    work_folder = HadoopFolder(archive.sparkSession, work_dir)
    if not work_folder.exists("files"):
        staging_dir = f"restore-{uuid.uuid4().hex}"
        write = inheritable_thread_target(archive.sparkSession)(_write_parts)
        # Each write supports only one codec, so run two writes concurrently.
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    write,
                    archive.filter(predicate),
                    f"{work_folder.path}/{staging_dir}/{codec}",
                    codec,
                    lines_per_part,
                )
                for codec, predicate in _CODEC_FILTERS.items()
            ]
        for future in futures:
            future.result()
        work_folder.move(staging_dir, "files")
    return ReviewFiles(archive.sparkSession, f"{work_folder.path}/files")


def _write_parts(
    archive: DataFrame, path: str, codec: str, lines_per_part: int
) -> None:
    part_lines = archive.selectExpr(
        f"concat(file_name, '{PARTS_SUFFIX}') AS file",
        f"(line_no - 1) DIV {lines_per_part} AS part",
        "line_no",
        "line",
    )
    # Readers strip a leading byte order mark from each part, so add a second one if the first line starts with one.
    is_first_line = "row_number() OVER (PARTITION BY file, part ORDER BY line_no) = 1"
    line_expr = f"IF({is_first_line} AND startswith(line, {_BYTE_ORDER_MARK}), concat({_BYTE_ORDER_MARK}, line), line) AS line"
    writer = part_lines.selectExpr("file", "part", line_expr).write.partitionBy(
        "file", "part"
    )
    writer.option("maxRecordsPerFile", 0).text(path, compression=codec)
