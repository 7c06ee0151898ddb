"""Helpers for building small test corpora. All text, including the low-quality samples, is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row_id",
    "_row",
    "_ROW_",
    "_metadata",
    "_range",
    "_salt",
    "position",
    "digest",
    "file",
    "a.b `c`",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int = 80) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def make_row(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long text, and duplicate rows and IDs."""
    return [
        make_row(first_id, None),
        make_row(first_id + 1, ""),
        make_row(first_id + 2, " \t\n\x0b\r\n"),
        make_row(None, random_text(8999)),
        make_row(None, None, None, None),
        make_row(first_id + 3, "naïve 語 😀 a\u00a0b " + random_text(9003), None, None),
        make_row(
            first_id + 4,
            "\n".join(random_text(90_000 + line, 40) for line in range(3000)),
        ),
        *[make_row(first_id + 5, random_text(9005))] * 3,
        make_row(first_id + 5, random_text(9006)),
    ]


def to_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, values)) for values in rows], SCHEMA
    )


def write_documents(
    data_dir: Path, rows: Sequence[tuple], n_files: int = 2, prefix: str = "part"
) -> str:
    """Write rows as Parquet files to the ``documents`` table in ``data_dir`` and return the table path."""
    table_dir = data_dir / "documents.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for index in range(n_files):
        pq.write_table(
            to_arrow_table(rows[index::n_files]),
            table_dir / f"{prefix}-{index}.parquet",
        )
    return str(table_dir)


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], clashing: Sequence[str] = ()
) -> DataFrame:
    """Build a DataFrame with a sentinel column, set to "mine", for each internal name and each name in ``clashing``."""
    docs = spark.createDataFrame(to_arrow_table(rows))
    return docs.select(
        "*", *(lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *clashing))
    )


def collect(result_df: DataFrame) -> list:
    """Collect an operator's output for an input built with ``make_documents_df``.

    Asserts that column names are unique and that the sentinel columns with internal names are unchanged.
    """
    rows = result_df.collect()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)
    return rows
