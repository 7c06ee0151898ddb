"""Parse review file lines into feature rows, quarantine malformed lines, and report data quality per file."""

from pyspark.sql import DataFrame

from gainwood.functions.reviews import parse_int
from gainwood.functions.sql import literal
from gainwood.operators.features import FEATURES
from gainwood.operators.frames import extend, summarize
from gainwood.sources.review_files import MODEL_FIELDS, extract_fields

# Partition column for routed lines. A single scan and commit writes both the feature table and
# the quarantine, each to its own directory that can be read independently.
DESTINATION = "destination"

_RETAINED_FIELDS = ("review_id", "product_category")


def route_lines(lines: DataFrame) -> DataFrame:
    """Route valid lines to ``features`` and malformed ones, unchanged, to ``quarantine``. Expects no header lines."""
    records = extract_fields(
        lines, (*MODEL_FIELDS, "product_category"), on_malformed="keep"
    )
    columns = {name: name for name in _RETAINED_FIELDS} | FEATURES
    return records.selectExpr(
        "file_name",
        *(f"IF(is_record, {sql}, NULL) AS {name}" for name, sql in columns.items()),
        "IF(is_record, NULL, line) AS line",
        f"IF(is_record, 'features', 'quarantine') AS {DESTINATION}",
    )


def feature_rows(routed_lines: DataFrame) -> DataFrame:
    """Select the feature rows from the output of ``route_lines``."""
    return routed_lines.filter(f"{DESTINATION} = 'features'").select(
        "file_name", *_RETAINED_FIELDS, *FEATURES
    )


def quarantined_lines(routed_lines: DataFrame) -> DataFrame:
    """Select the malformed lines from the output of ``route_lines``."""
    return routed_lines.filter(f"{DESTINATION} = 'quarantine'").select(
        "file_name", "line"
    )


def count_by_file(routed_lines: DataFrame) -> DataFrame:
    """Count each file's records (``n_records``), helpful records (``n_helpful``) and bad lines (``n_malformed``)."""
    return summarize(
        routed_lines,
        ["file_name"],
        n_records=f"count_if({DESTINATION} = 'features')",
        n_helpful="count_if(helpful)",
        n_malformed=f"count_if({DESTINATION} = 'quarantine')",
    )


def validate_lines(numbered_lines: DataFrame, header: str | None) -> DataFrame:
    """Report, per file, the lines the strict reader would reject and the records with unparseable numbers."""
    fields = extract_fields(
        numbered_lines,
        ("star_rating", "helpful_votes", "total_votes"),
        on_malformed="keep",
    )
    classified = extend(
        fields,
        kind=f"CASE WHEN line = {literal(header)} THEN 'header' WHEN is_record THEN 'record' ELSE 'bad' END",
    )
    has_invalid_votes = (
        f"({parse_int('helpful_votes')} IS NULL OR {parse_int('total_votes')} IS NULL)"
    )
    report = summarize(
        classified,
        ["file_name"],
        n_lines="count(*)",
        n_headers="count_if(kind = 'header')",
        n_malformed="count_if(kind = 'bad')",
        n_records="count_if(kind = 'record')",
        first_malformed_line="min(IF(kind = 'bad', line_no, NULL))",
        n_bad_stars=f"count_if(kind = 'record' AND {parse_int('star_rating')} IS NULL)",
        n_bad_votes=f"count_if(kind = 'record' AND {has_invalid_votes})",
    )
    return extend(report, passes_strict="n_malformed = 0")
