"""Tables maintained by incremental batch loads: labelled features and monthly counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from gainwood.functions.sql import constant, struct
from gainwood.operators.features import (
    FEATURES,
    HELPFULNESS,
    featurize,
    featurize_unvoted,
)
from gainwood.operators.frames import extend, summarize
from gainwood.sources.versioned import VersionedTable
from gainwood.sources.workspace import materialize

VOTE_TYPE = "STRUCT<updated_at TIMESTAMP_NTZ, update_id BIGINT, helpful BOOLEAN>"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"
# Store each load's time range as epoch microseconds so it is independent of the time zone.
_EXPORTED_AT_MICROS = f"timestampdiff(MICROSECOND, {_EPOCH}, exported_at)"
_LOAD_TYPE = "STRUCT<first BIGINT, last BIGINT, n_rows BIGINT, year INT>"


def as_votes(updates: DataFrame) -> DataFrame:
    """Convert vote updates to ``review_id`` and a ``vote`` struct that holds the label and sorts chronologically.

    ``max(vote)`` then gives a review's latest update with map-side aggregation. This avoids the skew
    of a window, which would send all updates for a popular review to one task.
    """
    vote_sql = struct(
        updated_at="updated_at", update_id="update_id", helpful=FEATURES["helpful"]
    )
    return updates.selectExpr("review_id", f"{vote_sql} AS vote")


class FeatureTable:
    """One feature row per review, with the ``vote`` update that set its label, if any.

    ``archived_helpful`` is the review's original label in the archive, or null for reviews added later.
    ``keep`` lists additional review columns to store.
    """

    def __init__(self, spark: SparkSession, path: str, keep: Sequence[str] = ()):
        self._table = VersionedTable(spark, path)
        self._keep = keep

    def create(self, reviews: DataFrame) -> None:
        """Create the table from the review archive if it does not already exist."""
        if self._table.latest() is None:
            deduplicated_df = featurize(reviews, ["review_id", *self._keep]).distinct()
            self._table.publish(
                extend(
                    deduplicated_df,
                    archived_helpful="helpful",
                    vote=f"CAST(NULL AS {VOTE_TYPE})",
                )
            )

    def merge(self, updates: DataFrame, new_reviews: DataFrame) -> None:
        """Upsert reviews: relabel existing ones from their latest update and insert new ones that have an update.

        An older update never overwrites a newer one, so out-of-order and duplicate updates are safe.
        """
        columns = [*self._keep, *HELPFULNESS.names]
        latest_votes = summarize(as_votes(updates), ["review_id"], latest="max(vote)")
        new_features = featurize_unvoted(
            new_reviews, ["review_id", *self._keep]
        ).distinct()
        new_features = new_features.selectExpr(
            "review_id", f"struct({', '.join(columns)}) AS submitted"
        )
        joined_df = self.read().join(
            latest_votes.join(new_features, "review_id", "left"), "review_id", "full"
        )
        merged_df = extend(
            joined_df.filter("helpful IS NOT NULL OR submitted IS NOT NULL"),
            **{
                name: f"IF(helpful IS NULL, submitted.{name}, {name})"
                for name in columns
            },
            helpful="coalesce(greatest(vote, latest).helpful, helpful)",
            vote="greatest(vote, latest)",
        )
        self._table.publish(merged_df.drop("latest", "submitted"))

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        return self._table.read()


class CountTable:
    """``n_rows`` by review month, attributes and label, for retraining trees without rescanning the reviews.

    A *load* is a batch of reviews from one ``exported_at`` year that are newer than the high-water mark,
    so a year may arrive in several loads. Each load's time range and row count are committed atomically
    with the counts. This metadata distinguishes a replayed load, which is a no-op, from a modified one.
    """

    KEY = ("review_month", *HELPFULNESS.names, "helpful")
    SCHEMA = (
        "review_month DATE, verified_purchase BOOLEAN, vine BOOLEAN, body_bucket INT, star_bucket INT, "
        f"helpful BOOLEAN, n_rows BIGINT, last_load_year INT, load {_LOAD_TYPE}"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, self.SCHEMA)

    def applied_loads(self) -> list[int]:
        """Return the year of each applied load, oldest first."""
        return [load.year for load in self._loads()]

    def catch_up(self, reviews: DataFrame) -> None:
        """Apply the pending loads in ``reviews``, oldest first, with one commit per load.

        All pending loads are aggregated in a single scan. For older reviews, only ``exported_at`` is read.
        If they do not match complete applied loads, a ``ValueError`` is raised and the table is unchanged.
        """
        if applied_loads := self._loads():
            high_water_mark = (
                f"{_EPOCH} + INTERVAL {applied_loads[-1].last} MICROSECONDS"
            )
            _require_applied(
                reviews.filter(f"exported_at <= {high_water_mark}"), applied_loads
            )
            reviews = reviews.filter(f"exported_at > {high_water_mark}")
        time_exprs = [
            "trunc(review_date, 'month') AS review_month",
            "year(exported_at) AS year",
            f"{_EXPORTED_AT_MICROS} AS at",
        ]
        aggregations = {"n_rows": "count(*)", "first": "min(at)", "last": "max(at)"}
        pending_df = materialize(
            summarize(
                featurize(reviews, time_exprs), [*self.KEY, "year"], **aggregations
            )
        )
        current_df = self._table.read()
        for (year,) in sorted(pending_df.select("year").distinct().collect()):
            load_df = pending_df.filter(f"year = {year}")
            counts = current_df.unionByName(
                load_df.withColumnRenamed("year", "last_load_year"),
                allowMissingColumns=True,
            )
            merged_df = summarize(
                counts,
                [*self.KEY, "load"],
                n_rows="sum(n_rows)",
                last_load_year="max(last_load_year)",
            )
            metadata_sql = struct(
                first="min(first)",
                last="max(last)",
                n_rows="sum(n_rows)",
                year="max(year)",
            )
            current_df = self._table.publish(
                merged_df.unionByName(
                    summarize(load_df, [], load=metadata_sql), allowMissingColumns=True
                )
            )

    def read(self) -> DataFrame:
        """Read the counts from all applied loads, excluding load metadata."""
        return self._table.read().filter("load IS NULL").drop("load")

    def _loads(self) -> list[Row]:
        return sorted(
            self._table.read().filter("load IS NOT NULL").select("load.*").collect()
        )


def _require_applied(reviews: DataFrame, applied_loads: Sequence[Row]) -> None:
    loads_sql = constant(
        [load.asDict() for load in applied_loads], f"ARRAY<{_LOAD_TYPE}>"
    )
    export_counts = summarize(reviews, ["exported_at"], n_offered="count(*)")
    export_counts = extend(
        export_counts,
        load=f"get(filter({loads_sql}, span -> {_EXPORTED_AT_MICROS} BETWEEN span.first AND span.last), 0)",
    )
    load_counts = summarize(
        export_counts, ["load"], n_offered="sum(n_offered)", since="min(exported_at)"
    )
    if (
        mismatch := load_counts.filter("NOT n_offered <=> load.n_rows")
        .orderBy("since")
        .first()
    ):
        raise ValueError(
            f"{mismatch.n_offered} reviews exported from {mismatch.since} on are offered where "
            f"{mismatch.load.n_rows if mismatch.load else 0} were applied; loads go oldest first and cannot change"
        )
