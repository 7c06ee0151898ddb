"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gainwood.functions.sql import quote, struct
from gainwood.operators.frames import extend, summarize
from gainwood.sources.workspace import materialize

MAX_BROADCAST_ROWS = 200_000
DEFAULT_SALTS = 256


def group_key(columns: Sequence[str]) -> str:
    """Combine columns into a single null-safe join key."""
    return struct(**{name: quote(name) for name in columns})


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join to a narrow, materialized lookup table with unique keys: broadcast if small, otherwise salted."""
    if lookup.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup), join_key, "left")
    return salted_lookup_join(df, lookup, join_key, spread_by)


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: str,
    n_salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Left-join to a lookup table that has one row per key and may be too large to broadcast.

    Each key's rows are distributed across up to ``n_salts`` tasks by hashing the ``spread_by``
    expression. A lookup row is replicated only for the salts its key uses, so the long tail of rare
    keys adds no overhead. ``df`` is read twice.
    """
    salted = extend(df, _salt=f"pmod(xxhash64({spread_by}), {n_salts})")
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")


def as_of_join(
    df: DataFrame, time_col: str, events: DataFrame, event_time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the latest event at or before each row's ``time_col``. Ties go to the greatest value.

    The join is bucketed by day: each bucket holds that day's events plus the latest earlier event.
    """
    event_sql = f"struct({quote(event_time_col)} AS since, {quote(value_col)} AS value) AS event"
    df = extend(df, _day=f"to_date({quote(time_col)})")
    dated_events = events.selectExpr(
        f"to_date({quote(event_time_col)}) AS _day", event_sql
    ).filter("_day IS NOT NULL")
    daily_events = dated_events.unionByName(
        df.select("_day").distinct(), allowMissingColumns=True
    )
    daily_events = summarize(daily_events, ["_day"], own="collect_list(event)")
    # The unpartitioned window processes only one row per day.
    prior_event = "max(array_max(own)) OVER (ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    daily_events = materialize(
        daily_events.selectExpr("_day", f"array_append(own, {prior_event}) AS _events")
    )
    latest_value = (
        f"array_max(filter(_events, _event -> _event.since <= {quote(time_col)})).value"
    )
    return extend(
        lookup_join(df, daily_events, "_day", quote(time_col)),
        **{value_col: latest_value},
    ).drop("_day", "_events")
