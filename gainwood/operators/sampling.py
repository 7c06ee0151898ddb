"""Train/test splitting and column permutation."""

from collections.abc import Sequence
from itertools import accumulate, chain

from pyspark.sql import DataFrame

from gainwood.functions.draws import DEFAULT_SEED, draw, draw_below, uniform
from gainwood.functions.sql import array, literal, literal_array, quote
from gainwood.operators.frames import extend, summarize
from gainwood.operators.joins import group_key, lookup_join
from gainwood.sources.workspace import materialize, materialize_rows
from gainwood.task import Task

# Fraction of rows assigned to the training set.
TRAIN_SHARE = 0.7
# Target number of rows that ``select_ranks`` sorts per rank, subject to the cap on slices.
_ROWS_PER_SLICE = 20_000
_MAX_SLICES = 2**14


def keyed_split(
    df: DataFrame, key_col: str, share: float = TRAIN_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_train`` deterministically from a key column. Rows with the same key get the same assignment."""
    return extend(df, is_train=draw_below(quote(key_col), share, seed))


def random_split(
    df: DataFrame, share: float = TRAIN_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_train`` by sampling each row independently.

    The assignment depends on a row's position in the input, so consume both sets in a single pass,
    as ``count_holdout_cells`` does, or materialize the result.
    """
    return extend(df, is_train=f"rand({seed}L) < {literal(share)}")


def stratified_split(
    df: DataFrame,
    key_col: str,
    strata: Sequence[str],
    train_pct: int = 70,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_train``, true for the ``train_pct`` percent of each stratum (rounded up) with the lowest random draws.

    Keys must be unique. Rows are compared with their stratum's cutoff row to avoid sorting whole strata.
    """
    randomized_df = materialize_rows(extend(df, chance=draw(quote(key_col), seed)))
    sort_key = f"struct(chance, {quote(key_col)})"
    cutoff_rows = select_ranks(
        randomized_df, key_col, f"array(({train_pct} * n_group + 99) DIV 100)", strata
    )
    cutoffs = materialize(
        cutoff_rows.selectExpr(
            f"{group_key(strata)} AS _stratum", f"{sort_key} AS _last"
        )
    )
    joined_df = lookup_join(
        extend(randomized_df, _stratum=group_key(strata)),
        cutoffs,
        "_stratum",
        spread_by=quote(key_col),
    )
    return joined_df.selectExpr(
        *map(quote, df.columns), f"coalesce({sort_key} <= _last, false) AS is_train"
    )


def shuffle_codes(
    encoded_df: DataFrame, task: Task, key_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``shuffled`` array of codes, with each attribute permuted across all rows. Keys must be unique.

    Rows are ordered randomly and each value is assigned to a consecutive range of rows, preserving
    its frequency. The ordering is independent of every attribute, so all attributes can share it.
    """
    randomized_df = materialize_rows(
        extend(encoded_df, chance=uniform(seed, quote(key_col)))
    )
    value_counts = [[0] * len(attribute.values) for attribute in task.attributes]
    for position, code, n_rows in (
        randomized_df.selectExpr("posexplode(codes)")
        .groupBy("pos", "col")
        .count()
        .collect()
    ):
        value_counts[position][code] = n_rows
    cutoff_ranks = [list(accumulate(counts[:-1])) for counts in value_counts]
    ranks_sql = literal_array(sorted(set(chain.from_iterable(cutoff_ranks))), "BIGINT")
    cutoffs = {0: 0.0} | dict(
        select_ranks(randomized_df, key_col, ranks_sql)
        .select("rank", "chance")
        .collect()
    )
    code_exprs = (
        " + ".join(
            ["0", *(f"int(chance > {literal(cutoffs[rank])})" for rank in ranks)]
        )
        for ranks in cutoff_ranks
    )
    return extend(randomized_df, shuffled=array(code_exprs)).drop("chance")


def select_ranks(
    df: DataFrame, key_col: str, ranks_sql: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows at the given exact ranks in each group, ordered by ``chance`` then key, with their ``rank``.

    ``ranks_sql`` is a small SQL array of 1-based ranks and may reference ``n_group``. ``chance`` must
    be uniformly distributed over [0, 1). That range is divided into slices whose row counts locate each
    rank, so only the matching slices are sorted instead of whole groups. The input is scanned several times.
    """
    n_slices = min(_MAX_SLICES, 64 + df.count() // _ROWS_PER_SLICE)
    sliced_df = extend(df, _slice=f"floor(chance * {n_slices})")
    bucket_key = group_key([*by, "_slice"])
    partition_clause = f"PARTITION BY {', '.join(map(quote, by))}" if by else ""
    slice_sizes = extend(
        summarize(sliced_df, [*by, "_slice"], _size="count(*)"),
        _before=f"sum(_size) OVER ({partition_clause} ORDER BY _slice) - _size",
        n_group=f"sum(_size) OVER ({partition_clause})",
    )
    slice_ranks_sql = f"filter({ranks_sql}, _rank -> _rank > _before AND _rank <= _before + _size) AS _ranks"
    target_slices = materialize(
        slice_sizes.selectExpr(
            f"{bucket_key} AS _bucket", "_before", slice_ranks_sql
        ).filter("size(_ranks) > 0")
    )
    candidates = lookup_join(
        extend(sliced_df, _bucket=bucket_key),
        target_slices,
        "_bucket",
        spread_by=quote(key_col),
    ).filter("_before IS NOT NULL")
    ranked_df = extend(
        candidates,
        rank=f"_before + row_number() OVER (PARTITION BY _bucket ORDER BY chance, {quote(key_col)})",
    )
    return ranked_df.filter("array_contains(_ranks, rank)").select(
        *map(quote, df.columns), "rank"
    )
