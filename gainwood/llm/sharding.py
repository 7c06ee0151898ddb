"""Deterministic shuffling and sharding using a Feistel permutation of the row numbers."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from gainwood.functions.draws import DEFAULT_SEED
from gainwood.functions.sql import let
from gainwood.llm.corpus import Corpus
from gainwood.operators.frames import extend
from gainwood.operators.prefix_sums import number_rows
from gainwood.sources.workspace import materialize_rows


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``0 .. size - 1``, implemented as SQL expressions.

    A Feistel network permutes a domain whose size is the smallest perfect square of at least ``size``.
    It is reapplied to out-of-range results until they are in range (cycle walking: Black and Rogaway,
    "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    seed: int = DEFAULT_SEED
    rounds: int = 8

    def forward(self, index: str) -> str:
        """Return a SQL expression that maps an index to its permuted position."""
        radix = self._side
        round_expr = f"x % {radix}L * {radix}L + (x div {radix}L + {self._mask(f'x % {radix}L')}) % {radix}L"
        return self._walk(index, f"sequence(1, {self.rounds})", round_expr)

    def backward(self, position: str) -> str:
        """Return a SQL expression that maps a permuted position back to its original index."""
        radix = self._side
        round_expr = f"pmod(x - {self._mask(f'x div {radix}L')}, {radix}L) * {radix}L + x div {radix}L"
        return self._walk(position, f"sequence({self.rounds}, 1)", round_expr)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _mask(self, half: str) -> str:
        return f"pmod(xxhash64({self.seed}L, turn, {half}), {self._side}L)"

    def _walk(self, start: str, round_numbers: str, round_expr: str) -> str:
        def permute(value: str) -> str:
            return f"aggregate({round_numbers}, CAST({value} AS BIGINT), (x, turn) -> {round_expr})"

        # A cycle walk visits each out-of-range value at most once, and at most that many rows need a walk.
        n_extra = self._side**2 - self.size
        walk_expr = f"aggregate(array_repeat(0, {n_extra}), landed, (y, _) -> IF(y < {self.size}L, y, {permute('y')}))"
        return let(
            f"IF(landed < {self.size}L, landed, {walk_expr})", landed=permute(start)
        )


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``row_number`` and the shuffled ``shard`` and ``slot`` to each row.

    Rows are numbered by ``doc_id`` (nulls last), then by text hash, so the result is independent of
    input partitioning. Permuted positions are assigned to shards round-robin: shard sizes differ by
    at most one row, and slots are contiguous from 0. Applying ``FeistelPermutation.backward`` to
    ``slot * n_shards + shard`` recovers the row number.

    Null, empty and long texts get no special handling. Each copy of a duplicate row gets its own
    slot. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    corpus = Corpus.of(docs)
    sort_keys = materialize_rows(
        corpus.select("doc_id", "xxhash64(text, text IS NULL) AS content")
    )
    numbered = number_rows(
        sort_keys, "row_number", [asc_nulls_last("doc_id"), "content", "row_id"]
    )
    shuffled = extend(
        numbered,
        position=FeistelPermutation(sort_keys.count(), seed).forward("row_number"),
    )
    return corpus.attach(
        shuffled.selectExpr(
            "row_id",
            "row_number",
            f"CAST(position % {n_shards} AS INT) AS shard",
            f"position div {n_shards} AS slot",
        )
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 50_000) -> None:
    """Write ``assign_shards`` output to a new directory, with one file per ``shard=S/block=B/``, sorted by slot.

    Block ``B`` starts at slot ``B * rows_per_file``, so a data loader can resume from any offset and
    large shards are written by many tasks in parallel.
    """
    blocks = extend(sharded, block=f"slot div {rows_per_file}").repartition(
        "shard", "block"
    )
    blocks.sortWithinPartitions("shard", "block", "slot").write.partitionBy(
        "shard", "block"
    ).parquet(path)
