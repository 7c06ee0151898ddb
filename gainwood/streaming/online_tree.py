"""Single-pass online decision tree, based on Domingos and Hulten, "Mining High-Speed Data Streams", KDD 2000.

Each row is processed once and updates the contingency tables of the leaf it reaches. A leaf is split
permanently once its best attribute beats the second best by a statistically significant margin. The state
consists of the tree and these tables; no input rows are retained.

Rows are processed in *steps*, and leaves may split after each one. The step size is a fixed fraction of the
rows seen so far, because the bound shrinks only with the square root of the row count. A large batch is
therefore divided into several steps, so the reachable depth depends on the row count, not the batch count.
"""

from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gainwood.functions.draws import uniform
from gainwood.functions.information import add_counts, total
from gainwood.functions.nodes import (
    NODE_FIELDS,
    NODE_SCHEMA,
    attribute_gains,
    extend_route,
    update_node_counts,
    root_node,
    split_node,
)
from gainwood.functions.sql import literal, literal_array, quote
from gainwood.operators.counts import zero_counts_sql
from gainwood.operators.domains import encode_rows
from gainwood.operators.encoded import count_node_tables, plan_passes, to_blocks
from gainwood.operators.frames import extend
from gainwood.sources.scratch import Scratch
from gainwood.sources.versioned import VersionedTable
from gainwood.streaming.job import RETAINED_BATCHES, StreamJob
from gainwood.task import Task

# Used as the stopping rule's size threshold so that only the statistical test triggers splits.
_MAX_LONG_LITERAL = f"{2**63 - 1}L"
_STATE_SCHEMA = (
    f"{NODE_SCHEMA}, n_seen BIGINT, decision STRUCT<batch_id BIGINT, lead DOUBLE, bound DOUBLE>, "
    "evidence ARRAY<ARRAY<ARRAY<BIGINT>>>, route ARRAY<INT>"
)


@dataclass(frozen=True)
class SplitPolicy:
    """Controls how often leaves are evaluated and when a leaf has enough data to split."""

    # Acceptable probability that the chosen attribute is not the true best.
    error_chance: float = 0.01
    # Tie threshold in bits: once the bound falls below it, the best attribute is chosen regardless of its margin.
    # This caps the gain that a split can lose. The default comes from the paper.
    tie_bits: float = 0.05
    # Minimum number of rows a leaf must see before splitting.
    min_rows: int = 100
    # Minimum information gain required to split.
    min_gain: float = 0.005
    # Step size, as a fraction of all previously processed rows.
    step_share: float = 0.3
    # Number of rows in the first step.
    first_step: int = 1000

    def cuts(self, n_seen: int, n_new: int) -> list[float]:
        """Return the step boundaries of a batch, as fractions of its row count."""
        bounds = [0.0]
        while n_new and bounds[-1] < 1:
            bounds.append(
                bounds[-1]
                + max(self.first_step, self.step_share * (n_seen + bounds[-1] * n_new))
                / n_new
            )
        return bounds

    def bound_sql(self) -> str:
        """Return SQL for the confidence bound, in bits, on a ``lead`` estimated from ``n_seen`` rows.

        A gain of ``g`` bits has a variance of about ``2g / (n ln 2)``. This normal test (Jin and Agrawal,
        KDD 2003) needs several times fewer rows than the Hoeffding bound, which holds for any variance.
        """
        variance = (
            "2 * greatest(2 * best_gain - lead, 0D) / (ln(2) * greatest(n_seen, 1L))"
        )
        return (
            f"{literal(NormalDist().inv_cdf(1 - self.error_chance))} * sqrt({variance})"
        )

    def passed_sql(self) -> str:
        """Return the SQL split predicate over a leaf's ``n_seen``, ``best_gain``, ``lead`` and ``bound``."""
        conclusive = f"(lead > bound OR bound < {literal(self.tie_bits)})"
        return f"n_seen >= {self.min_rows} AND best_gain > greatest(bound, {literal(self.min_gain)}) AND {conclusive}"


class OnlineTree(StreamJob):
    """Incrementally trains a decision tree on a stream of categorical rows. Invalid rows are skipped."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        task: Task,
        interval: str | None = None,
        policy: SplitPolicy = SplitPolicy(),
    ):
        super().__init__(spark, folder, interval)
        self._task = task
        self._test = policy
        self.versions = VersionedTable(
            spark, f"{self.folder}/tree", _STATE_SCHEMA, keep=RETAINED_BATCHES
        )

    def start(self, df: DataFrame) -> StreamingQuery:
        """Start training on a stream with the task's attributes and target. A key column helps balance the steps."""
        encoded = encode_rows(
            df, self._task, [f"{uniform(0, *map(quote, df.columns))} AS turn"]
        )
        return self._start(encoded.writeStream.foreachBatch(self._learn))

    def read(self) -> DataFrame:
        """Return the current node table.

        ``n_seen`` counts the rows that reached a node while it was a leaf, so it sums to the training row count.
        ``n_rows`` and a leaf's prediction also include the node's share of its parent's ``n_seen`` rows.
        Split nodes record their ``decision``: the batch ID, the best attribute's lead, and the bound.
        """
        return self._state().drop("evidence", "route")

    def _state(self, before: int | None = None) -> DataFrame:
        if version := self.versions.latest(before):
            return self.versions.read(version)
        root = root_node(
            self._task, _MAX_LONG_LITERAL, zero_counts_sql(self._task.target)
        )
        initial_state = self.spark.sql(
            f"SELECT inline(array({root})), 0L AS n_seen, array() AS route"
        )
        return (
            self.spark.read.schema(_STATE_SCHEMA)
            .parquet()
            .unionByName(initial_state, allowMissingColumns=True)
        )

    def _learn(self, encoded: DataFrame, batch_id: int) -> None:
        state = self._state(before=batch_id)
        with Scratch(self.spark) as scratch:
            # Sort before writing so that each step can skip the Parquet pages of other steps.
            batch_df = scratch.store(encoded.sortWithinPartitions("turn"))
            for low, high in pairwise(
                self._test.cuts(
                    state.groupBy().sum("n_seen").first()[0], batch_df.count()
                )
            ):
                blocks = to_blocks(
                    batch_df.filter(
                        f"turn > {literal(low)} AND turn <= {literal(high)}"
                    ),
                    self._task,
                )
                passes = plan_passes(
                    self._task, extend(state.filter("kind != 'split'"), tree="0")
                )
                node_tables = count_node_tables(blocks, self._task, state, passes)
                state = scratch.store(
                    self._split_ripe_leaves(self._add_evidence(node_tables), batch_id)
                )
            self.versions.publish(state, batch_id)

    def _add_evidence(self, nodes: DataFrame) -> DataFrame:
        """Merge a batch's contingency ``tables`` into the counts and ``evidence`` of the leaves its rows reached."""
        merged_table = (
            f"zip_with(_old, _new, (_before, _now) -> {add_counts('_before', '_now')})"
        )
        nodes = extend(
            nodes,
            node=f"struct({', '.join(NODE_FIELDS)})",
            arrived=self._classes_of("tables"),
        )
        updated_node = update_node_counts(
            self._task, _MAX_LONG_LITERAL, "node", add_counts("class_counts", "arrived")
        )
        return nodes.selectExpr(
            f"IF(tables IS NULL, node, {updated_node}) AS node",
            f"n_seen + coalesce({total('arrived')}, 0L) AS n_seen",
            "decision",
            "route",
            f"coalesce(zip_with(evidence, tables, (_old, _new) -> {merged_table}), tables, evidence) AS evidence",
        )

    def _split_ripe_leaves(self, nodes: DataFrame, batch_id: int) -> DataFrame:
        nodes = extend(nodes, seen=self._classes_of("evidence"))
        evaluated = extend(nodes, gains=self._unbiased_gains()).selectExpr(
            "*",
            "array_max(gains) AS best_gain",
            "best_gain - coalesce(get(sort_array(gains, false), 1), 0D) AS lead",
            f"{self._test.bound_sql()} AS bound",
            f"{self._test.passed_sql()} AS is_ripe",
        )
        subtree = f"IF(is_ripe, {split_node(self._task, _MAX_LONG_LITERAL, 'node', 'evidence', 'gains')}, array(node))"
        exploded = evaluated.selectExpr(
            "*", f"posexplode({subtree}) AS (place, member)"
        ).select("*", "member.*")
        return exploded.selectExpr(
            *NODE_FIELDS,
            "IF(node_id = node.node_id, n_seen, 0L) AS n_seen",
            f"IF(is_ripe AND kind = 'split', struct({batch_id}L AS batch_id, lead, bound), decision) AS decision",
            "IF(is_ripe, NULL, evidence) AS evidence",
            f"{extend_route('route', 'node.unused', 'unused', 'place')} AS route",
        )

    def _unbiased_gains(self) -> str:
        """Return SQL for the gains from a leaf's ``evidence``, corrected for attribute cardinality bias.

        Without this Miller-Madow correction, a leaf with few rows would permanently split on its
        highest-cardinality attribute.
        """
        n_classes = len(self._task.target.values)
        degrees_of_freedom = [
            (len(attribute.values) - 1) * (n_classes - 1)
            for attribute in self._task.attributes
        ]
        raw_gains = attribute_gains("seen", "evidence", "node.unused")
        bias_correction = (
            "(_gain, _freedom) -> _gain - _freedom / (2 * ln(2) * greatest(n_seen, 1L))"
        )
        return f"zip_with({raw_gains}, {literal_array(degrees_of_freedom, 'INT')}, {bias_correction})"

    def _classes_of(self, tables: str) -> str:
        """Return SQL for the class counts, summing the first attribute's contingency table over its values."""
        return f"aggregate({tables}[0], {zero_counts_sql(self._task.target)}, (_all, _one) -> {add_counts('_all', '_one')})"
