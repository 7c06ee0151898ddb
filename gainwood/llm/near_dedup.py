"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from gainwood.functions.sql import struct
from gainwood.llm.components import ConnectedComponents
from gainwood.llm.corpus import Corpus
from gainwood.llm.kernels.minhash import band_hashes, find_tile_edges
from gainwood.llm.kernels.texts import text_udf
from gainwood.operators.frames import extend, summarize
from gainwood.operators.joins import salted_lookup_join
from gainwood.sources.scratch import Scratch
from gainwood.sources.workspace import materialize_rows

# Approximate bytes of text per side of a tile, and the per-row overhead added to each text's size.
TILE_BYTES = 2**18
_MAX_TILE_BYTES = 2**22
_ROW_BYTES = 256

_DIGEST = "unhex(sha2(coalesce(text, ''), 256)) AS digest"
_PRECEDENCE = "struct(doc_id IS NULL AS unnamed, doc_id, digest, row_id)"


@dataclass(frozen=True)
class NearDedup:
    """Clusters documents whose weighted word shingles have a probability Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` unnormalised words, weighted by its frequency in the text. Texts whose
    signatures match in an entire band become candidate pairs. With the defaults, recall is 99.98% at
    similarity 0.8, and one pair in a million is missed at 0.85. An edge is added only after checking
    the exact similarity of the full texts, and each connected component is a cluster.

    Bucket sizes are not capped. Identical texts share one signature computation. Bucket members are
    first compared with the most central member (the leader), which resolves a group of copies in linear
    time. Members still outside the bucket's largest cluster are then compared with all its members.
    Comparisons run in tiles of bounded size that emit only the edges that merge clusters, so candidate
    pairs are never materialised.

    Each cluster keeps its smallest ``doc_id`` (nulls last), breaking ties by text digest. Exactly one
    copy of a duplicate row is kept. The threshold is inclusive. A text shorter than a shingle counts
    as a single shingle, so null, empty and blank texts form one cluster. Long texts are not truncated,
    and empty input returns an empty result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 36
    band_size: int = 7

    def classes(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id`` (the ``doc_id`` kept for the row's cluster), ``class_size`` and ``kept`` to each row."""
        corpus = Corpus.of(docs)
        return corpus.attach(self._verdicts(corpus))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the documents, returning one unmodified row per cluster."""
        corpus = Corpus.of(docs)
        return corpus.only(self._verdicts(corpus).filter("kept")).docs

    def _verdicts(self, corpus: Corpus) -> DataFrame:
        with Scratch(corpus.rows.sparkSession) as scratch:
            rows = scratch.store(corpus.select("doc_id", _DIGEST))
            signatures = scratch.store(
                self._sign(
                    corpus.only(summarize(rows, ["digest"], row_id="min(row_id)"))
                )
            )
            roots = self._connect(corpus, signatures, scratch).label(
                signatures.select("digest", "node"), "digest"
            )
            rows = scratch.store(
                salted_lookup_join(rows, roots.drop("node"), "digest", "row_id")
            )
            clusters = summarize(
                rows, ["root"], keeper=f"min({_PRECEDENCE})", class_size="count(*)"
            )
            return materialize_rows(
                salted_lookup_join(rows, clusters, "root", "row_id").selectExpr(
                    "row_id",
                    "keeper.doc_id AS class_id",
                    "class_size",
                    "row_id = keeper.row_id AS kept",
                )
            )

    def _sign(self, unique_docs: Corpus) -> DataFrame:
        kernel = partial(
            band_hashes,
            width=self.shingle_words,
            n_bands=self.n_bands,
            band_size=self.band_size,
        )
        size_expr = f"coalesce(octet_length(text), 0) + {_ROW_BYTES}L AS size"
        signatures = unique_docs.select(
            _DIGEST, size_expr, text_udf(kernel, "ARRAY<BIGINT>")("text").alias("bands")
        )
        return extend(signatures, node="monotonically_increasing_id()")

    def _connect(
        self, corpus: Corpus, signatures: DataFrame, scratch: Scratch
    ) -> ConnectedComponents:
        members = scratch.store(_bucket_members(signatures))
        row_ids = signatures.select("node", "row_id").join(members, "node", "semi")
        texts = (
            corpus.only(row_ids)
            .select("coalesce(text, '') AS text")
            .join(row_ids.hint("shuffle_hash"), "row_id")
        )
        texts = scratch.store(texts.select("node", "text"))

        leaders = summarize(
            members, ["bucket"], leader="max(struct(centrality, node)).node"
        )
        members = scratch.store(salted_lookup_join(members, leaders, "bucket", "node"))
        leader_groups = members.selectExpr(
            "leader AS party", "node", "node AS root", "size", "node = leader AS probes"
        )
        components = ConnectedComponents(scratch)
        components.link(self._verify(leader_groups, texts, scratch))

        # Leaders were already compared with their entire bucket, and members of the same cluster need no comparison.
        labelled = scratch.store(
            components.label(members.filter("node != leader"), "bucket")
        )
        clusters = summarize(labelled, ["bucket", "root"], n="count(*)")
        mixed_buckets = summarize(
            clusters, ["bucket"], party="max(struct(n, root)).root", n="count(*)"
        ).filter("n > 1")
        unresolved = salted_lookup_join(
            labelled, mixed_buckets, "bucket", "node"
        ).filter("party IS NOT NULL")
        components.link(
            self._verify(extend(unresolved, probes="root != party"), texts, scratch)
        )
        return components

    def _verify(
        self, candidates: DataFrame, texts: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return edges between clusters by comparing each probe node with all nodes in its candidate group.

        A group (``party``) combines buckets with the same leader or largest cluster, to avoid fetching texts per band.
        """
        nodes = scratch.store(
            candidates.select("party", "node", "root", "size", "probes").distinct()
        )
        tiles = (
            _assign_tiles(nodes)
            .join(texts, "node")
            .groupBy("party", "probe_tile", "tile")
        )
        width = self.shingle_words
        threshold = self.threshold
        return tiles.applyInArrow(
            lambda tile: find_tile_edges(tile, width, threshold), "a BIGINT, b BIGINT"
        )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets. ``centrality`` is the total size of a text's buckets."""
    entries = signatures.selectExpr("node", "size", "explode(bands) AS bucket")
    bucket_sizes = summarize(entries, ["bucket"], n="count(*)").filter("n > 1")
    members = salted_lookup_join(entries, bucket_sizes, "bucket", "node").filter(
        "n > 1"
    )
    return members.selectExpr(
        "bucket", "node", "size", "sum(n) OVER (PARTITION BY node) AS centrality"
    )


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    """Tile each group's probe-by-node matrix, replicating each node down a column and each probe across a row."""
    # Use larger tiles for large groups to reduce how often each text is replicated.
    tile_bytes = f"least(greatest(sum(size) / 64, {TILE_BYTES}), {_MAX_TILE_BYTES})"
    tile_counts = summarize(
        nodes,
        ["party"],
        n_tiles=f"least(ceil(sum(size) / {tile_bytes}), count(*))",
        n_probe_tiles=f"least(ceil(sum(IF(probes, size, 0)) / {tile_bytes}), count_if(probes))",
    )
    node_entry = struct(
        probe="false", probe_tile="other", tile="pmod(xxhash64(node), n_tiles)"
    )
    probe_entry = struct(
        probe="true", probe_tile="pmod(xxhash64(node), n_probe_tiles)", tile="other"
    )
    node_tiles = f"transform(sequence(0, n_probe_tiles - 1), other -> {node_entry})"
    probe_tiles = f"IF(probes, transform(sequence(0, n_tiles - 1), other -> {probe_entry}), array())"
    joined = salted_lookup_join(nodes, tile_counts, "party", "node")
    return joined.selectExpr(
        "party", "node", "root", f"inline(concat({node_tiles}, {probe_tiles}))"
    )
