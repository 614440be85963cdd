"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Rows with the same n-gram set collapse into one node, so exact duplicates add no further cost.
2. Only band hashes are shuffled to find the candidates, which are the nodes that share a bucket.
   The texts of all other rows are never shuffled.
3. Candidates are partitioned into blocks of bounded size, co-locating likely matches. Two blocks
   that share a bucket form a tile, which receives the texts of the nodes in the shared buckets.
4. A task verifies a tile's candidate pairs against the full sets and emits one row per node.

Buckets are never capped and pairs are never materialised as rows. Counting the links in a large
cluster of near-duplicates takes many equally sized tiles. Deduplicating the cluster doesn't, as
one tile per block connects most of it.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillmart.llm import shingles, tasks
from tillmart.llm.components import connected_components, min_component_labels
from tillmart.llm.stored_rows import AddressableRows
from tillmart.operators.joins import join_lookup
from tillmart.workspace import materialize


class SimilarityConfig(NamedTuple):
    """Match criteria, LSH settings and block size limits for the similarity join."""

    threshold: float = 0.8
    width: int = 5  # words per n-gram
    recall: float = (
        0.9999  # probability of finding a pair at the threshold; higher above it
    )
    max_hashes: int = 256
    block_nodes: int = 256
    block_shingles: int = 2**19

    @property
    def banding(self) -> shingles.Banding:
        return shingles.Banding.for_recall(self.threshold, self.recall, self.max_hashes)


class JaccardJoin:
    """Self-join that links rows of ``docs`` whose ``text`` similarity meets the threshold.

    See `shingles.shingle_sets` for short texts. Null or empty texts never match. Repeated rows are
    treated as ordinary duplicates, rows with a null ``doc_id`` are included, and other columns are
    ignored.
    """

    def __init__(self, docs: DataFrame, config: SimilarityConfig | None = None):
        self._stored = AddressableRows(docs)
        self._similarity = config or SimilarityConfig()
        docs = self._stored.frame
        row_key = _row_key(self._stored.address).alias("row")
        sketch_fn = partial(
            shingles.sketch, self._similarity.width, self._similarity.banding
        )
        sketch_udf = tasks.make_text_udf(
            docs.sparkSession, sketch_fn, shingles.SKETCH_TYPE
        )
        self._rows = materialize(
            docs.select(row_key, sketch_udf("text").alias("set")).select("row", "set.*")
        )
        self._nodes = materialize(
            self._rows.dropna(subset="digest")
            .groupBy("digest", "size")
            .agg(
                F.min("row").alias("row"),
                F.count("*").alias("copies"),
                F.first("buckets").alias("buckets"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = self._nodes.select("node", F.explode("buckets").alias("bucket"))
        shared_buckets = members.groupBy("bucket").agg(
            F.min("node").alias("first"), F.count("*")
        )
        shared_buckets = (
            shared_buckets.toDF("bucket", "first", "nodes")
            .filter("nodes > 1")
            .drop("nodes")
        )
        self._members = materialize(
            join_lookup(members, materialize(shared_buckets), "bucket")
        )
        # A candidate's blocking key (`home`) is the lowest node id in any of its buckets.
        # Near-duplicates tend to share it.
        blocking_keys = self._members.groupBy("node").agg(F.min("first").alias("home"))
        candidate_nodes = materialize(
            blocking_keys.join(self._nodes.drop("digest"), "node")
        )
        texts = docs.filter(
            self._stored.is_among(candidate_nodes.select("row.address"))
        )
        texts = texts.select(row_key, F.col("doc_id").cast("long"), "text")
        self._candidates = materialize(texts.join(candidate_nodes, "row").drop("row"))

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each row.

        A class is a connected component of linked rows, identified by its lowest ``doc_id``.
        ``n_links`` counts the other rows that are directly similar, including exact duplicates.
        """
        labelled = self._judged(self._summaries(self._tiles()))
        return labelled.select(
            "row.doc_id", F.col("head.doc_id").alias("class_id"), "n_links"
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate to one row per class, keeping the lowest ``doc_id`` and all columns."""
        preclusters = self._clans()
        known_links = preclusters.selectExpr("explode(array(node, clan))", "clan", "1L")
        labelled = self._judged(
            self._summaries(self._tiles(preclusters)).union(known_links)
        )
        duplicates = labelled.filter("row != head").select("row.address")
        return self._stored.frame.filter(~self._stored.is_among(duplicates))

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for each linked pair of distinct sets.

        Each n-gram set is identified by its lowest ``doc_id``. Unlike the other results, this one
        grows quadratically with the size of a near-duplicate cluster.
        """
        schema = "left_id long, right_id long, jaccard double"
        return self._tiles().applyInArrow(
            _make_tile_function(_build_pairs, self._similarity), schema
        )

    def _summaries(self, tiles: GroupedData) -> DataFrame:
        schema = "node long, root long, linked_rows long"
        return tiles.applyInArrow(
            _make_tile_function(_summarize_links, self._similarity), schema
        )

    def _judged(self, summaries: DataFrame) -> DataFrame:
        """Label each ``row`` with its class representative (``head``) and the ``n_links`` found."""
        summaries = materialize(summaries)
        linked = materialize(
            summaries.groupBy("node")
            .agg(F.sum("linked_rows").alias("linked_rows"))
            .join(connected_components(summaries.select("node", "root")), "node")
            .join(
                self._nodes.select("node", "digest", "row", "copies"), "node", "right"
            )
            .selectExpr(
                "digest",
                "row",
                "coalesce(component, node) AS component",
                "copies - 1 + coalesce(linked_rows, 0) AS n_links",
            )
            .filter("n_links > 0")
        )
        representatives = linked.groupBy("component").agg(F.min("row").alias("head"))
        by_digest = join_lookup(linked, representatives, "component").select(
            "digest", "head", "n_links"
        )
        return join_lookup(
            self._rows.select("row", "digest"), by_digest, "digest", "left"
        ).selectExpr(
            "row", "coalesce(head, row) AS head", "coalesce(n_links, 0) AS n_links"
        )

    def _clans(self) -> DataFrame:
        """Pre-cluster the candidates whose blocking key spans multiple blocks.

        The anchor node (``home``) is replicated to each block. Returns every ``node`` connected to
        its anchor within its own block, with the anchor's id as ``clan``.
        """
        hot_keys = (
            self._candidates.groupBy("home")
            .agg(self._blocks_needed())
            .filter("blocks > 1")
        )
        hot_keys = materialize(hot_keys)
        members = join_lookup(self._candidates, hot_keys, "home").filter("node != home")
        anchors = self._candidates.drop("home").join(
            hot_keys, F.col("node") == F.col("home")
        )
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        tiles = (
            members.withColumn("block", _block_index())
            .unionByName(anchors.withColumn("block", all_blocks))
            .groupBy("home", "block")
        )
        return materialize(
            tiles.applyInArrow(
                _make_tile_function(_host_component_members, self._similarity),
                "node long, clan long",
            )
        )

    def _tiles(self, preclusters: DataFrame | None = None) -> GroupedData:
        """Group the candidates by each pair of blocks in which they have a potential match.

        Each of the ``preclusters`` gets its own blocks, and its members aren't compared with each
        other.
        """
        nodes = self._candidates.select("node", "home", "size")
        if preclusters is None:
            nodes = nodes.withColumn("clan", F.lit(None).cast("long"))
        else:
            nodes = nodes.join(preclusters, "node", "left")
        nodes = nodes.withColumn("home", F.xxhash64("home", "clan"))
        nodes = join_lookup(
            nodes, nodes.groupBy("home").agg(self._blocks_needed()), "home"
        )
        blocks = nodes.select(
            "node", "clan", F.xxhash64("home", _block_index()).alias("block")
        )
        assignments = materialize(self._members.drop("first").join(blocks, "node"))

        join_key = F.concat_ws(" ", "bucket", "clan").alias("view")
        partners_expr = (
            "filter(blocks, other -> (other.clan = clan) IS NOT TRUE).block AS partners"
        )
        partners_by_key = (
            assignments.groupBy("bucket")
            .agg(F.collect_set(F.struct("block", "clan")).alias("blocks"))
            .withColumn("clan", F.explode(F.array_distinct("blocks.clan")))
            .select(join_key, F.expr(partners_expr))
        )
        partners_by_node = (
            join_lookup(
                assignments.select("node", "block", join_key), partners_by_key, "view"
            )
            .groupBy("node")
            .agg(
                F.min("block").alias("block"),
                F.array_distinct(F.flatten(F.collect_list("partners"))).alias(
                    "partners"
                ),
            )
        )
        return (
            self._candidates.join(partners_by_node, "node")
            .withColumn("partner", F.explode("partners"))
            .drop("partners")
            .groupBy(F.least("block", "partner"), F.greatest("block", "partner"))
        )

    def _blocks_needed(self) -> Column:
        by_nodes = F.count("*") / self._similarity.block_nodes
        by_shingles = F.sum("size") / self._similarity.block_shingles
        return F.ceil(F.greatest(by_nodes, by_shingles)).alias("blocks")


def _block_index() -> Column:
    """Hash a node to one of the ``blocks`` of its blocking key."""
    return F.pmod(F.xxhash64("node"), F.col("blocks"))


def _row_key(address: Column) -> Column:
    """Build a unique row key that sorts by id with nulls last, then by text hash."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64("text")
    fields = {
        "unnamed": doc_id.isNull(),
        "doc_id": doc_id,
        "text": text_hash,
        "address": address,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _make_tile_function(
    build_result: Callable[..., pa.Table], config: SimilarityConfig
) -> Callable:
    """Return a function that finds a tile's links and passes them to ``build_result``."""

    def verify_candidates(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == block) for block in (blocks.min(), blocks.max())
        )
        buckets = (
            tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        is_candidate = np.zeros((len(left), len(right)), bool)
        for band in buckets.T:
            is_candidate |= band[left, None] == band[right]

        sets = shingles.shingle_sets(tile["text"].combine_chunks(), config.width)
        if len(left) == len(tile):
            is_candidate = np.triu(is_candidate, 1)
            jaccard = shingles.pairwise_jaccard(sets, sets)
        else:
            jaccard = shingles.pairwise_jaccard(
                [sets[i] for i in left], [sets[i] for i in right]
            )
        a, b = np.nonzero(is_candidate & (jaccard >= config.threshold))
        return build_result(tile, left[a], right[b], jaccard[a, b])

    return verify_candidates


def _summarize_links(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each linked node's component root and number of linked rows within this tile."""
    nodes = tile["node"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    linked_rows = np.bincount(
        np.concatenate([a, b]), row_counts[np.concatenate([b, a])], len(tile)
    )
    roots = nodes[min_component_labels(len(tile), a, b)]
    summary = pa.table(
        {"node": nodes, "root": roots, "linked_rows": linked_rows.astype(np.int64)}
    )
    return summary.filter(linked_rows > 0)


def _host_component_members(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, _: np.ndarray
) -> pa.Table:
    roots = min_component_labels(len(tile), a, b)
    is_anchor = tile["node"].to_numpy() == tile["home"].to_numpy()
    members = pa.table({"node": tile["node"], "clan": tile["home"]})
    return members.filter((roots == roots[is_anchor]) & ~is_anchor)


def _build_pairs(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    ids = tile["doc_id"]
    sort_keys = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    left, right = np.where(sort_keys[a] <= sort_keys[b], [a, b], [b, a])
    return pa.table(
        {"left_id": ids.take(left), "right_id": ids.take(right), "jaccard": jaccard}
    )
