"""Approximate nearest neighbour search by cosine similarity over learned partitions (see `router`).

Each row is stored in the partition that the router scores highest. A query probes its most likely
partitions, and their rows are reranked by exact cosine similarity. The number of probes depends on
the data distribution, so it is calibrated against brute-force search when the index is built.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.llm import tasks
from tillmart.llm.router import Router, balanced_partition
from tillmart.llm.words import to_list_array, lengths_to_offsets
from tillmart.workspace import materialize

log = logging.getLogger(__name__)

MATCH_SCHEMA = "query_id long, vec_id long, part int, score double"

_GRAPH_DEGREE = 10
_MIN_SAMPLE_PER_PART = 32
# Maximum number of cosine similarities that a task holds in memory at once.
_MAX_CELLS_PER_BATCH = 2**21


class LearnedIndex:
    """Nearest neighbour index over a table's valid ``vec_id`` and ``embedding`` rows.

    A row is excluded if its id is null, or if its vector is null, is zero, has a null or non-finite
    component, or isn't of the table's most common length. Duplicate rows count once, and other
    columns are ignored. The partitions are learned from at most ``sample_size`` rows, and
    ``trial_queries`` held-out rows calibrate how many ``probes`` reach the target ``recall`` at
    ``k`` over all rows. Each task gets at most about ``block_rows`` rows and queries.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        k: int = 5,
        recall: float = 0.97,
        sample_size: int = 16_384,
        trial_queries: int = 512,
        block_rows: int = 16_384,
    ):
        self.k, self._block_rows = k, block_rows
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        self._dimension, count = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        vectors = _filter_valid_vectors(vectors, self._dimension)

        target_size = sample_size + trial_queries
        id_hash = F.xxhash64("vec_id")
        sampled = (
            vectors.filter(F.pmod(id_hash, max(count, 1)) < 2 * target_size)
            .orderBy(id_hash)
            .limit(target_size)
        )
        sampled = sampled.toArrow()
        holdout_size = min(trial_queries, len(sampled) // 4)
        holdout = sampled[:holdout_size]
        train = np.unique(self._units(sampled[holdout_size:]), axis=0)

        max_partitions = min(math.sqrt(count) / 2, len(train) / _MIN_SAMPLE_PER_PART)
        depth = int(math.log2(max(max_partitions, 1)))
        graph = _build_knn_graph(vectors.sparkSession, train)
        self._router = Router.fit(
            train, balanced_partition(graph, depth)[graph], 2**depth
        )

        assign = partial(_assign_partitions, self._router)
        schema = f"{vectors.schema.toDDL()}, part int"
        self._rows = materialize(tasks.map_batches(vectors, assign, schema))
        self.sizes = self._count_by_part(self._rows)
        self.probes = self._probes_for(holdout, recall)
        log.info(
            "%d vectors; a query probes %d of %d parts",
            count,
            self.probes,
            len(self.sizes),
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each valid query, excluding its own id.

        Returns ``query_id``, one-based ``rank``, ``vec_id`` and the exact cosine similarity as
        ``score``; ties go to the smaller id. A query keeps probing until it has enough candidates,
        so it gets fewer than ``k`` results only if the index is too small. Queries are deduplicated
        by id, keeping the smallest vector.
        """
        queries = _filter_valid_vectors(queries, self._dimension).groupBy("vec_id")
        queries = queries.agg(F.min("embedding").alias("embedding"))
        route = partial(
            _route_queries, self._router, self.sizes, self.probes, self.k + 1
        )
        schema = f"{queries.schema.toDDL()}, parts array<int>"
        routed = materialize(tasks.map_batches(queries, route, schema))
        query_probes = routed.select(
            "vec_id", "embedding", F.explode("parts").alias("part")
        )

        # Handle skew by splitting a partition with many rows or queries into blocks on that side.
        row_blocks = self._blocks(self.sizes)
        query_blocks = self._blocks(self._count_by_part(query_probes))
        group_keys = ["part", "row_block", "query_block"]
        rows = _replicate_across_blocks(
            self._rows, "row_block", row_blocks, "query_block", query_blocks
        )
        query_probes = _replicate_across_blocks(
            query_probes, "query_block", query_blocks, "row_block", row_blocks
        )
        k = self.k
        matches = query_probes.groupBy(*group_keys).cogroup(rows.groupBy(*group_keys))
        matches = matches.applyInArrow(
            lambda left, right: _exact_knn(left, right, k), MATCH_SCHEMA
        )
        return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")

    def _probes_for(self, holdout: pa.Table, recall: float) -> int:
        """Return the number of probes needed to reach ``recall`` on the held-out queries."""
        holdout_bc = self._rows.sparkSession.sparkContext.broadcast(
            holdout.take(np.arange(len(holdout)))
        )
        matches = tasks.map_batches(
            self._rows, partial(_brute_force_search, holdout_bc, self.k), MATCH_SCHEMA
        )
        ground_truth = (
            _top_k_matches(matches, self.k).select("query_id", "part").toArrow()
        )
        if not len(ground_truth):
            return len(self.sizes)
        partition_ranks = np.argsort(
            self._router.ranked_parts(self._units(holdout)), axis=1
        )
        query_indices = pc.index_in(
            ground_truth["query_id"], holdout["vec_id"]
        ).to_numpy()
        required_probes = (
            partition_ranks[query_indices, ground_truth["part"].to_numpy()] + 1
        )
        return int(np.quantile(required_probes, recall, method="higher"))

    def _units(self, rows: pa.Table) -> np.ndarray:
        return _units(rows, self._dimension)

    def _count_by_part(self, df: DataFrame) -> np.ndarray:
        counts = np.zeros(len(self._router.outer_bias), np.int64)
        for partition, count in df.groupBy("part").count().collect():
            counts[partition] = count
        return counts

    def _blocks(self, counts: np.ndarray) -> Column:
        return F.lit(np.maximum(-(-counts // self._block_rows), 1).tolist())[
            F.col("part")
        ]


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    vector = F.col("embedding")
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    if dimension:
        is_valid &= F.size(vector) == dimension
    df = vectors.select(F.col("vec_id").cast("long"), vector)
    return df.filter(is_valid & F.col("vec_id").isNotNull())


def _replicate_across_blocks(
    df: DataFrame,
    block_col: str,
    num_blocks: Column,
    other_col: str,
    num_other_blocks: Column,
) -> DataFrame:
    """Hash each row to one block on its side, and replicate it to every block on the other side."""
    df = df.withColumn(block_col, F.pmod(F.hash("vec_id"), num_blocks).cast("int"))
    return df.withColumn(
        other_col, F.explode(F.sequence(F.lit(0), (num_other_blocks - 1).cast("int")))
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _build_knn_graph(spark: SparkSession, sample: np.ndarray) -> np.ndarray:
    """Return the indices of each sampled vector's nearest neighbours, including itself."""
    width = min(_GRAPH_DEGREE + 1, len(sample))
    find_neighbours = partial(
        _find_sample_neighbours, spark.sparkContext.broadcast(sample), width
    )
    graph = tasks.map_batches(
        spark.range(len(sample)), find_neighbours, "id long, near array<long>"
    ).toArrow()
    neighbours = graph.sort_by("id")["near"].combine_chunks().flatten()
    return neighbours.to_numpy().reshape(len(sample), width)


def _find_sample_neighbours(
    sample: Broadcast, width: int, batches: tasks.Batches
) -> tasks.Batches:
    vectors = sample.value
    for batch in batches:
        for chunk in tasks.slice_by_size(
            np.full(len(batch), len(vectors)), _MAX_CELLS_PER_BATCH
        ):
            ids = batch["id"].to_numpy()[chunk]
            neighbours = np.argpartition(vectors[ids] @ vectors.T, -width, axis=1)[
                :, -width:
            ]
            neighbours = to_list_array(
                neighbours.ravel(), np.arange(len(ids) + 1) * width
            )
            yield pa.record_batch({"id": ids, "near": neighbours})


def _to_scaled_matrix(
    rows: pa.Table | pa.RecordBatch, dimension: int = -1
) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two so squaring can't overflow."""
    values = np.asarray(pc.list_flatten(rows["embedding"]), np.float64)
    vectors = values.reshape(len(rows), dimension)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _units(rows: pa.Table | pa.RecordBatch, dimension: int = -1) -> np.ndarray:
    vectors = _to_scaled_matrix(rows, dimension)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _assign_partitions(router: Router, batches: tasks.Batches) -> tasks.Batches:
    for batch in batches:
        partitions = router.ratings(_units(batch)).argmax(axis=1)
        yield batch.append_column("part", pa.array(partitions, pa.int32()))


def _route_queries(
    router: Router, sizes: np.ndarray, probes: int, enough: int, batches: tasks.Batches
) -> tasks.Batches:
    for batch in batches:
        ranked = router.ranked_parts(_units(batch))
        preceding_rows = sizes[ranked].cumsum(axis=1) - sizes[ranked]
        is_probed = (np.arange(len(sizes)) < probes) | (preceding_rows < enough)
        partitions = to_list_array(
            ranked[is_probed].astype(np.int32),
            lengths_to_offsets(is_probed.sum(axis=1)),
        )
        yield batch.append_column("parts", partitions)


def _brute_force_search(
    queries: Broadcast, k: int, batches: tasks.Batches
) -> tasks.Batches:
    for batch in batches:
        yield from _exact_knn(queries.value, pa.table(batch), k).to_batches()


def _prune_candidates(rows: pa.Table, k: int) -> pa.Table:
    """Return the rows that can be in a query's top ``k``, deduplicated and sorted by id.

    Identical vectors always tie, so only the first ``k`` are needed, plus one in case the query
    itself is among them. A large group of duplicates therefore costs no more than a few rows.
    """
    if not len(rows):
        return rows
    rows = rows.take(np.unique(rows["vec_id"].to_numpy(), return_index=True)[1])
    vectors = _to_scaled_matrix(rows)
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    rank_in_group = np.arange(len(order)) - group_ids[order].searchsorted(
        group_ids[order]
    )
    return rows.take(np.sort(order[rank_in_group <= k]))


def _exact_knn(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's exact ``k`` nearest neighbours in ``rows``."""
    rows = _prune_candidates(rows, k)
    ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(rows) and len(queries):
        left = _to_scaled_matrix(queries)
        right = _to_scaled_matrix(rows)
        left_norms = np.linalg.norm(left, axis=1)
        right_norms = np.linalg.norm(right, axis=1)
        for chunk in tasks.slice_by_size(
            np.full(len(left), len(right)), _MAX_CELLS_PER_BATCH
        ):
            cosines = left[chunk] @ right.T / np.outer(left_norms[chunk], right_norms)
            cosines[query_ids[chunk, None] == ids] = -np.inf
            kth_score = np.partition(cosines, -min(k, len(ids)), axis=1)[
                :, -min(k, len(ids)), None
            ]
            # Rounding in a matrix product varies by position. Recompute the scores near or above
            # the cutoff so that identical vectors tie exactly.
            a, b = np.nonzero(cosines > kth_score - 1e-9)
            a += chunk.start
            dot_products = sum(
                x[a] * y[b] for x, y in zip(left.T, right.T, strict=True)
            )
            scores = dot_products / (left_norms[a] * right_norms[b])
            order = np.lexsort((b, -scores, a))
            top_k = order[np.arange(len(a)) - a.searchsorted(a) < k]
            matches.append((a[top_k], b[top_k], scores[top_k]))
    a, b, scores = map(np.concatenate, zip(*matches, strict=True))
    columns = [query_ids[a], ids[b], rows["part"].take(b), scores]
    return pa.table(columns, ["query_id", "vec_id", "part", "score"])
