"""Approximate maximum inner product search: query one HNSW graph per shard and merge the results."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec.frames import column, union_all
from basketrec.kernels.columns import Ragged, Rows, group_indices, slices, concat_ranges
from basketrec.limits import Limit, count_chunks
from basketrec.llm.hnsw import NO_NODE, Graph
from basketrec.operators.ordering import get_top_n_per_group
from basketrec.operators.tiles import TileGrid
from basketrec.workspace import materialize, materialize_observed

# Vector components per index shard and per query block: 16 MB each, or 32,768 vectors of dimension 64.
SHARD_COMPONENTS = Limit("spark.basketrec.shardComponents", 1 << 21)

# Regardless of cluster size, use at least _FEWEST_SHARDS shards once each would get about _SMALLEST_SHARD vectors.
_FEWEST_SHARDS, _SMALLEST_SHARD = 8, 128
_WAVE_GROWTH = 8
# Minimum dimension counted per vector when sizing shards, since its graph links also use memory.
_MIN_SEARCH_DEPTH = 64
# Queries sampled per block to tune the beam width, and the width above which a full scan is cheaper than graph search.
_TRIAL_QUERIES, _WIDEST_BEAM = 128, 2_048
_NODE_SCHEMA = "shard int, node int, vec_ids array<long>, vector {vector}, level int, neighbours array<int>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Index:
    """HNSW index with one row per distinct vector per shard. ``neighbours`` holds all its links, bottom layer first."""

    nodes: DataFrame
    shards: int
    vectors: int

    def write(self, path: str) -> None:
        self.nodes.write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Index":
        nodes_df = spark.read.parquet(path)
        last_shard, n_vectors = nodes_df.agg(
            F.max("shard"), F.sum(F.size("vec_ids"))
        ).first()
        return cls(nodes_df, (last_shard or 0) + 1, n_vectors or 0)


def build_index(
    vectors: DataFrame,
    links: int = 16,
    beam: int = 96,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Index:
    """Hash-partition vectors into shards of bounded size, and build each shard's graph with ``links`` per insertion.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or have a null or non-finite
    component. Duplicate ids keep the lexicographically smallest vector. Identical vectors in a shard share a node, so
    duplicates cannot degrade the graph. Vectors of different dimensions are never compared. Empty input gives an empty
    index. Other columns are ignored.
    """
    if links < 2 or beam < links:
        raise ValueError("links must be at least 2, and beam at least links")
    valid_df, n_rows, n_blocks = _prepare_vectors(vectors, id_col, vector_col)
    n_shards = max(n_blocks, min(_FEWEST_SHARDS, count_chunks(n_rows, _SMALLEST_SHARD)))
    grid = TileGrid(n_rows * beam, shard=n_shards)
    schema = _NODE_SCHEMA.format_map(dict(valid_df.dtypes))
    nodes_df = grid.run(
        partial(_build_shard_graph, links, beam, seed),
        schema,
        members=grid.placed(valid_df, shard="vec_id"),
    )
    return Index(materialize(nodes_df), n_shards, n_rows)


def nearest_neighbours(
    index: Index,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` approximate neighbours of each query.

    Every query block searches every shard's graph. Candidates are rescored exactly, in double precision on the
    original vectors, and ties go to the smaller id. A query's own id is excluded. Queries are validated and
    deduplicated in the same way as the input to ``build_index``.

    The required beam width depends on the data, so each task doubles it until a sample of its queries reaches
    ``min_recall`` against brute force, measured on as many neighbours as one shard is likely to contribute. If no beam
    width is sufficient, the task falls back to an exact search of the shard.
    """
    k_per_shard = max(k, 0) / index.shards
    depth = min(k, math.ceil(k_per_shard + 2 * math.sqrt(k_per_shard)))
    return _search_and_merge_shards(
        index,
        queries,
        partial(_make_graph_searcher, 2 * k + 2, depth, min_recall),
        k,
        id_col,
        vector_col,
    )


def exact_neighbours(
    index: Index,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Compute ``nearest_neighbours`` by brute force. Intended for measuring ``recall`` on a sample of queries."""
    return _search_and_merge_shards(index, queries, _scan, k, id_col, vector_col)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact_df`` that are also in ``approx_df``, or 1 if there are none."""
    joined_df = exact_df.join(
        approx_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    hits, total = joined_df.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _prepare_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, int, int]:
    """Return valid vectors deduplicated by id, with row and block counts. Floats are upcast only for scoring."""
    typed_df = vectors.select(
        column(id_col).cast("long").alias("vec_id"), column(vector_col).alias("vector")
    )
    if dict(typed_df.dtypes)["vector"] != "array<float>":
        typed_df = typed_df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    total_components = F.sum(F.greatest(F.size("vector"), F.lit(_MIN_SEARCH_DEPTH)))
    prepared_df, metrics = materialize_observed(
        deduplicated_df, rows=F.count("*"), components=total_components
    )
    return (
        prepared_df,
        metrics["rows"],
        count_chunks(metrics["components"] or 0, SHARD_COMPONENTS.of(vectors)),
    )


def _search_and_merge_shards(
    index: Index,
    queries: DataFrame,
    explore: Callable,
    k: int,
    id_col: str,
    vector_col: str,
) -> DataFrame:
    """Search shards in exponentially growing batches and merge the top ``k``. Each query's current ``k``-th score is
    its threshold (``floor``) for the next batch, so its shuffled results grow only logarithmically with shard count.
    """
    if k < 1:
        raise ValueError("k must be positive")
    valid_df, n_rows, n_blocks = _prepare_vectors(queries, id_col, vector_col)
    queries_df = valid_df.withColumn("floor", F.lit(-np.inf))
    previous_dfs = []
    n_searched = 0
    while True:
        n_shards = (
            min(index.shards, max(_FEWEST_SHARDS, n_searched * _WAVE_GROWTH))
            - n_searched
        )
        nodes_df = index.nodes.withColumn("shard", F.col("shard") - n_searched).filter(
            F.col("shard").between(0, n_shards - 1)
        )
        grid = TileGrid(
            n_shards * (index.vectors // index.shards * n_blocks + n_rows * k),
            shard=n_shards,
            block=n_blocks,
        )
        candidates_df = grid.run(
            partial(_search_shard, explore, k),
            _RESULT_SCHEMA,
            nodes=nodes_df,
            queries=grid.placed(queries_df, block="vec_id"),
        )
        top_k_df = get_top_n_per_group(
            union_all([candidates_df, *previous_dfs]),
            ["query_id"],
            [F.desc("score"), "vec_id"],
            k,
        )
        n_searched = n_searched + n_shards
        if n_searched == index.shards:
            return top_k_df.select("query_id", "rank", "vec_id", "score")
        previous_dfs = [materialize(top_k_df)]
        thresholds_df = (
            previous_dfs[0]
            .filter(F.col("rank") == k)
            .selectExpr("query_id AS vec_id", "score AS floor")
        )
        queries_df = valid_df.join(thresholds_df, "vec_id", "left").fillna(
            {"floor": -np.inf}
        )


def _build_shard_graph(
    links: int, beam: int, seed: int, at, members: Rows
) -> Iterator[dict]:
    members = members.sorted_by("vec_id")
    for group_idx in group_indices(members.vector.lengths):
        group = members[group_idx]
        vectors, node_ids = np.unique(group.vector.matrix, axis=0, return_inverse=True)
        rng = np.random.default_rng([seed, at.shard])
        order = rng.permutation(len(vectors))
        vectors = vectors[order]
        node_ids = np.argsort(order)[node_ids.ravel()]
        levels = np.sort(rng.geometric(1 - 1 / links, len(vectors)) - 1)[::-1]

        layers = Graph.build(vectors, levels, links, beam).layers
        by_node = np.argsort(
            np.concatenate([np.arange(len(layer)) for layer in layers]), kind="stable"
        )
        neighbours = Ragged(
            np.vstack(layers)[by_node].ravel(), (levels + 1) * layers[0].shape[1]
        )
        vec_ids = Ragged(
            group.vec_id[np.argsort(node_ids, kind="stable")], np.bincount(node_ids)
        )
        yield dict(
            node=np.arange(len(vectors)),
            vec_ids=vec_ids,
            vector=vectors,
            level=levels,
            neighbours=neighbours,
        )


def _make_graph_searcher(
    beam: int, depth: int, min_recall: float, nodes: Rows, trial: np.ndarray
) -> tuple[Callable, int]:
    """Tune the beam width on the ``trial`` queries; return a search function and its candidate count per query."""
    links = nodes.neighbours.values.reshape((nodes.level + 1).sum(), -1)
    row_levels = concat_ranges(np.zeros(len(nodes), int), nodes.level + 1)
    graph = Graph.of(
        nodes.vector.matrix,
        [links[row_levels == level] for level in range(nodes.level[0] + 1)],
    )
    while graph.recall(trial, beam, depth) < min_recall:
        if beam >= len(nodes) or 2 * beam > _WIDEST_BEAM:
            return _scan(nodes, trial)
        beam *= 2
    return partial(graph.search, beam=beam), beam


def _scan(nodes: Rows, trial: np.ndarray) -> tuple[Callable, int]:
    return lambda queries: np.broadcast_to(
        np.arange(len(nodes)), (len(queries), len(nodes))
    ), len(nodes)


def _search_shard(
    explore: Callable, k: int, at, nodes: Rows, queries: Rows
) -> Iterator[dict]:
    for dim in np.intersect1d(nodes.vector.lengths, queries.vector.lengths):
        shard = nodes[nodes.vector.lengths == dim].sorted_by("node")
        dim_queries = queries[queries.vector.lengths == dim].sorted_by("vec_id")
        search, n_candidates = explore(
            shard,
            dim_queries.vector.matrix[:: math.ceil(len(dim_queries) / _TRIAL_QUERIES)],
        )
        for batch in slices(np.full(len(dim_queries), n_candidates)):
            vectors = dim_queries.vector.matrix[batch]
            top_k = _rerank_top_k(
                shard, dim_queries.vec_id[batch], vectors, search(vectors), k
            )
            yield vars(
                top_k[
                    top_k.score
                    >= dim_queries.floor[
                        np.searchsorted(dim_queries.vec_id, top_k.query_id)
                    ]
                ]
            )


def _rerank_top_k(
    shard: Rows,
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> Rows:
    """Rerank the candidate nodes by exact score and return the top ``k`` vector ids for each query."""
    vectors = shard.vector.matrix
    queries = queries.astype(np.float64)
    scores = np.empty(candidates.shape)
    for batch in slices(np.full(len(queries), candidates.shape[1] * queries.shape[1])):
        # Sum from left to right so that identical vectors get identical scores in every shard.
        scores[batch] = (vectors[candidates[batch]] * queries[batch, None, :]).cumsum(
            axis=2
        )[:, :, -1]
    scores[candidates == NO_NODE] = -np.inf

    # Keep k + 1 nodes and k + 1 ids per node, since one may be the query itself.
    id_offsets = np.cumsum(shard.vec_ids.lengths) - shard.vec_ids.lengths
    top_idx = np.lexsort((shard.vec_ids.values[id_offsets[candidates]], -scores))[
        :, : k + 1
    ]
    nodes = np.take_along_axis(candidates, top_idx, axis=1)
    scores = np.take_along_axis(scores, top_idx, axis=1)
    id_counts = np.where(
        nodes == NO_NODE, 0, np.minimum(shard.vec_ids.lengths[nodes], k + 1)
    )
    results = Rows(
        query_id=np.repeat(query_ids, id_counts.sum(axis=1)),
        vec_id=shard.vec_ids.values[
            concat_ranges(id_offsets[nodes].ravel(), id_counts.ravel())
        ],
        score=np.repeat(scores.ravel(), id_counts.ravel()),
    )
    results = results[results.query_id != results.vec_id]
    results = results[np.lexsort((results.vec_id, -results.score, results.query_id))]
    return results[
        np.arange(len(results)) - np.searchsorted(results.query_id, results.query_id)
        < k
    ]
