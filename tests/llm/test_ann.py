import subprocess
import sys

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from basketrec.llm import ann, queries
from basketrec.llm.hnsw import NO_NODE, Graph
from basketrec.session import session_settings
from tests.llm.support import with_conflicting_columns
from tests.support import frame, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in sorted(query_ids):
        scores = (matrix * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        rows += [(query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)]
    return rows


def compute_recall(actual: list[tuple], exact: list[tuple]) -> float:
    """Return recall against the exact neighbours. A neighbour counts only if its score also matches exactly."""
    actual, exact = (
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, exact)
    )
    return len(actual & exact) / len(exact)


def generate_points(shape: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(count, 32))
    if shape == "uneven norms":
        points *= rng.lognormal(0, 1, (count, 1))
    elif shape == "tight clusters":
        points = rng.normal(size=(15, 32))[rng.integers(15, size=count)] + 0.05 * points
    elif shape == "a third are copies":
        points[::3] = points[0]
    return points


@pytest.mark.parametrize(
    "shape", ["scattered", "uneven norms", "tight clusters", "a third are copies"]
)
def test_recall_is_high_across_distributions(spark, shape):
    vectors = dict(enumerate(generate_points(shape, 12_000).tolist()))
    df = frame(spark, list(vectors.items()), VECTOR_SCHEMA)
    neighbours = ann.nearest_neighbours(
        ann.build_index(df), df.filter("vec_id % 100 = 0"), k=20
    )
    assert (
        compute_recall(
            collect_sorted_rows(neighbours),
            brute_force_knn(vectors, range(0, 12_000, 100), 20),
        )
        >= 0.95
    )


def test_graph_has_nested_layers_and_narrow_beam_finds_nearest_neighbour():
    vectors = generate_points("scattered", 4_000)
    levels = np.repeat([2, 1, 0], [15, 235, 3_750])
    graph = Graph.build(vectors, levels, links=16, beam=64)
    assert [len(layer) for layer in graph.layers] == [4_000, 250, 15]
    for layer in graph.layers:
        assert (
            layer.max() < len(layer) and (layer != np.arange(len(layer))[:, None]).all()
        )
        assert all(
            len(set(row)) == len(row) > 0
            for row in (links[links != NO_NODE] for links in layer)
        )
    query_vectors = np.random.default_rng(1).normal(size=(300, 32))
    assert (
        graph.search(query_vectors, beam=32)
        == (query_vectors @ vectors.T).argmax(axis=1)[:, None]
    ).any(axis=1).mean() > 0.95


def test_beam_widens_until_target_recall_is_reached(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(6_000, 64)).tolist())
    )
    df = frame(spark, list(vectors.items()), VECTOR_SCHEMA)
    sparse_index = ann.build_index(df, links=4, beam=16)
    exact = brute_force_knn(vectors, range(0, 6_000, 20), 20)
    narrow_beam_recall, wide_beam_recall = (
        compute_recall(
            collect_sorted_rows(
                ann.nearest_neighbours(
                    sparse_index, df.filter("vec_id % 20 = 0"), 20, target_recall
                )
            ),
            exact,
        )
        for target_recall in (0, 0.98)
    )
    assert narrow_beam_recall < 0.9 and wide_beam_recall >= 0.97


def test_float_vectors_are_stored_as_floats_and_scored_in_double_precision(
    spark, folder
):
    vectors = dict(
        enumerate(generate_points("scattered", 40).astype(np.float32).tolist())
    )
    float_df = frame(
        spark, list(vectors.items()), "vec_id long, embedding array<float>"
    )
    ann.build_index(float_df).write(folder)
    index = ann.Index.read(spark, folder)
    assert dict(index.nodes.dtypes)["vector"] == "array<float>"
    for query_df in (float_df, frame(spark, list(vectors.items()), VECTOR_SCHEMA)):
        assert collect_sorted_rows(
            ann.nearest_neighbours(index, query_df, k=20)
        ) == brute_force_knn(vectors, vectors, 20)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = {
        -7: [1.0, 0.0],
        2: [1.0, 0.0],
        2**62: [1.0, 0.0],
        4: [1.0, 5.0],
        5: [-3.0, 1e-300],
        6: [1e150, -1.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (4, [1.0, 5.0]),
        (4, [2.0, 0.0]),
        (None, [1.0, 1.0]),
        (20, [1.0]),
    ]
    df = with_conflicting_columns(
        frame(spark, rows, VECTOR_SCHEMA), "vector", "shard", "score"
    )
    assert collect_sorted_rows(
        ann.nearest_neighbours(ann.build_index(df), df, k=20)
    ) == brute_force_knn(valid, valid, 20)


def test_saved_sharded_index_handles_batched_queries(spark, folder):
    vectors = dict(
        enumerate(
            np.random.default_rng(0).integers(1, 4, (600, 4)).astype(float).tolist()
        )
    )
    df = frame(spark, list(vectors.items()), VECTOR_SCHEMA)
    with session_settings(spark, {ann.SHARD_COMPONENTS.key: 64 * 50}):
        ann.build_index(df).write(folder)
        index = ann.Index.read(spark, folder)
        query_df = df.filter("vec_id < 150")
        approximate = ann.nearest_neighbours(index, query_df, k=5)
        exact = ann.exact_neighbours(index, query_df, k=5)
    assert (index.shards, index.vectors) == (12, 600)
    assert (
        collect_sorted_rows(approximate)
        == collect_sorted_rows(exact)
        == brute_force_knn(vectors, range(150), 5)
    )
    assert ann.recall(approximate.filter("rank > 1"), exact) == pytest.approx(0.8)


def test_task_functions_unpickle_without_package_installed():
    script = "import pickle, sys; sys.modules['basketrec'] = None; pickle.load(sys.stdin.buffer)"
    pickled_tasks = cloudpickle.dumps(
        [ann._build_shard_graph, ann._search_shard, ann._make_graph_searcher]
    )
    subprocess.run([sys.executable, "-c", script], input=pickled_tasks, check=True)


def test_empty_index_empty_queries_or_self_match_return_no_rows(spark):
    empty_df = frame(spark, [], VECTOR_SCHEMA)
    single_row_df = frame(spark, [(0, [1.0])], VECTOR_SCHEMA)
    for indexed_df, query_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert (
            ann.nearest_neighbours(ann.build_index(indexed_df), query_df, k=3).collect()
            == []
        )


def test_embedding_neighbours_query_meets_target_recall(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{large_dir}/embeddings.parquet").to_pylist()
    }
    exact = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_sorted_rows(queries.embedding_neighbours(spark, large_dir))
    assert len(actual) == len(exact) and compute_recall(actual, exact) >= 0.98
