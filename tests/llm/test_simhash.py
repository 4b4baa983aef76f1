import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from basketrec import limits
from basketrec.llm import queries, simhash
from basketrec.llm.components import connected_components
from basketrec.session import session_settings
from tests.llm.support import (
    TEXT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_cluster_ids(
    ids: list[int], fingerprints: list[int], max_distance: int = 2
) -> list[int]:
    """Return the smallest ID in each row's connected component, using all-pairs Hamming distances."""
    bits = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def expected_rows(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    return sorted(zip(ids, fingerprints, reference_cluster_ids(ids, fingerprints)))


def make_edge_case_fingerprints() -> np.ndarray:
    """Generate a long chain, a dense cluster, points with identical per-segment bit counts, and random points."""
    rng, points = random.Random(1), [0]

    def flip_bits(bits: int, positions: range, count: int) -> int:
        return bits ^ sum(1 << position for position in rng.sample(positions, count))

    for _ in range(150):
        points.append(flip_bits(points[-1], range(64), rng.choice([1, 2, 2, 2, 2, 3])))
    points += [
        flip_bits(2**64 - 1, range(0, 64, 3), rng.randint(1, 5)) for _ in range(300)
    ]
    points += [
        sum(rng.choice([1, 2]) << shift for shift in range(0, 18, 2)) | 0xABC << 40
        for _ in range(80)
    ]
    return np.unique(
        np.array(points + [rng.getrandbits(64) for _ in range(200)], np.uint64)
    )


@pytest.mark.parametrize(
    "max_distance, cell_points", [(0, 1024), (2, 1024), (2, 64), (3, 128)]
)
def test_grid_clustering_matches_brute_force(spark, max_distance, cell_points):
    bits = make_edge_case_fingerprints()
    signed = bits.view(np.int64).tolist()
    settings = {
        simhash.CELL_POINTS.key: cell_points,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with session_settings(spark, settings):
        edges = simhash.link_fingerprints(
            frame(spark, list(zip(signed)), "fingerprint long"), max_distance
        )
        roots = dict(connected_components(edges)[0].collect())
    assert [roots.get(node, node) for node in signed] == reference_cluster_ids(
        signed, bits, max_distance
    )


def test_connected_components_handles_high_degree_node_without_broadcast(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(1000, leaf) for leaf in range(100, 400)],
        (7, 7),
        (path[1], path[0]),
    ]
    with session_settings(
        spark, {limits.BROADCAST_BYTES.key: 0, limits.HOT_KEY_ROWS.key: 50}
    ):
        roots, count = connected_components(frame(spark, edges, "a long, b long"))
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 400), 1000]
    ]
    assert collect_sorted_rows(roots) == expected and count == len(expected)


def test_edge_case_rows_and_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    words = generate_text(rng, 600).split()
    near_duplicates = [
        " ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 600, 10)
    ]
    rows = [*make_edge_case_rows(), *enumerate(near_duplicates, 100)]
    clusters = simhash.near_duplicate_classes(
        with_conflicting_columns(
            frame(spark, rows, TEXT_SCHEMA), "fingerprint", "root", "first"
        )
    )
    assert sorted(
        (doc_id, bits % 2**64, cluster_id)
        for doc_id, bits, cluster_id in clusters.collect()
    ) == expected_rows(rows)


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    rows = [
        (5, "a b c"),
        (3, "A  B\tC"),
        (3, "A  B\tC"),
        (None, "a b c"),
        (7, None),
        (8, ""),
        (3, "x"),
        (None, "y"),
    ]
    docs = with_conflicting_columns(
        frame(spark, rows, TEXT_SCHEMA), "fingerprint", "_key", "_stays", "count"
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes and collect_sorted_rows(
        deduplicated.select("_key", "_stays").distinct()
    ) == [("mine", "mine")]
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (3, "A  B\tC"),
        (3, "x"),
        (7, None),
        (None, "y"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert simhash.near_duplicate_classes(frame(spark, [], TEXT_SCHEMA)).collect() == []


def test_simhash_near_duplicates_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, f"{bits:016x}", cluster_id)
        for doc_id, bits, cluster_id in expected_rows(rows)
    ]
    assert (
        collect_sorted_rows(queries.simhash_near_duplicates(spark, sample_dir))
        == expected
    )
