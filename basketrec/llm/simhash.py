"""SimHash near-duplicate detection, with candidate pairs from a grid index over fingerprint segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its 32 two-bit segments. The Manhattan
distance between two points is a lower bound on the fingerprints' Hamming distance. Points within distance ``d`` differ
on at most ``d`` axes, so if the axes are split across ``d + 1`` grids, the points share a cell in at least one grid.
Oversized cells are subdivided the same way along their remaining axes until every cell fits in a task. Within a cell,
candidate pairs are verified by Hamming distance, and each task emits only a spanning forest of the resulting edges.
There are no false negatives.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.frames import column, unused_column_name, union_all
from basketrec.limits import Limit
from basketrec.llm.columns import apply_chunked_udf, row_hash, whole_text
from basketrec.llm.components import connected_components
from basketrec.operators.joins import Lookup
from basketrec.workspace import (
    materialize,
    materialize_with_count,
    materialize_observed,
)

# Maximum number of distinct fingerprints in a grid cell before it is subdivided.
CELL_POINTS = Limit("spark.basketrec.cellPoints", 1_024)

_SEED = 42
_AXES = [0b11 << shift for shift in range(0, 64, 2)]
_LOW_BITS_MASK = 0x5555555555555555
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text column.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 hash
    of more than half of the shingles, counting duplicates. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to zero.
    """
    return apply_chunked_udf(
        partial(_compute_fingerprints, shingle_words), text, "bits long"
    ).bits


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the minimum id in the
    connected component. Null and empty texts have fingerprint zero and are linked as usual. Duplicate rows are
    preserved. Rows with null ids are linked but ignored when taking the minimum, so a component with only null ids
    has a null ``component_id``.
    """
    df = docs.select(
        column(id_col).alias("doc_id"), _fingerprint_column(text_col, shingle_words)
    )
    return _classes(df, F.col("doc_id"), max_distance).selectExpr(
        "doc_id", "fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per ``near_duplicate_classes`` component: the one with the smallest id.

    Null ids sort last, ties are broken by row hash, and exact duplicate rows are reduced to one copy.
    """
    key_col = unused_column_name(docs, "key")
    keep_col = unused_column_name(docs, "stays")
    sort_key = F.struct(
        column(id_col).isNull().alias("last"),
        column(id_col).alias("id"),
        row_hash(docs).alias("hash"),
    )
    keyed_docs = docs.withColumn(key_col, sort_key)
    fingerprints = keyed_docs.select(
        key_col, _fingerprint_column(text_col, shingle_words)
    )
    components = _classes(fingerprints, F.col(key_col), max_distance)
    key_counts = components.groupBy(
        key_col, (F.col(key_col) == F.col("first")).alias(keep_col)
    ).count()
    duplicate_keys = key_counts.filter(~F.col(keep_col) | (F.col("count") > 1)).drop(
        "count"
    )
    duplicate_keys, metrics = materialize_observed(
        duplicate_keys, rows=F.count("*"), repeated=F.bool_or(keep_col)
    )

    flagged_docs = Lookup.counted(duplicate_keys, metrics["rows"], array_length=4).join(
        keyed_docs, key_col, "left"
    )
    deduplicated_docs = flagged_docs.filter(F.col(keep_col).isNull())
    if metrics["repeated"]:
        deduplicated_docs = deduplicated_docs.union(
            flagged_docs.filter(F.col(keep_col)).dropDuplicates([key_col])
        )
    return deduplicated_docs.drop(key_col, keep_col)


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(fingerprint, other)`` edges between distinct fingerprints.

    The edges produce the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    points = fingerprints.select(
        "fingerprint", _segment_counts(F.col("fingerprint")).alias("point")
    )
    cells = (
        _assign_grid_cells(points, max_distance)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.mapInArrow(
        partial(_link_cells, max_distance), "fingerprint long, other long"
    )


def _fingerprint_column(text_col: str, shingle_words: int) -> Column:
    return fingerprint(whole_text(text_col), shingle_words).alias("fingerprint")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    majority_bits = np.zeros((len(texts), 64), bool)
    for doc_bits, text in zip(majority_bits, texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *[
                    islice(words, skip, None)
                    for skip in range(min(shingle_words, len(words)))
                ]
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
                bitorder="little",
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        doc_bits[:] = 2 * bit_counts > len(hashes)
    return dict(bits=np.packbits(majority_bits, bitorder="little").view("<i8"))


def _classes(df: DataFrame, sort_key: Column, max_distance: int) -> DataFrame:
    """Add ``first``, the minimum ``sort_key`` in each component. Fingerprints are deduplicated before the search."""
    df, n_rows = materialize_with_count(df)
    distinct_fingerprints = materialize(df.select("fingerprint").distinct())
    roots, n_linked = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    joined = Lookup.counted(
        roots.withColumnRenamed("node", "fingerprint"), n_linked
    ).join(df, "fingerprint", "left")
    joined = joined.withColumn("root", F.coalesce("root", "fingerprint"))
    clusters = (
        joined.groupBy("root")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    min_keys = Lookup.counted(clusters.drop("rows"), n_rows // 2, array_length=4)
    return min_keys.join(joined, "root", "left").withColumn(
        "first", F.coalesce("first", sort_key)
    )


def _segment_counts(bits: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01, 11), so Hamming distance equals the points' L1 distance."""
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _assign_grid_cells(points: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per point and cell containing it. ``free`` is a bitmask of the axes not yet used for splitting."""
    max_points, completed = CELL_POINTS.of(points), []
    pending = points.selectExpr("*", "-1L AS free")
    masks = [-1]
    while True:
        cells = _subdivide_cells(pending, masks, max_distance, max_points)
        cell_sizes = (
            cells.filter("NOT finest")
            .groupBy("cell", "free")
            .count()
            .filter(F.col("count") > max_points)
        )
        cell_sizes, metrics = materialize_observed(
            cell_sizes, cells=F.count("*"), masks=F.collect_set("free")
        )
        if not metrics["cells"]:
            return union_all(
                df.select("cell", "point", "fingerprint") for df in [*completed, cells]
            )
        oversized_cells = Lookup.counted(cell_sizes.select("cell"), metrics["cells"])
        completed.append(oversized_cells.join(cells, "cell", "left_anti"))
        pending = materialize(
            oversized_cells.join(cells, "cell", "left_semi").select(
                "fingerprint", "point", "free"
            )
        )
        masks = metrics["masks"]


def _subdivide_cells(
    points: DataFrame, masks: list[int], max_distance: int, max_points: int
) -> DataFrame:
    """Assign each point to a cell in each of ``max_distance + 1`` finer grids.

    Linked fingerprints have identical bits on the axes of at least one grid. The finest grids therefore key on those
    bits, so the number of free bits bounds the cell size even when many fingerprints share the same popcounts.
    """
    grids = {mask: [] for mask in masks}
    for mask in masks:
        axes = [axis for axis in _AXES if axis & mask]
        for grid_index in range(max_distance + 1):
            free_axes = [
                axis
                for i, axis in enumerate(axes)
                if i % (max_distance + 1) != grid_index
            ]
            is_finest = (
                4 ** len(free_axes) <= max_points or len(free_axes) <= max_distance
            )
            grids[mask].append(
                dict(
                    free=int(np.uint64(sum(free_axes)).view(np.int64)), finest=is_finest
                )
            )
    subgrids = F.from_json(
        F.lit(json.dumps(grids)),
        "map<string, array<struct<free long, finest boolean>>>",
    )
    exploded = points.select(
        "fingerprint", "point", F.inline(subgrids[F.col("free").cast("string")])
    )
    return exploded.withColumn(
        "cell", F.expr("xxhash64(free, if(finest, fingerprint, point) & ~free)")
    )


def _link_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, points, bits in _rebatch_by_cell(batches):
        nodes, node_indices = np.unique(bits.view(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(cells))
        for offset in count(1):
            left = left[left + offset < len(cells)]
            left = left[cells[left] == cells[left + offset]]
            if not len(left):
                break
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
                <= max_distance
            ]
            roots = _union_roots(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            dict(fingerprint=nodes[is_non_root], other=nodes[roots[is_non_root]])
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of sorted batches as uint64 arrays, rebatched so that no cell spans two batches."""
    remainder = np.empty((3, 0), np.uint64)
    for batch in batches:
        columns = np.hstack(
            [remainder, [values.to_numpy().view(np.uint64) for values in batch.columns]]
        )
        last_cell_start = np.argmax(columns[0] == columns[0, -1])
        yield columns[:, :last_cell_start]
        remainder = columns[:, last_cell_start:]
    yield remainder


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the ``(left, right)`` node pairs and return the root of every node."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
