"""The two phases of a training pass: local training on each block of ratings, then merging the blocks' updates."""

import io
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketrec.kernels.columns import Ragged, Rows, sum_by, to_batch, to_rows

# The kind of vector a row holds: a customer vector, a product vector, or the model's single global vector.
CUSTOMER, PRODUCT, SHARED = SIDES = range(3)

_MAX_BATCH_SIZE = 2048
_MIN_BATCHES = 6
_ROW_BITS = 32


class RatingBlock(NamedTuple):
    """Ratings indexed into the block's local vector matrices, which may include products not rated in the block."""

    customers: np.ndarray
    products: np.ndarray
    ratings: np.ndarray


class Learner(ABC):
    """Base class for a model's training algorithm. ``settings`` must provide ``epochs`` and ``seed``."""

    # Whether a rating's update depends on the customer's other ratings, which must then be in the same block.
    needs_whole_histories = True

    def __init__(self, settings, mean: float):
        self.settings = settings
        self.mean = np.float32(mean)

    @abstractmethod
    def start(self, side: int, ids: np.ndarray) -> np.ndarray:
        """Initialize vectors deterministically from their ids, so that all blocks agree without communication."""

    @abstractmethod
    def learn(
        self, block: RatingBlock, vectors: list[np.ndarray], epochs: int, rng
    ) -> dict[int, np.ndarray]:
        """Train on one block and return, per side, updates that can be summed across blocks."""

    @abstractmethod
    def merge(self, side: int, totals: np.ndarray) -> np.ndarray:
        """Compute the new vectors from the summed updates of all blocks."""

    def epochs_before(self, step: int, passes: int) -> int:
        """Return the number of epochs completed before pass ``step``."""
        return self.settings.epochs * step // passes

    def uniform(self, stream: int, ids: np.ndarray, width: int) -> np.ndarray:
        """Return ``width`` deterministic uniform samples from (0, 1) per id."""
        salts = np.random.default_rng([self.settings.seed, stream]).integers(
            1 << 63, size=width, dtype=np.uint64
        )
        return (
            (splitmix64(splitmix64(ids)[:, None] + salts) >> np.uint64(12)) + 0.5
        ) / (1 << 52)


class GradientLearner(Learner):
    """Local mini-batch gradient descent, followed by a merge of the blocks' deltas for each vector.

    Summing the deltas matches serial descent while they are small, but overshoots once each block has nearly
    converged on its own, where averaging is correct. Each block therefore reports an *effort* per vector, defined as
    the sum of step size times curvature. Effort ``e`` covers a fraction ``1 - exp(-e)`` of the distance to the optimum,
    and the summed delta is rescaled to the fraction that the total effort would cover. A vector's first component is
    its bias, which converges much faster than the rest, so its effort is tracked separately.
    """

    @abstractmethod
    def epoch(
        self,
        block: RatingBlock,
        vectors: list[np.ndarray],
        efforts: list[np.ndarray],
        rng,
    ) -> None:
        """Run one epoch over the ratings, updating ``vectors`` and both columns of ``efforts`` in place."""

    def learn(self, block, vectors, epochs, rng):
        updated = [initial.astype(np.float32) for initial in vectors]
        efforts = [np.zeros((len(initial), 2)) for initial in vectors]
        for _ in range(epochs):
            self.epoch(block, updated, efforts, rng)
        return {
            side: np.column_stack(
                [
                    np.ones(len(effort)),
                    effort,
                    -np.expm1(-effort),
                    vectors[side],
                    updated[side] - vectors[side],
                ]
            )
            for side, effort in zip((CUSTOMER, PRODUCT), efforts)
        }

    def merge(self, side, totals):
        n_blocks, effort, progress, rest = np.hsplit(totals, [1, 3, 5])
        initial_sums, deltas = np.hsplit(rest, 2)
        weights = np.divide(
            -np.expm1(-effort),
            progress,
            out=np.ones_like(effort) / n_blocks,
            where=progress > 0,
        )
        return (
            initial_sums / n_blocks
            + np.repeat(weights, [1, deltas.shape[1] - 1], axis=1) * deltas
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def make_mini_batches(count: int, rng) -> list[np.ndarray]:
    """Shuffle the indices in ``range(count)`` and split them into non-empty mini-batches."""
    batches = np.array_split(
        rng.permutation(count), max(_MIN_BATCHES, count // _MAX_BATCH_SIZE)
    )
    return [batch for batch in batches if len(batch)]


def sum_by_unique_index(
    index: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group ``rows`` by ``index`` and return the distinct index values with the sum of each group."""
    keys = np.sort(index.astype(np.int64) << _ROW_BITS | np.arange(len(index)))
    index = keys >> _ROW_BITS
    order = keys & (1 << _ROW_BITS) - 1
    is_first = np.ones(len(index) + 1, bool)
    is_first[1:-1] = index[1:] != index[:-1]
    starts = np.flatnonzero(is_first[:-1])
    is_duplicate = ~(is_first[:-1] & is_first[1:])
    # Most customers appear only once per batch, so only duplicate indices need aggregating.
    sums = rows.take(order[starts], axis=0).astype(np.float32, copy=False)
    dup_groups = np.flatnonzero(is_duplicate[starts])
    dup_rows = np.flatnonzero(is_duplicate)
    sums[dup_groups] = sum_by(
        np.cumsum(is_first[dup_rows]) - 1,
        rows.take(order[dup_rows], axis=0),
        len(dup_groups),
    )
    return index[starts], sums


def learn(
    learners: dict, step: int, passes: int, at, ratings: Rows, pool=None, vectors=None
) -> Iterator[dict]:
    """Train on one block for the epochs assigned to this pass.

    The first pass takes its additional products from ``pool``; later passes take them from ``vectors``. Each output
    row stores the block id in ``holders``, or its bitwise complement if the block does not need that vector again.
    """
    if not len(ratings):
        return
    learner = learners[at.part, at.trial]
    if vectors is not None:
        pool_ids = vectors.id[vectors.side == PRODUCT]
    else:
        pool_ids = pool.product_id if pool is not None else np.empty(0, np.int64)
    block, ids = _build_block(ratings, pool_ids)
    current_vectors = None
    if vectors is not None:
        current_vectors = [
            vectors[vectors.side == side].sorted_by("id").vector.matrix
            for side in SIDES
        ]
    for side, rows in _run_pass(
        learner, step, passes, at.block, block, ids, current_vectors
    ).items():
        yield _to_vector_rows(side, rows, at.block, block, ids)


def settle(at, ratings: Rows, pool=None) -> Iterator[dict]:
    """Serialize a block into one row whose ``state`` holds its ratings and ids, and later its customer vectors."""
    if len(ratings):
        block, ids = _build_block(
            ratings, pool.product_id if pool is not None else np.empty(0, np.int64)
        )
        yield dict(state=[_serialize_state(block, ids, [])])


def learn_in_place(
    learners: dict,
    teams: Sequence[Sequence[int]],
    step: int,
    passes: int,
    schema: pa.Schema,
    batches,
) -> Iterator[pa.RecordBatch]:
    """Like ``learn``, but for serialized blocks. After the first pass, each includes its trials' ``common`` vectors.

    Each customer belongs to exactly one block, so customer vectors are merged locally and stored in ``state``.
    """
    for batch in batches:
        for row, at in enumerate(batch.select(["part", "team", "block"]).to_pylist()):
            block, ids, customer_vectors = _deserialize_state(
                batch["state"][row].as_py()
            )
            common = (
                to_rows(pa.Table.from_struct_array(batch["common"][row].values))
                if step
                else None
            )
            updated = []
            for i, trial in enumerate(teams[at["team"]]):
                learner = learners[at["part"], trial]
                current_vectors = (
                    [customer_vectors[i], *_select_common_vectors(common, trial, ids)]
                    if step
                    else None
                )
                for side, rows in _run_pass(
                    learner, step, passes, at["block"], block, ids, current_vectors
                ).items():
                    if side == CUSTOMER:
                        # Round to float32 like emitted rows, so that local and distributed merges give the same model.
                        updated.append(
                            learner.merge(
                                side, rows.astype(np.float32).astype(float)
                            ).astype(np.float32)
                        )
                    else:
                        yield to_batch(
                            dict(
                                at,
                                trial=trial,
                                **_to_vector_rows(side, rows, at["block"], block, ids)
                            ),
                            schema,
                        )
            yield to_batch(
                dict(at, state=[_serialize_state(block, ids, updated)]), schema
            )


def settled_customers(
    teams: Sequence[Sequence[int]], schema: pa.Schema, batches
) -> Iterator[pa.RecordBatch]:
    """Unpack the ``state`` of serialized blocks into one row per customer vector."""
    for batch in batches:
        for row, at in enumerate(batch.select(["part", "team"]).to_pylist()):
            _, ids, customer_vectors = _deserialize_state(batch["state"][row].as_py())
            for trial, vectors in zip(teams[at["team"]], customer_vectors):
                yield to_batch(
                    dict(
                        at, trial=trial, side=CUSTOMER, id=ids[CUSTOMER], vector=vectors
                    ),
                    schema,
                )


def _build_block(
    ratings: Rows, pool_ids: np.ndarray
) -> tuple[RatingBlock, list[np.ndarray]]:
    """Build a ``RatingBlock`` and return it with the sorted ids of each side."""
    ratings = ratings.sorted_by("customer_id", "product_id")
    customer_ids, customer_idx = np.unique(ratings.customer_id, return_inverse=True)
    product_ids, product_idx = np.unique(
        np.concatenate([ratings.product_id, pool_ids]), return_inverse=True
    )
    block = RatingBlock(
        customer_idx, product_idx[: len(ratings)], ratings.rating.astype(np.float32)
    )
    return block, [customer_ids, product_ids, np.zeros(1, np.int64)]


def _run_pass(
    learner: Learner,
    step: int,
    passes: int,
    block_id: int,
    block: RatingBlock,
    ids,
    vectors,
) -> dict:
    vectors = vectors or [
        learner.start(side, ids[side]).astype(np.float32) for side in SIDES
    ]
    epochs = learner.epochs_before(step + 1, passes) - learner.epochs_before(
        step, passes
    )
    return learner.learn(
        block,
        vectors,
        epochs,
        np.random.default_rng([learner.settings.seed, step, block_id]),
    )


def _to_vector_rows(
    side: int, rows: np.ndarray, block_id: int, block: RatingBlock, ids
) -> dict:
    holders = np.full((len(rows), 1), block_id)
    if side == PRODUCT:
        holders[np.bincount(block.products, minlength=len(rows)) == 0] = ~block_id
    return dict(side=side, id=ids[side], vector=rows, holders=holders)


def _select_common_vectors(common: Rows, trial: int, ids) -> Iterator[np.ndarray]:
    for side in (PRODUCT, SHARED):
        rows = common[(common.trial == trial) & (common.side == side)].sorted_by("id")
        yield rows.vector.matrix[np.isin(rows.id, ids[side])]


def _serialize_state(
    block: RatingBlock, ids, customer_vectors: list[np.ndarray]
) -> bytes:
    buffer = io.BytesIO()
    product_idx = block.products.astype(np.min_scalar_type(len(ids[PRODUCT])))
    np.savez(
        buffer,
        np.bincount(block.customers),
        product_idx,
        block.ratings,
        *ids,
        *customer_vectors
    )
    return buffer.getvalue()


def _deserialize_state(
    state: bytes,
) -> tuple[RatingBlock, list[np.ndarray], list[np.ndarray]]:
    counts, product_idx, ratings, *rest = np.load(io.BytesIO(state)).values()
    block = RatingBlock(
        np.repeat(np.arange(len(counts)), counts), product_idx.astype(np.intp), ratings
    )
    return block, rest[: len(SIDES)], rest[len(SIDES) :]


def add(at, learned: Rows) -> Iterator[dict]:
    """Aggregate to one row per vector, summing its updates and concatenating their ``holders``."""
    for side in np.unique(learned.side):
        rows = learned[learned.side == side]
        rows = rows[
            np.lexsort(
                (rows.holders.values[np.cumsum(rows.holders.lengths) - 1], rows.id)
            )
        ]
        ids, starts, group_idx = np.unique(
            rows.id, return_index=True, return_inverse=True
        )
        holders = Ragged(
            rows.holders.values, np.add.reduceat(rows.holders.lengths, starts)
        )
        yield dict(
            side=side,
            id=ids,
            vector=sum_by(group_idx, rows.vector.matrix, len(ids)),
            holders=holders,
        )


def merge(learners: dict, at, learned: Rows) -> Iterator[dict]:
    """Merge the per-block updates into the new value of each vector."""
    for totals in add(at, learned):
        yield dict(
            totals,
            vector=learners[at.part, at.trial].merge(totals["side"], totals["vector"]),
        )
