"""Data-parallel training: customer blocks train in parallel, and shuffles merge their updates.

Customers are hashed into blocks of bounded size. In each pass a block receives its ratings and only the vectors
they reference, trains on them, and emits one row per vector. A second shuffle combines the rows of each vector and
returns the result to the blocks that hold it. A best seller thus costs one row per block, however many
customers bought it.

Large datasets with a small catalogue are trained in place instead, which yields an identical model. A block's ratings
and customer vectors are then never shuffled again, and only the product vectors are merged and broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketrec import limits
from basketrec.functions.hashing import hash_bucket
from basketrec.kernels import training
from basketrec.kernels.training import Learner
from basketrec.models.base import FIT_KEYS, Recommender, TrainingData
from basketrec.operators.joins import Lookup
from basketrec.operators.tiles import TileGrid, choose_customer_block_count
from basketrec.workspace import delete_checkpoint, materialize, materialize_observed

# Used instead of the actual core count when sizing blocks, so that a seed gives the same model on any cluster.
ASSUMED_CORES = 8

# Maximum number of parts that share those cores, so that each part gets at least two.
_MAX_CONCURRENT_PARTS = 4

# For in-place training, trials share one copy of a block while their combined vector width is within this limit.
_TRIAL_GROUP_WIDTH = 128

_PASSES_PER_CHECKPOINT = 3
_VECTOR_SCHEMA = "part int, trial int, side tinyint, id bigint, vector array<float>, holders array<int>"
_BLOCK_STATE_SCHEMA = "team int, block int, state binary"


def train(
    data: TrainingData,
    trials: Sequence[Recommender],
    learner: type[Learner],
    passes: int | None = None,
    draws_negatives: bool = False,
    until: Column | None = None,
    length: Column | None = None,
) -> DataFrame:
    """Train all trials and return the learned ``vector`` for every ``entity`` and ``id`` of each fit.

    A trial's epochs are spread over the passes. The pass count defaults to its ``merges``, scaled up with the block
    count and capped at one per epoch. Training stops early if, at a checkpoint, the shared ``vector`` of every fit
    satisfies ``until``. Vector elements beyond ``length`` are used only during training and are dropped.
    """
    learners = {
        (part, trial): learner(
            SimpleNamespace(**asdict(settings), n_products=summary.n_products),
            summary.mean or 0.0,
        )
        for part, summary in enumerate(data.parts)
        for trial, settings in enumerate(trials)
    }
    n_parts = len(data.parts)
    n_blocks = choose_customer_block_count(
        data.ratings,
        data.largest("n_ratings"),
        min(n_parts, _MAX_CONCURRENT_PARTS),
        ASSUMED_CORES,
    )
    grid = TileGrid(
        data.n_ratings * len(trials), trial=len(trials), part=n_parts, block=n_blocks
    )
    blocks_per_core = limits.count_chunks(n_blocks, ASSUMED_CORES)
    passes = passes or max(
        1, *[min(trial.merges * blocks_per_core, trial.epochs) for trial in trials]
    )
    partitioned_ratings = _assign_blocks(data, grid, learner.needs_whole_histories)
    ratings = grid.packed(partitioned_ratings, data.largest("n_ratings") // n_blocks)
    done = F.bool_and(
        F.when(
            F.col("side") == training.SHARED, F.lit(False) if until is None else until
        )
    )
    output_vector = F.col("vector") if length is None else F.slice("vector", 1, length)

    empty_ids = np.empty(0, np.int64)
    widths = [
        learners[0, trial].start(training.PRODUCT, empty_ids).shape[1]
        for trial in range(len(trials))
    ]
    if _stays_in_place(data, grid, widths):
        pool_inputs = {"pool": data.ids("product")} if draws_negatives else {}
        vectors = _train_in_place(
            learners,
            _group_trials(widths),
            grid,
            passes,
            done,
            output_vector,
            ratings=ratings,
            **pool_inputs,
        )
    else:
        get_pool_blocks = (
            partial(_negative_pool_blocks, data, n_blocks, trials[0].seed)
            if draws_negatives
            else None
        )
        vectors = _train_by_shuffles(
            learners, data, grid, passes, done, ratings, get_pool_blocks
        )

    entity = F.when(F.col("side") == training.CUSTOMER, "customer").otherwise("product")
    entity_vectors = vectors.where(F.col("side") != training.SHARED)
    return entity_vectors.select(
        *FIT_KEYS,
        entity.alias("entity"),
        "id",
        output_vector.cast("array<double>").alias("vector"),
    )


def _stays_in_place(data: TrainingData, grid: TileGrid, widths: Sequence[int]) -> bool:
    """Return whether the data size justifies a checkpoint per pass and all product vectors can be broadcast."""
    block_rows = limits.BLOCK_ROWS.of(data.ratings)
    chunk_products = limits.CHUNK_PRODUCTS.of(data.ratings)
    vectors = data.product_lookup(
        data.ids("product"), len(widths), limits.count_chunks(sum(widths), len(widths))
    )
    return (
        grid.rows > block_rows
        and data.largest("n_products") <= min(block_rows, chunk_products)
        and vectors.is_small
    )


def _group_trials(widths: Sequence[int]) -> list[list[int]]:
    groups = [[]]
    for trial, width in enumerate(widths):
        if (
            groups[-1]
            and width + sum(widths[other] for other in groups[-1]) > _TRIAL_GROUP_WIDTH
        ):
            groups.append([])
        groups[-1].append(trial)
    return groups


def _train_in_place(
    learners: dict,
    trial_groups: list[list[int]],
    grid: TileGrid,
    passes: int,
    done: Column,
    output_vector: Column,
    **inputs: DataFrame,
) -> DataFrame:
    """Train without reshuffling the ratings, keeping one state row per block and trial group (``team``).

    Each pass maps those rows to the next state and releases the previous one. State is checkpointed only every few
    passes. In between it is cached on the executors, and lost partitions are recomputed from the last checkpoint and
    the vectors merged since.
    """
    n_parts = grid.axes["part"]
    n_blocks = grid.axes["block"]
    state_grid = TileGrid(
        grid.rows, team=len(trial_groups), part=n_parts, block=n_blocks
    )
    pass_input = state_grid.run(
        training.settle, f"part int, {_BLOCK_STATE_SCHEMA}", **inputs
    )
    group_id = F.lit([i for i, trials in enumerate(trial_groups) for _ in trials])[
        F.col("trial")
    ].alias("team")
    common_vectors = F.collect_list(F.struct("trial", "side", "id", "vector")).alias(
        "common"
    )
    schema = StructType.fromDDL(f"{_VECTOR_SCHEMA}, {_BLOCK_STATE_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)
    checkpoints = []
    cached = []
    try:
        for step in range(passes):
            kernel = partial(
                training.learn_in_place,
                learners,
                trial_groups,
                step,
                passes,
                arrow_schema,
            )
            learned = pass_input.mapInArrow(kernel, schema)
            if step % _PASSES_PER_CHECKPOINT:
                cached.append(learned.persist())
            else:
                learned, metrics = materialize_observed(learned, reported=F.count("id"))
                for checkpoint in checkpoints:
                    delete_checkpoint(checkpoint)
                checkpoints, merge_grid = [learned], TileGrid(
                    metrics["reported"], **grid.axes
                )
            updates = learned.where("id IS NOT NULL").drop("team", "block", "state")
            merged, metrics = materialize_observed(
                _merge_vectors(updates, learners, merge_grid), done=done
            )
            checkpoints.append(merged)
            while cached and cached[0] is not learned:
                cached.pop(0).unpersist()
            block_states = learned.where("id IS NULL").select(
                "part", "team", "block", "state"
            )
            if metrics["done"]:
                break
            pass_input = block_states.join(
                F.broadcast(merged.groupBy("part", group_id).agg(common_vectors)),
                ["part", "team"],
            )
        customer_vectors = block_states.mapInArrow(
            partial(training.settled_customers, trial_groups, arrow_schema), schema
        )
        all_vectors = merged.unionByName(customer_vectors.select(*merged.columns))
        vectors = materialize(
            all_vectors.drop("holders").withColumn("vector", output_vector)
        )
    finally:
        for df in cached:
            df.unpersist()
    for checkpoint in checkpoints:
        delete_checkpoint(checkpoint)
    return vectors


def _train_by_shuffles(
    learners: dict,
    data: TrainingData,
    grid: TileGrid,
    passes: int,
    done: Column,
    ratings,
    get_pool_blocks: Callable | None,
) -> DataFrame:
    """Train by shuffling each block's ratings, vectors and any negative-sampling pool to it on every pass."""
    inputs = {"ratings": materialize(ratings)}
    checkpoint = None
    if get_pool_blocks:
        inputs["pool"] = data.ids("product").withColumn(
            "block", F.explode(get_pool_blocks("product_id", 0))
        )
    for step in range(passes):
        learned = grid.run(
            partial(training.learn, learners, step, passes), _VECTOR_SCHEMA, **inputs
        )
        merged = _merge_vectors(learned, learners, grid)
        if (passes - 1 - step) % _PASSES_PER_CHECKPOINT == 0:
            merged, metrics = materialize_observed(merged, done=done)
            if checkpoint is not None:
                delete_checkpoint(checkpoint)
            checkpoint = merged
            if metrics["done"]:
                break
        target_blocks = F.filter("holders", lambda block: block >= 0)
        if get_pool_blocks:
            is_product = F.col("side") == training.PRODUCT
            target_blocks = F.when(
                is_product,
                F.array_union(target_blocks, get_pool_blocks("id", step + 1)),
            ).otherwise(target_blocks)
        vectors = merged.select(
            *FIT_KEYS, "side", "id", "vector", F.explode(target_blocks).alias("block")
        )
        inputs = dict(ratings=inputs["ratings"], vectors=vectors)
    delete_checkpoint(inputs["ratings"])
    return checkpoint


def _merge_vectors(learned: DataFrame, learners: dict, grid: TileGrid) -> DataFrame:
    """Merge updates into one row per vector, with the blocks that hold it. Use tree aggregation for many blocks."""
    fan_in = limits.MERGE_FAN_IN.of(learned)
    n_blocks = grid.axes["block"]

    def assign_merge_blocks(df: DataFrame, span: int) -> DataFrame:
        branch = f"greatest(holders[0], ~holders[0]) div {span}"
        return df.selectExpr(
            "*", f"int(pmod(xxhash64(id, {branch}), {n_blocks})) AS block"
        )

    span = fan_in
    while span < n_blocks:
        learned = grid.run(
            training.add, _VECTOR_SCHEMA, learned=assign_merge_blocks(learned, span)
        )
        span *= fan_in
    return grid.run(
        partial(training.merge, learners),
        _VECTOR_SCHEMA,
        learned=assign_merge_blocks(learned, span),
    )


def _assign_blocks(
    data: TrainingData, grid: TileGrid, needs_whole_histories: bool
) -> DataFrame:
    """Assign ratings to blocks by customer, salting histories larger than a block unless the model needs them whole.

    A history has at most one rating per product, so the catalogue size bounds its length.
    """
    limit = limits.BLOCK_ROWS.of(data.ratings)
    if needs_whole_histories or data.largest("n_products") <= limit:
        return grid.placed(data.ratings, block="customer_id")
    customer_keys = ["part", "customer_id"]
    oversized = (
        data.ratings.groupBy(*customer_keys)
        .agg(F.ceil(F.count("*") / limit).alias("pieces"))
        .where("pieces > 1")
    )
    salt = hash_bucket(F.coalesce("pieces", F.lit(1)), "product_id")
    block = ((grid.hashed("block", "customer_id") + salt) % grid.axes["block"]).cast(
        "int"
    )
    return (
        Lookup.measured(oversized)
        .join(data.ratings, customer_keys, "left")
        .withColumn("block", block)
        .drop("pieces")
    )


def _negative_pool_blocks(
    data: TrainingData, blocks: int, seed: int, product: str, step: int
) -> Column:
    """Return the blocks that may sample a product as a negative in one pass, in addition to those that rate it.

    Every pass rehashes the whole catalogue into enough pools for each to fit in a task. Any product is thus equally
    likely to be any customer's negative, and a block receives only the vectors of its own pool.
    """
    n_pools = min(
        blocks,
        limits.count_chunks(
            data.largest("n_products"), limits.CHUNK_PRODUCTS.of(data.ratings)
        ),
    )
    return F.sequence(
        hash_bucket(n_pools, product, F.lit(seed), F.lit(step)).cast("int"),
        F.lit(blocks - 1),
        F.lit(n_pools),
    )
