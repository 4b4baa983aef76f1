"""Co-partitions a product's targets with its raters, each with their full rating history in one row.

A product's raters are split into shards whose histories fit in a task, and a shard's targets are salted into slices.
Each (shard, slice) pair is a ``piece``, so a best seller is spread over many tasks.

Every target is compared with the first shard in id order, which resolves most of them. For the rest, all raters are
range-partitioned by rating, so that a target only needs to scan the shards with ratings near its own.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrec import limits
from basketrec.functions.arrays import collect_sorted, explode_range
from basketrec.functions.hashing import hash_bucket
from basketrec.models.base import TrainingData
from basketrec.operators.joins import Lookup
from basketrec.operators.ordering import with_running_total
from basketrec.operators.tiles import TileGrid, choose_customer_block_count
from basketrec.workspace import materialize, materialize_observed

_CUSTOMER = ["part", "customer_id"]
_PRODUCT = ["part", "product_id"]
_SHARD_KEYS = [*_PRODUCT, "shard"]

_COMPACT_TYPES = dict(rated_ids="array<int>", ratings="array<float>")

# A row with a history counts as this many plain rows when sizing a block.
_ROWS_PER_HISTORY = 4

# Each slice needs a replica of its shard, so it may grow by up to this factor to match the shard's rater count.
_SLICE_GROWTH = 2

# Pieces are hashed into many cells per task, so that large ones are rarely in memory together.
_CELLS_PER_TASK = 16

# For recommendations: the approximate number of rater shards per catalogue chunk, and of tiles per core.
_SHARDS_PER_CHUNK, _TILES_PER_CORE = 3, 4

# Shard size is estimated from about this many sampled raters, which is accurate to within a few percent.
_SAMPLED_PER_SHARD = 1024


class _ShardBoundaries:
    """Range-partition boundaries for each best seller's raters, sorted by ``order_by``. Other products have one shard.

    The ``sample`` only affects shard balance. Every rater falls in exactly one shard, as the outer ranges are unbounded.
    """

    def __init__(self, sample: DataFrame, order_by: list[str], shard_ratings: int):
        self._place = F.struct(*order_by)
        shard = F.expr(f"int((end - n) div {shard_ratings}) AS shard")
        running_totals = with_running_total(
            sample, _PRODUCT, order_by, F.col("n"), "end"
        )
        shards = running_totals.groupBy(*_PRODUCT, shard).agg(
            F.min(self._place).alias("start")
        )
        shards = shards.withColumn(
            "stop", F.lead("start").over(Window.partitionBy(*_PRODUCT).orderBy("shard"))
        )
        self._shards = Lookup.measured(
            shards.withColumn("start", F.when(F.col("shard") > 0, F.col("start")))
        )

    def placed(self, raters: DataFrame) -> DataFrame:
        """Assign each rater to a ``shard``."""
        return self._in_shards(
            raters, (self._place < F.col("start")) | (self._place >= F.col("stop"))
        )

    def reached(self, targets: DataFrame) -> DataFrame:
        """Join each target to every ``shard`` that may hold a rating between its ``lowest`` and ``highest`` bounds."""
        return self._in_shards(
            targets, F.expr("highest < start.rating OR lowest > stop.rating")
        )

    def _in_shards(self, rows: DataFrame, is_out_of_range: Column) -> DataFrame:
        matched = self._shards.join(rows, _PRODUCT, "left").filter(
            ~F.coalesce(is_out_of_range, F.lit(False))
        )
        return matched.select(
            *rows.columns, F.coalesce("shard", F.lit(0)).alias("shard")
        )


class RatersByProduct:
    """Raters sharded by product. ``raters`` holds complete histories from ``data``, each rating with its ``values``."""

    def __init__(self, data: TrainingData, raters: DataFrame, shard_ratings: int):
        self._data = data
        self._blocks = choose_customer_block_count(raters, data.n_ratings)
        self._histories = _build_compact_histories(data.ratings, self._blocks)
        history_sizes = self._histories.select(
            *_CUSTOMER,
            F.least(F.array_size("ratings"), F.lit(shard_ratings)).alias("n"),
        )
        raters_with_size = materialize(raters.join(history_sizes, _CUSTOMER))
        n_shards = F.ceil(F.sum("n") / shard_ratings).cast("int").alias("n_shards")
        product_stats = raters_with_size.groupBy(*_PRODUCT).agg(
            n_shards, F.count("*").alias("n_raters"), F.sum("n").alias("n")
        )
        first_shard_ratings = F.sum(F.least("n", F.lit(shard_ratings)))
        self._products, metrics = materialize_observed(
            product_stats, most=F.max("n_shards"), first=first_shard_ratings
        )
        self._shard_ratings = shard_ratings
        self._first_ratings = metrics["first"] or 0
        self._raters = raters_with_size.select(*raters.columns)
        self._first_raters = self._raters.withColumn("shard", F.lit(0))
        if (metrics["most"] or 0) > 1:
            multi_shard_products = data.product_lookup(
                self._products.filter("n_shards > 1")
            )
            self._sample = materialize(
                multi_shard_products.join(
                    _sample_raters(raters_with_size, shard_ratings),
                    _PRODUCT,
                    "left_semi",
                )
            )
            id_boundaries = _ShardBoundaries(
                self._sample, ["customer_id"], shard_ratings
            )
            self._first_raters = id_boundaries.placed(self._raters).filter("shard = 0")

    def visits(self, targets: DataFrame) -> DataFrame:
        """Return one row per best-seller target and ``shard`` that overlaps its ``lowest`` to ``highest`` rating range."""
        return self._by_rating.reached(targets)

    def middle_visits(self, targets: DataFrame) -> DataFrame:
        """Assign each target only to the shard at the midpoint of its range, which contains its own rating."""
        return self._by_rating.placed(
            targets.withColumn("rating", F.expr("lowest / 2 + highest / 2"))
        ).drop("rating")

    def run(
        self, kernel: Callable, schema: str, targets: DataFrame, all_shards: bool
    ) -> DataFrame:
        """Run a kernel on ``targets`` against their product's first shard, or their assigned shard if ``all_shards``."""
        if all_shards:
            raters, targets = self._by_rating.placed(self._raters), targets.drop(
                "lowest", "highest"
            )
        else:
            raters, targets = self._first_raters, targets.withColumn("shard", F.lit(0))
        histories_per_block = limits.count_chunks(
            limits.BLOCK_ROWS.of(targets), _ROWS_PER_HISTORY
        )
        raters_per_shard = F.ceil(
            F.col("n_raters") * F.least(F.lit(1), self._shard_ratings / F.col("n"))
        )
        targets_per_slice = F.least(
            F.greatest(raters_per_shard, F.lit(histories_per_block)),
            F.lit(_SLICE_GROWTH * histories_per_block),
        )
        shard_stats = (
            targets.groupBy(*_SHARD_KEYS).count().join(self._products, _PRODUCT)
        )
        shard_stats = shard_stats.withColumn(
            "n_slices", F.ceil(F.col("count") / targets_per_slice)
        )
        shuffle_rows = F.sum(F.col("count") + F.col("n_slices") * raters_per_shard)
        shard_stats, metrics = materialize_observed(
            shard_stats, rows=shuffle_rows, shards=F.count("*")
        )
        layout = Lookup.counted(
            shard_stats.select(*_SHARD_KEYS, "n_shards", "n_slices"), metrics["shards"]
        )
        n_rows = int(metrics["rows"] or 0) * _ROWS_PER_HISTORY
        grid = TileGrid(
            n_rows,
            part=len(self._data.parts),
            cell=_CELLS_PER_TASK * choose_customer_block_count(targets, n_rows),
        )

        def assign_cells(df: DataFrame) -> DataFrame:
            df = df.withColumn(
                "piece", F.shiftleft(F.col("shard").cast("long"), 32) + F.col("slice")
            )
            cell = hash_bucket(
                grid.axes["cell"],
                F.col("part").cast("int"),
                F.col("product_id").cast("long"),
                "piece",
            )
            return df.withColumn("cell", cell).drop("shard", "slice", "n_slices")

        targets, raters = (
            self._with_histories(layout.join(df, _SHARD_KEYS))
            for df in (targets, raters)
        )
        return grid.run(
            kernel,
            schema,
            targets=assign_cells(
                targets.withColumn(
                    "slice", hash_bucket(F.col("n_slices"), "customer_id")
                )
            ),
            raters=assign_cells(
                raters.withColumn("slice", explode_range(F.col("n_slices")))
            ),
        )

    def run_for_everyone(
        self, kernel: Callable, schema: str, customers: DataFrame, products: DataFrame
    ) -> DataFrame:
        """Run a kernel on each block of ``customers`` against each chunk of ``products`` and their first-shard raters."""
        n_parts = len(self._data.parts)
        n_cores = customers.sparkSession.sparkContext.defaultParallelism
        n_chunks = limits.count_chunks(
            self._first_ratings, n_parts * _SHARDS_PER_CHUNK * self._shard_ratings
        )
        blocks_for_parallelism = min(
            limits.count_chunks(_TILES_PER_CORE * n_cores, n_parts * n_chunks),
            self._blocks,
        )
        n_blocks = max(
            blocks_for_parallelism,
            limits.count_chunks(self._data.largest("n_ratings"), self._shard_ratings),
        )
        n_rows = n_blocks * self._first_ratings + n_chunks * self._data.n_ratings
        grid = TileGrid(n_rows, part=n_parts, chunk=n_chunks, block=n_blocks)
        layout = self._data.product_lookup(self._products.select(*_PRODUCT, "n_shards"))
        raters = layout.join(self._first_raters.drop("shard", "rating"), _PRODUCT)
        return grid.run(
            kernel,
            schema,
            customers=grid.placed(self._with_histories(customers), block="customer_id"),
            raters=grid.placed(self._with_histories(raters), chunk="product_id"),
            products=grid.placed(products, chunk="product_id"),
        )

    @cached_property
    def _by_rating(self) -> _ShardBoundaries:
        return _ShardBoundaries(
            self._sample, ["rating", "customer_id"], self._shard_ratings
        )

    def _with_histories(self, rows: DataFrame) -> DataFrame:
        rows, histories = (
            df.repartition(self._blocks, *_CUSTOMER) for df in (rows, self._histories)
        )
        return rows.join(histories.hint("shuffle_hash"), _CUSTOMER)


def _sample_raters(raters: DataFrame, shard_ratings: int) -> DataFrame:
    """Sample raters in proportion to their history size ``n``, reweighting ``n`` to the ratings each one represents."""
    sampling_interval = limits.count_chunks(shard_ratings, _SAMPLED_PER_SHARD)
    sampled = raters.filter(
        hash_bucket(sampling_interval, "customer_id", "product_id") < F.col("n")
    )
    return sampled.select(
        *_PRODUCT,
        "customer_id",
        "rating",
        F.greatest("n", F.lit(sampling_interval)).alias("n"),
    )


def _build_compact_histories(ratings: DataFrame, blocks: int) -> DataFrame:
    """Collect each customer's ``rated_ids`` and ``ratings`` into arrays.

    The arrays are shuffled many times, so they are downcast to 32 bits where that is lossless.
    """
    by_customer = ratings.repartition(blocks, "customer_id").groupBy(*_CUSTOMER)
    histories = by_customer.agg(collect_sorted("product_id", "rating").alias("history"))
    materialized, can_downcast = materialize_observed(
        histories.selectExpr(
            *_CUSTOMER, "history.product_id AS rated_ids", "history.rating AS ratings"
        ),
        rated_ids=F.expr(
            "every(rated_ids <=> CAST(try_cast(rated_ids AS array<int>) AS array<bigint>))"
        ),
        ratings=F.expr(
            "every(ratings <=> CAST(CAST(ratings AS array<float>) AS array<double>))"
        ),
    )
    return materialized.withColumns(
        {
            name: F.col(name).cast(dtype)
            for name, dtype in _COMPACT_TYPES.items()
            if can_downcast[name]
        }
    )
