"""Exact nearest-neighbour search over customers that never materializes customer pairs as rows.

Candidates are range-partitioned by id into shards of bounded size. A task compares one block of customers with
one shard and emits only each target's top k, so a product that half the customers buy does not become a hot key.

Shards are searched in waves that grow eightfold. No similarity exceeds 1 and ties go to the smaller id, so a
target whose neighbours all have similarity 1 cannot improve in any later shard and terminates early. Purchase counts
tie so often that on large data most targets are resolved in the first wave; the rest continue through the remaining
shards, carrying the similarity threshold that a new neighbour must exceed.

Predictions from more than one block of ratings are partitioned by product instead, so that a target is compared only
with its product's raters. So are multi-shard MSD recommendations, which would otherwise carry the neighbours of most
pairs from shard to shard.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec import limits
from basketrec.frames import union_all
from basketrec.functions.numeric import is_finite, quantize_score
from basketrec.kernels import agreement, neighbours, overlaps, rater_lists, rater_scan
from basketrec.kernels.neighbours import PERFECT, UNQUALIFIED, AverageSpec, SearchSpec
from basketrec.kernels.similarity import SIMILARITY_MEASURES
from basketrec.models.base import FIT_KEYS, Customers, TrainingData, of_customers
from basketrec.models.rater_search import RatersByProduct
from basketrec.operators.joins import Lookup
from basketrec.operators.ordering import (
    get_top_n_products,
    with_running_total,
    get_top_n_per_group,
)
from basketrec.operators.splitting import PAIR_KEYS
from basketrec.operators.tiles import TileGrid, choose_customer_block_count
from basketrec.workspace import (
    delete_checkpoint,
    materialize,
    materialize_with_count,
    materialize_observed,
)

CUSTOMER_KEYS = ["part", "customer_id"]
NEIGHBOUR_COLUMNS = ["customer_id", "rank", "neighbour_id", "n_shared", "similarity"]

# The smallest similarity that is above zero when rounded to nine decimal places.
SIMILARITY_EPSILON = 1e-9

_TARGET_SCHEMA = "part int, customer_id bigint, product_id bigint"
_NEIGHBOUR_SCHEMA = "search int, rank int, neighbour_id bigint, n_shared bigint, similarity double, values array<double>"
_SHORTLIST_SCHEMA = "search int, neighbour_ids array<bigint>, similarities array<double>, values array<double>"
_BOUNDS_SCHEMA = "floor bigint, lowest double, highest double"

_RECOMMENDATION_SCHEMA = "part int, trial int, customer_id bigint, product_id bigint, score double, n_neighbours int, rank int"
_STATE_COLUMN_TYPES = dict(
    open_ids="bigint", lengths="int", similarities="double", neighbour_values="double"
)

# Number of packed neighbours that count as one row when sizing a block.
_NEIGHBOURS_PER_ROW = 16

# The same ratio while neighbour lists from several shards are being merged.
_MERGED_PER_ROW = 8

_WAVE_GROWTH = 8

# Above this average number of shard visits per target, an extra pass to tighten the bounds is worth its cost.
_VISIT_THRESHOLD = 3

# When every customer is a candidate, a few thousand customers are enough to resolve most targets.
_FIRST_SHARD_RATINGS = 62_500


def build_search_spec(
    similarity: str, min_support: int, min_similarity: float = SIMILARITY_EPSILON
) -> SearchSpec:
    """Validate the similarity measure and build its search spec.

    A cosine or correlation that rounds to zero may be numerical noise, so it never qualifies. A tiny MSD similarity
    is still valid.
    """
    if similarity not in SIMILARITY_MEASURES:
        raise ValueError(
            f"unknown similarity {similarity!r}; use one of {', '.join(SIMILARITY_MEASURES)}"
        )
    return SearchSpec(
        similarity,
        max(min_support, 1),
        max(min_similarity, 0 if similarity == "msd" else SIMILARITY_EPSILON),
    )


def top_k_neighbours(matches: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most similar neighbours per group, breaking ties by the smaller id."""
    return get_top_n_per_group(
        matches, keys, [quantize_score("similarity").desc(), "neighbour_id"], k
    )


def with_empty_values(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("values", F.array().cast("array<double>"))


def _histories(data: TrainingData, *extra_aggs: Column) -> DataFrame:
    """Aggregate each customer's ratings into a count ``n``, a two-part hash (``high``, ``low``) and any ``extra_aggs``."""
    digests = [
        F.bit_xor(F.xxhash64(F.lit(half), "product_id", "rating")).alias(half)
        for half in ("high", "low")
    ]
    return data.ratings.groupBy(*CUSTOMER_KEYS).agg(
        F.count("*").alias("n"), *digests, *extra_aggs
    )


def _plan_shard_visits(
    raters: RatersByProduct, kernel: Callable, targets: DataFrame, n: int
) -> tuple[DataFrame, int]:
    """Return one row for each of the ``n`` targets and each shard within its bounds, along with the row count.

    The more shards a product has, the looser the bounds from its first shard. If there are too many visits, ``kernel``
    recomputes the bounds in the shard containing each target's own rating. Both are valid, so the tighter are kept.
    """
    is_bounded = is_finite("lowest") & is_finite("highest")
    visits, metrics = materialize_observed(
        raters.visits(targets), all=F.count("*"), bounded=F.count_if(is_bounded)
    )
    if metrics["bounded"] <= _VISIT_THRESHOLD * n:
        return visits, metrics["all"]
    delete_checkpoint(visits)
    new_bounds = raters.run(
        kernel,
        f"{_TARGET_SCHEMA}, {_BOUNDS_SCHEMA}",
        raters.middle_visits(targets.filter(is_bounded)),
        all_shards=True,
    )
    tightest_bounds = (
        F.max("floor").alias("floor"),
        F.max("lowest").alias("lowest"),
        F.min("highest").alias("highest"),
    )
    return materialize_with_count(
        raters.visits(
            targets.unionByName(new_bounds)
            .groupBy("part", *PAIR_KEYS)
            .agg(*tightest_bounds)
        )
    )


class Candidates(NamedTuple):
    """The ``histories`` of the candidate neighbours and their total rating count."""

    histories: DataFrame
    n_ratings: int

    @classmethod
    def first_of_equals(cls, histories: DataFrame, max_duplicates: int) -> "Candidates":
        """Keep the first ``max_duplicates`` customers, by id, of each group with identical histories.

        Identical histories are equally similar to any target and ties go to the smaller id, so the rest are redundant.
        """
        capped = get_top_n_per_group(
            histories, ["part", "high", "low"], CUSTOMER_KEYS, max_duplicates
        ).select(*CUSTOMER_KEYS, "n")
        candidates, metrics = materialize_observed(capped, n=F.sum("n"))
        return cls(candidates, metrics["n"] or 0)


class _ShardedRatings(NamedTuple):
    """The ratings with a ``shard`` column, and the last shard index of each part."""

    raters: DataFrame
    last: list[int]


class NeighbourSearch:
    """Sharded neighbour search over ``raters``: the ratings of ``data``, each with an array of ``values`` to average.

    ``shard_ratings`` is the shard size. If it is below the per-task limit, later waves batch several shards per task.
    Only ``candidates`` are searched: by default all customers, with redundant duplicate histories pruned when that may
    reduce the shard count.
    """

    def __init__(
        self,
        data: TrainingData,
        raters: DataFrame,
        searches: Sequence[SearchSpec],
        depth: int,
        shard_ratings: int,
        candidates: Candidates | None = None,
    ):
        self.data = data
        self.searches = list(searches)
        self.depth = depth
        n_ratings = data.largest("n_ratings")
        if candidates is None and n_ratings > shard_ratings:
            candidates = Candidates.first_of_equals(_histories(data), depth)
        self._rater_ratings = (
            min(n_ratings, candidates.n_ratings) if candidates else n_ratings
        )
        self.n_shards = limits.count_chunks(self._rater_ratings, shard_ratings)
        self._raters = raters
        self._candidates = candidates
        self._shard_ratings = shard_ratings

    def nearest(self, targets: DataFrame) -> DataFrame:
        """Find the neighbours of each target: a customer, optionally with a product the neighbours must have rated."""
        keys = targets.columns
        kernel = partial(neighbours.nearest, self.searches, self.depth)
        search, *other_searches = self.searches
        if (
            "product_id" not in keys
            and not other_searches
            and search.min_support >= overlaps.RARE_SUPPORT
        ):
            kernel = partial(overlaps.nearest, search, self.depth)
        schema = f"{targets.schema.toDDL()}, {_NEIGHBOUR_SCHEMA}"
        unresolved = targets.withColumn("floor", F.lit(float(UNQUALIFIED)))
        if self.n_shards == 1:
            return self.run(kernel, schema, targets=unresolved)

        unresolved, n_targets = materialize_with_count(unresolved)
        top_k = self.run(
            kernel,
            schema,
            n_rows=max(self.data.n_ratings, n_targets),
            targets=unresolved,
        )
        resolved = []
        for shards in self._later_waves():
            top_k = materialize(top_k)
            unresolved, n_targets = materialize_with_count(
                self._still_unsettled(unresolved, top_k, keys)
            )
            if not n_targets:
                break
            history, n_ratings = materialize_with_count(
                self.data.ratings.join(unresolved, CUSTOMER_KEYS, "left_semi")
            )
            matches = self.run(
                kernel,
                schema,
                shards,
                max(n_ratings, n_targets),
                history,
                targets=unresolved,
            )
            unresolved_lookup = Lookup.counted(unresolved, n_targets)
            resolved.append(unresolved_lookup.join(top_k, keys, "left_anti"))
            top_k = top_k_neighbours(
                unresolved_lookup.join(top_k, keys, "left_semi").unionByName(matches),
                [*keys, "search"],
                self.depth,
            )
        return union_all([*resolved, top_k])

    def weighted_means(
        self, targets: DataFrame, averages: Sequence[AverageSpec]
    ) -> DataFrame:
        """Return each target's weighted means (``shifts``) and neighbour ``counts``, as arrays aligned with ``averages``."""
        keys = ["part", *PAIR_KEYS]
        schema = f"{_TARGET_SCHEMA}, shifts array<double>, counts array<int>"
        if self.n_shards == 1 and self._rater_ratings <= limits.BLOCK_ROWS.of(targets):
            return self.run(
                partial(neighbours.weighted_means, self.searches, averages),
                schema,
                targets=targets,
            )

        # Targets resolved by their product's first shard are averaged in place; only the rest emit neighbour lists.
        raters = RatersByProduct(
            self.data, self._candidate_raters(), self._shard_ratings
        )
        kernel = partial(rater_scan.weighted_means, self.searches, averages)
        targets = materialize(targets)
        means = raters.run(
            kernel,
            f"{schema}, final boolean, {_BOUNDS_SCHEMA}",
            targets,
            all_shards=False,
        )
        means, metrics = materialize_observed(
            means, unsettled=F.count_if(~F.col("final"))
        )
        delete_checkpoint(targets)
        resolved = means.filter("final").select(*keys, "shifts", "counts")
        if not metrics["unsettled"]:
            return resolved

        unresolved = means.filter("NOT final").drop("final", "shifts", "counts")
        visits, n_visits = _plan_shard_visits(
            raters, kernel, unresolved, metrics["unsettled"]
        )
        kernel = partial(rater_scan.shortlists, self.searches, self.depth)
        shortlists = raters.run(
            kernel, f"{_TARGET_SCHEMA}, {_SHORTLIST_SCHEMA}", visits, all_shards=True
        )
        n_parts = len(self.data.parts)
        n_rows = (
            n_visits
            * len(self.searches)
            * limits.count_chunks(self.depth, _MERGED_PER_ROW)
        )
        grid = TileGrid(
            n_rows,
            part=n_parts,
            block=choose_customer_block_count(shortlists, n_rows // n_parts, n_parts),
        )
        kernel = partial(rater_scan.merged_means, len(self.searches), averages)
        return resolved.unionByName(
            grid.run(kernel, schema, lists=grid.placed(shortlists, block="customer_id"))
        )

    @property
    def lists_by_product(self) -> bool:
        is_large = self.n_shards > 1 and self._rater_ratings > limits.BLOCK_ROWS.of(
            self._raters
        )
        return (
            is_large
            and len(self.searches) == 1
            and agreement.applies_to(self.searches[0])
        )

    def top_products_by_chunk(
        self,
        averages: Sequence[AverageSpec],
        n: int,
        score: Callable[[DataFrame], DataFrame],
        **inputs: DataFrame,
    ) -> DataFrame:
        """Return the same recommendations as ``top_products`` by merging the top ``n`` of each catalogue chunk.

        A tile holds all raters of its products, so neighbours stay local to it. Only best sellers have additional
        shards, and the pairs that depend on those fall back to ``score``.
        """
        raters = RatersByProduct(
            self.data, self._candidate_raters(), self._shard_ratings
        )
        kernel = partial(rater_lists.top_products, self.searches[0], averages, n)
        results = raters.run_for_everyone(kernel, _RECOMMENDATION_SCHEMA, **inputs)
        # Give each unresolved pair its own group, so that one pass ranks the resolved pairs and keeps all the others.
        results = results.withColumn(
            "open_id", F.when(F.col("trial").isNull(), F.col("product_id"))
        )
        results, metrics = materialize_observed(
            get_top_n_products(results, [*FIT_KEYS, "open_id"], n),
            open=F.count("open_id"),
        )
        resolved = results.filter("open_id IS NULL").drop("open_id")
        if not metrics["open"]:
            return resolved
        scored = score(results.filter("open_id IS NOT NULL").select("part", *PAIR_KEYS))
        return get_top_n_products(
            union_all([resolved, scored]).select(*resolved.columns), FIT_KEYS, n
        )

    def top_products(
        self, averages: Sequence[AverageSpec], n: int, **inputs: DataFrame
    ) -> DataFrame:
        """Return each customer's top ``n`` unrated products, without creating a row per candidate or neighbour.

        Customer blocks are compared with one shard at a time. A tile emits the top products among those it resolves,
        and carries the neighbours of the rest over to the next shard, in one row of arrays per customer.
        """
        schema = ", ".join(
            [
                _RECOMMENDATION_SCHEMA,
                *[
                    f"{name} array<{dtype}>"
                    for name, dtype in _STATE_COLUMN_TYPES.items()
                ],
            ]
        )
        last_shards = self._shards.last
        n_rows = self.data.n_ratings
        resolved = []
        for shard in range(max(last_shards) + 1):
            kernel = partial(
                neighbours.top_products,
                self.searches,
                averages,
                n,
                [shard == s for s in last_shards],
            )
            results = self.run(
                kernel, schema, range(shard, shard + 1), n_rows, **inputs
            )
            if shard < max(last_shards):
                results, metrics = materialize_observed(
                    results, neighbours=F.sum(F.array_size("similarities"))
                )
                inputs["carried"] = results.filter("open_ids IS NOT NULL").select(
                    *CUSTOMER_KEYS, *_STATE_COLUMN_TYPES
                )
                n_rows = (
                    self.data.n_ratings
                    + (metrics["neighbours"] or 0) // _NEIGHBOURS_PER_ROW
                )
            resolved.append(
                results.filter("open_ids IS NULL").drop(*_STATE_COLUMN_TYPES)
            )
        return (
            get_top_n_products(union_all(resolved), FIT_KEYS, n)
            if len(resolved) > 1
            else resolved[0]
        )

    def run(
        self,
        kernel: Callable,
        schema: str,
        shards: range = range(1),
        n_rows: int | None = None,
        history: DataFrame | None = None,
        **inputs: DataFrame,
    ) -> DataFrame:
        """Run a kernel on each block of customers, with their ``history``, against each of the ``shards``.

        ``n_rows`` is the row count of the customer side; by default that side is assumed to hold all ratings.
        """
        n_parts = len(self.data.parts)
        n_ratings = self.data.largest("n_ratings")
        shards_per_tile = min(
            len(shards),
            max(1, limits.SHARD_RATINGS.of(self._raters) // self._shard_ratings),
        )
        n_tiles = limits.count_chunks(len(shards), shards_per_tile)
        tile_ratings = min(self._rater_ratings, shards_per_tile * self._shard_ratings)
        rows_per_part = n_ratings if n_rows is None else n_rows // n_parts
        n_blocks = choose_customer_block_count(
            self._raters, rows_per_part, n_parts * n_tiles
        )
        grid = TileGrid(
            n_parts * n_tiles * (rows_per_part + n_blocks * tile_ratings),
            part=n_parts,
            shard=n_tiles,
            block=n_blocks,
        )
        inputs["history"] = self.data.ratings if history is None else history
        partitioned_inputs = {
            name: (
                grid.placed(df, block="customer_id")
                if "customer_id" in df.columns
                else df
            )
            for name, df in inputs.items()
        }
        raters = self._shards.raters.filter(
            F.col("shard").between(shards.start, shards.stop - 1)
        )
        raters = raters.withColumn("shard", F.col("shard") % n_tiles)
        return grid.run(
            kernel,
            schema,
            shard=grid.packed(raters, tile_ratings),
            **partitioned_inputs,
        )

    def _candidate_raters(self) -> DataFrame:
        raters = self._raters
        return (
            raters.join(self._candidates.histories, CUSTOMER_KEYS, "left_semi")
            if self._candidates
            else raters
        )

    @cached_property
    def _shards(self) -> _ShardedRatings:
        parts = range(len(self.data.parts))
        raters = self._raters
        if self.n_shards == 1:
            return _ShardedRatings(
                self._candidate_raters().withColumn("shard", F.lit(0)), [0] * len(parts)
            )
        # Cap each history's count at the shard size so that no shard is left empty.
        counts = self._candidates.histories.withColumn(
            "n", F.least("n", F.lit(self._shard_ratings))
        )
        running_totals = with_running_total(
            counts, ["part"], ["customer_id"], F.col("n"), "end"
        )
        shards = running_totals.select(
            *CUSTOMER_KEYS, F.expr(f"int((end - n) div {self._shard_ratings}) AS shard")
        )
        last_shard_aggs = {
            str(part): F.max(F.when(F.col("part") == part, F.col("shard")))
            for part in parts
        }
        sharded_raters, metrics = materialize_observed(
            raters.join(shards, CUSTOMER_KEYS), **last_shard_aggs
        )
        return _ShardedRatings(
            sharded_raters, [metrics[part] or 0 for part in last_shard_aggs]
        )

    def _later_waves(self) -> Iterator[range]:
        start, size = 1, _WAVE_GROWTH
        while start < self.n_shards:
            yield range(start, min(start + size, self.n_shards))
            start, size = start + size, size * _WAVE_GROWTH

    def _still_unsettled(
        self, targets: DataFrame, top_k: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Return the targets that a later shard could still improve, with the similarity ``floor`` a rater must exceed."""
        floor = F.when(
            F.count("*") == len(self.searches), F.min(quantize_score("similarity"))
        )
        floors = (
            top_k.filter(F.col("rank") == self.depth)
            .groupBy(*keys)
            .agg(floor.alias("floor"))
        )
        targets_with_floor = (
            targets.drop("floor")
            .join(floors, keys, "left")
            .fillna({"floor": UNQUALIFIED})
        )
        return targets_with_floor.filter(F.col("floor") < PERFECT)


def nearest_customers(
    ratings: DataFrame | TrainingData,
    similarity: str = "msd",
    min_support: int = 1,
    k: int = 40,
    customers: Customers = None,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each of the ``customers``, by similarity over co-rated products.

    A pair qualifies if it shares at least ``min_support`` products and its similarity is above zero. Customers who
    cannot qualify are filtered out. Among customers with identical ratings only the first ``k + 1`` are candidates,
    because ties go to the smaller id.
    """
    data = TrainingData.of(ratings)
    spec = build_search_spec(similarity, min_support)
    is_eligible = F.count("*") >= min_support
    if similarity == "pearson":
        is_eligible &= F.min("rating") < F.max("rating")
    eligible = _histories(data, is_eligible.alias("able")).filter("able")
    raters = with_empty_values(data.ratings)
    candidates = Candidates.first_of_equals(eligible, k + 1)
    shard_ratings = min(_FIRST_SHARD_RATINGS, limits.SHARD_RATINGS.of(raters))
    search = NeighbourSearch(data, raters, [spec], k, shard_ratings, candidates)
    return search.nearest(
        of_customers(eligible, customers).select(*CUSTOMER_KEYS)
    ).select(*NEIGHBOUR_COLUMNS)
