"""Temperature sampling: weight sources by a power of their token share, and sample documents to match the weights."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrec.frames import column, unused_column_name
from basketrec.functions.hashing import hash_bucket
from basketrec.llm.columns import row_hash, whole_text, with_struct_fields
from basketrec.llm.prefix_sums import with_prefix_sum
from basketrec.operators.joins import Lookup
from basketrec.workspace import materialize, materialize_with_count

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, repetition limit and token budget for the mixture.

    ``entropy`` is the normalised entropy of the source weights, where 1 means uniform weights. ``max_epochs`` limits
    the number of passes over any source and takes precedence over ``entropy``. ``budget`` is the mixture size in
    tokens and defaults to the corpus size.
    """

    entropy: float = 1.0
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "entropy must be from 0 to 1, max_epochs positive and budget not negative"
            )


@dataclass(frozen=True, eq=False)
class SourceSizes:
    """Histogram of source sizes: the distinct token totals and the number of sources with each total."""

    tokens: np.ndarray
    sources: np.ndarray

    @property
    def total(self) -> int:
        return int(self.tokens @ self.sources)

    def normaliser(self, exponent: float) -> float:
        return float(self.tokens**exponent @ self.sources)

    def weights(self, exponent: float) -> np.ndarray:
        return self.tokens**exponent / self.normaliser(exponent)

    def entropy(self, exponent: float) -> float:
        weights = self.weights(exponent)
        return -(weights * np.log(weights)) @ self.sources / np.log(self.sources.sum())

    def most_epochs(self, exponent: float, budget: int) -> float:
        return (self.weights(exponent) * budget / self.tokens).max()

    def exponent_for(self, target: MixTarget, budget: int) -> float:
        """Return the largest exponent in [0, 1] meeting the entropy target, increased if ``max_epochs`` requires it."""
        if budget > target.max_epochs * self.total > 0:
            raise ValueError(
                f"{self.total} tokens cannot fill {budget} within {target.max_epochs} epochs"
            )
        if len(self.tokens) < 2:
            return 1.0
        entropy_bound, _ = _bisect(
            lambda exponent: self.entropy(exponent) < target.entropy
        )
        _, epoch_bound = _bisect(
            lambda exponent: self.most_epochs(exponent, budget) <= target.max_epochs
        )
        return max(entropy_bound, epoch_bound)


def estimate_token_count(text_col: str = "text") -> Column:
    """Cheaply estimate a text's token count as its word count plus one end-of-document token."""
    return F.regexp_count(whole_text(text_col), F.lit(r"\S+")).cast("long") + 1


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    block_tokens: int = 65_536,
    seed: int = 0,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Sample ``docs``, adding ``epoch``, ``block``, ``position``, ``weight`` and ``exponent`` to each sampled row.

    A source's budget is its ``weight`` times the target budget. Its documents are hashed into blocks of about
    ``block_tokens`` tokens, and each epoch uses a new seeded permutation of the blocks. The last epoch stops before
    the first document that would exceed the budget. Ordering by ``position`` (0 to 1) interleaves all sources evenly.
    Only one cutoff per source is joined to ``docs``, so texts are not shuffled as long as that table can be broadcast.

    ``tokens`` defaults to ``estimate_token_count()``. Null values and values below 1 count as 1, as do null or empty
    texts. Null is treated as a separate source. Rows with the same source and id are counted and sampled together,
    and rows with a null id are keyed by their row hash. Empty input produces empty output. Other columns are
    preserved, except that existing columns with an output column's name are overwritten.
    """
    sampled_df, metadata_col = _sample_with_metadata(
        docs, target, block_tokens, seed, tokens, id_col, source_col
    )
    return with_struct_fields(sampled_df, F.col(metadata_col)).drop(metadata_col)


def sample_documents(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    block_tokens: int = 65_536,
    seed: int = 0,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows that ``mix_sources`` samples, unchanged and without the metadata columns."""
    sampled_df, metadata_col = _sample_with_metadata(
        docs, target, block_tokens, seed, tokens, id_col, source_col
    )
    return sampled_df.drop(metadata_col)


def _sample_with_metadata(
    docs: DataFrame,
    target: MixTarget,
    block_tokens: int,
    seed: int,
    tokens: Column | None,
    id_col: str,
    source_col: str,
) -> tuple[DataFrame, str]:
    """Return the sampled rows with a struct column of sampling metadata, and the name of that column."""
    source_key = F.coalesce(
        F.concat(F.lit("="), column(source_col).cast("string")), F.lit("")
    )
    unit_hash = F.xxhash64(
        F.lit(seed), F.when(column(id_col).isNull(), row_hash(docs)), column(id_col)
    )
    token_count = F.greatest(
        (estimate_token_count() if tokens is None else tokens).cast("long"), F.lit(1)
    )
    units_df = materialize(
        docs.select(
            source_key.alias("source"),
            unit_hash.alias("unit"),
            token_count.alias("tokens"),
        )
    )
    budgets_df, exponent = _compute_budgets(units_df, target, block_tokens)
    plan_lookup = Lookup.measured(
        budgets_df.join(_compute_cutoffs(units_df, budgets_df, seed), "source", "left")
    )

    temp_names = {
        field: unused_column_name(docs, field)
        for field in [*plan_lookup.frame.columns, "unit", "epoch"]
    }
    plan = {field: F.col(name) for field, name in temp_names.items()}
    keyed_df = docs.withColumns(
        {temp_names["source"]: source_key, temp_names["unit"]: unit_hash}
    )
    joined_df = Lookup(
        plan_lookup.frame.withColumnsRenamed(temp_names), plan_lookup.size_bytes
    ).join(keyed_df, temp_names["source"])

    block = hash_bucket(plan["blocks"], plan["unit"])
    shuffle_key = _block_shuffle_key(seed, plan["source"], plan["whole_epochs"], block)
    in_last_epoch = (shuffle_key < plan["cut_turn"]) | (
        (shuffle_key == plan["cut_turn"]) & (plan["unit"] < plan["cut_unit"])
    )
    n_copies = plan["whole_epochs"] + in_last_epoch.cast("int")
    sampled_df = joined_df.filter(n_copies > 0).withColumn(
        temp_names["epoch"], F.explode(F.sequence(F.lit(0), n_copies - 1))
    )

    # Spread each epoch's blocks over that epoch's share of the source budget, in shuffle key order.
    cutoff_fraction = F.when(plan["epoch"] < plan["whole_epochs"], 1.0).otherwise(
        _hash_to_fraction(plan["cut_turn"])
    )
    epoch_tokens = F.when(
        plan["epoch"] < plan["whole_epochs"], plan["tokens"]
    ).otherwise(plan["remainder"])
    epoch_progress = (
        _hash_to_fraction(
            _block_shuffle_key(seed, plan["source"], plan["epoch"], block)
        )
        / cutoff_fraction
    )
    position = (plan["epoch"] * plan["tokens"] + epoch_progress * epoch_tokens) / plan[
        "budget"
    ]
    metadata = dict(
        epoch=plan["epoch"],
        block=block,
        position=position,
        weight=plan["weight"],
        exponent=F.lit(exponent),
    )
    metadata_col = unused_column_name(docs, "draw")
    result_df = sampled_df.withColumn(
        metadata_col, F.struct(*[value.alias(name) for name, value in metadata.items()])
    )
    return result_df.drop(*temp_names.values()), metadata_col


def _bisect(predicate: Callable[[float], bool]) -> tuple[float, float]:
    """Return tight lower and upper bounds on the point in [0, 1] where ``predicate`` becomes true."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return low, high


def _compute_budgets(
    units_df: DataFrame, target: MixTarget, block_tokens: int
) -> tuple[DataFrame, float]:
    """Return the per-source weights and token budgets, and the sampling exponent.

    Only distinct totals are collected to the driver. Positive integers summing to T have fewer than sqrt(2T)
    distinct values.
    """
    totals_df = materialize(
        units_df.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    )
    histogram = totals_df.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes = SourceSizes(histogram["tokens"].to_numpy(), histogram["count"].to_numpy())
    budget = sizes.total if target.budget is None else target.budget
    exponent = sizes.exponent_for(target, budget)

    weight = F.pow("tokens", exponent) / F.lit(sizes.normaliser(exponent) or 1.0)
    source_budget = F.least(
        F.round(weight * budget), F.floor(F.col("tokens") * target.max_epochs)
    ).cast("long")
    budgets_df = totals_df.withColumns(
        dict(
            weight=weight,
            budget=source_budget,
            blocks=F.ceil(F.col("tokens") / block_tokens),
        )
    )
    return (
        budgets_df.selectExpr(
            "*",
            "int(budget div tokens) AS whole_epochs",
            "budget % tokens AS remainder",
        ),
        exponent,
    )


def _compute_cutoffs(
    units_df: DataFrame, budgets_df: DataFrame, seed: int
) -> DataFrame:
    """Find the first block and document in each source's last epoch that exceed the source's budget."""
    shuffle_key = _block_shuffle_key(
        seed,
        F.col("source"),
        F.col("whole_epochs"),
        hash_bucket(F.col("blocks"), "unit"),
    )
    keyed_df = (
        Lookup.measured(budgets_df.drop("tokens"))
        .join(units_df, "source")
        .withColumn("turn", shuffle_key)
    )
    token_sum = F.sum("tokens").alias("tokens")
    blocks_df, n_blocks = materialize_with_count(
        keyed_df.groupBy("source", "remainder", "turn").agg(token_sum)
    )
    blocks_df = with_prefix_sum(
        blocks_df, n_blocks, ["source"], "turn", F.col("tokens"), "before"
    )
    cutoff_blocks = blocks_df.filter(
        "before <= remainder AND remainder < before + tokens"
    )
    cutoff_blocks = Lookup.measured(
        cutoff_blocks.selectExpr("source", "turn", "remainder - before AS room")
    )

    cutoff_units_df = (
        cutoff_blocks.join(keyed_df, ["source", "turn"])
        .groupBy("source", "turn", "room", "unit")
        .agg(token_sum)
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("source", "turn").orderBy("unit")
    )
    over_budget_df = cutoff_units_df.withColumn("needed", cumulative_tokens).filter(
        "needed > room"
    )
    return over_budget_df.groupBy("source").agg(
        F.min("turn").alias("cut_turn"), F.min("unit").alias("cut_unit")
    )


def _block_shuffle_key(
    seed: int, source: Column, epoch: Column, block: Column
) -> Column:
    """Return the hash sort key that defines the permutation of a source's blocks for an epoch."""
    return F.xxhash64(F.lit(seed), source, epoch, block)


def _hash_to_fraction(hash_value: Column) -> Column:
    """Map a 64-bit hash to a number between 0 and 1, preserving order."""
    return (F.shiftright(hash_value, 12) + 0.5) / float(1 << 52) + 0.5
