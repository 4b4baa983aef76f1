import random
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F
from basketrec.llm import queries
from basketrec.llm.prefix_sums import with_prefix_sum
from tests.llm.support import TEXT_SCHEMA, make_edge_case_rows
from tests.support import frame

EDGE_SCHEMA = "source long, target long"


def assert_valid_manifest(
    manifest: pd.DataFrame, num_shards: int, tolerance: float = 0.01
) -> None:
    assert manifest.shard.between(0, num_shards - 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest.groupby("shard").slot
    )
    max_shard_size = (1 + tolerance) * manifest["size"].sum() / num_shards + manifest[
        "size"
    ].max()
    assert manifest.groupby("shard")["size"].sum().max() <= max_shard_size


def test_exclusive_prefix_sum_matches_pandas(spark):
    df = spark.range(3000).selectExpr(
        "id % 3 AS key", "xxhash64(id) AS hash", "id % 7 AS weight"
    )
    result = (
        with_prefix_sum(df, 3000, ["key"], "hash", F.col("weight"), "before")
        .toPandas()
        .sort_values("hash")
    )
    assert (
        result.before == result.groupby("key").weight.cumsum() - result.weight
    ).all() and len(result) == 3000
