"""Deterministic pseudorandom values hashed from row keys, stable across task retries and repartitioning."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(n_buckets: int | Column, *keys: str | Column) -> Column:
    """Assign each key to a stable bucket from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))


def uniform(seed: int, salt: str, *keys: str) -> Column:
    """Sample uniformly from the open interval (0, 1). Different salts give independent samples."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), 12)
    return (bits + 0.5) / float(1 << 52)


def standard_normal(seed: int, *keys: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(seed, "radius", *keys)))
    return radius * F.cos(2 * math.pi * uniform(seed, "angle", *keys))


def assign_fold(n_folds: int) -> Column:
    """Assign each rating a cross-validation fold from the MD5 of ``customer_id:product_id``, for portability."""
    digest = F.md5(F.concat_ws(":", "customer_id", "product_id"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_folds).cast(
        "int"
    )
