"""Size limits that control how work is partitioned. Each is a Spark config that can be overridden per session."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast table; larger tables are shuffled.
BROADCAST_BYTES = Limit("spark.basketrec.broadcastBytes", 32 * 1024 * 1024)

# Maximum rows per join key that a single task may receive before the key is salted.
HOT_KEY_ROWS = Limit("spark.basketrec.hotKeyRows", 2_000_000)

# Rows that one task holds at a time: the ratings of a customer block, or a table ranked by a plain window function.
BLOCK_ROWS = Limit("spark.basketrec.blockRows", 250_000)

# Maximum block updates per vector that a single task sums; above this, tree aggregation is used.
MERGE_FAN_IN = Limit("spark.basketrec.mergeFanIn", 4_096)

# Products per task for scoring or negative sampling.
CHUNK_PRODUCTS = Limit("spark.basketrec.chunkProducts", 8_192)

# Slope One product-pair deviations per task.
CHUNK_DEVIATIONS = Limit("spark.basketrec.chunkDeviations", 4_000_000)

# Largest catalogue for which one task holds a dense product-by-product matrix.
DENSE_PRODUCTS = Limit("spark.basketrec.denseProducts", 1_200)

# Ratings of candidate neighbours that one task compares its customers with.
SHARD_RATINGS = Limit("spark.basketrec.shardRatings", 2_000_000)

# Total ratings across concurrent jobs, counted once per fit. Their intermediate files are on disk at the same time.
CONCURRENT_RATINGS = Limit("spark.basketrec.concurrentRatings", 50_000_000)


def count_chunks(total: int, chunk_size: int) -> int:
    """Return ``ceil(total / chunk_size)``, with a minimum of one chunk."""
    return max(1, -(-total // chunk_size))
