"""Base classes and helpers for the streaming jobs.

Late data is never dropped, so the jobs set no watermark and their state grows with the data. Run them with the
RocksDB state store, as configured by ``session.build_session``.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketrec import schemas
from basketrec.session import session_settings
from basketrec.workspace import materialize


def read_invoice_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream invoice lines from the Parquet files that arrive in ``input_dir``."""
    return (
        spark.readStream.schema(schemas.INVOICE_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def flag_first_occurrences(
    stream_df: DataFrame, keys: Sequence[str], distinct_col: str, flag_col: str
) -> DataFrame:
    """Emit 1 in ``flag_col`` for each new ``distinct_col`` value per key. The flags sum to an exact distinct count."""
    return (
        stream_df.select(*keys, distinct_col)
        .dropDuplicates()
        .select(*keys, F.lit(1).alias(flag_col))
    )


class StreamJob(ABC):
    """Maintains tables in ``output_dir``, with exactly-once semantics across restarts on the same directory."""

    def __init__(self, lines: DataFrame, output_dir: str):
        self.spark = lines.sparkSession
        self.folder = output_dir
        self.lines = schemas.enforce_schema(
            lines, schemas.INVOICE_LINES, "arriving lines"
        )

    def start(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a ``trigger_interval`` such as ``"1 minute"``, or process available data and stop.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot be changed after the first start.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        settings = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        with session_settings(self.spark, settings):
            return [
                writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self._writers().items()
            ]

    def run(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> Self:
        """Start the job and await termination. If one query fails, the others are stopped."""
        queries = self.start(trigger_interval, state_partitions)
        try:
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()
        return self

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name."""


class UpsertJob(StreamJob):
    """Maintains running aggregates in Spark's state store and upserts each micro-batch's updates into a keyed table."""

    @abstractmethod
    def _totals(self) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def _store(self, updates_df: DataFrame, label: str) -> None:
        """Upsert ``updates_df`` under ``label``, which makes replaying a batch after a restart idempotent."""

    def _writers(self) -> dict[str, DataStreamWriter]:
        return {
            "totals": self._totals()
            .writeStream.outputMode("update")
            .foreachBatch(self._store_batch)
        }

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so it must happen exactly once, even if nothing is
        # written. Caching is not enough because self-joins of the batch bypass the cache.
        self._store(materialize(batch_df), f"batch {batch_id}")
