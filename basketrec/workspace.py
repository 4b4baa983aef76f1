"""Intermediate results, checkpointed to the cluster's shared storage so that they survive executor loss."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketrec.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A DataFrame created with this setting has its shuffle files deleted as soon as it has been executed.
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_setup_lock = threading.Lock()
_temporary_frames: ContextVar[list[DataFrame]] = ContextVar("temporary")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    If neither is set, a local session uses a temporary directory that is deleted on exit; other sessions raise.
    """
    sc = spark.sparkContext
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="basketrec-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            checkpoint_dir = temp_dir.name
        if not current_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once, truncate its lineage with a reliable checkpoint and clean up its shuffle files."""
    get_shared_folder(frame.sparkSession)
    with _setup_lock, session_settings(frame.sparkSession, _SHUFFLE_CLEANUP):
        cleanup_enabled_df = frame.select("*")
    checkpointed_df = cleanup_enabled_df.checkpoint()
    _temporary_frames.get([]).append(checkpointed_df)
    return checkpointed_df


def delete_checkpoint(df: DataFrame) -> None:
    """Delete the checkpoint that ``materialize`` wrote for ``df``. The DataFrame must not be read afterwards."""
    sc = df.sparkSession.sparkContext
    checkpoint_path = sc._jvm.org.apache.hadoop.fs.Path(
        df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    checkpoint_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
        checkpoint_path, True
    )


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete all checkpoints that this thread and its background jobs created in the ``with`` block."""
    checkpointed_dfs = []
    token = _temporary_frames.set(checkpointed_dfs)
    try:
        yield
    finally:
        _temporary_frames.reset(token)
        for df in checkpointed_dfs:
            delete_checkpoint(df)


def materialize_observed(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and return it with the observed ``aggregates``, which need no extra Spark job."""
    observation = Observation()
    checkpointed_df = materialize(
        frame.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return checkpointed_df, observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, metrics = materialize_observed(frame, rows=F.count("*"))
    return checkpointed_df, metrics["rows"]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``frame`` for the duration of a ``with`` block, preserving its partitioning."""
    frame.persist()
    try:
        frame.write.format("noop").mode("append").save()
        yield frame
    finally:
        frame.unpersist()
