"""Parquet tables with atomic writes.

Each write goes to a new numbered subdirectory and becomes visible only once its marker exists in ``_commits``,
so an interrupted job leaves the table unchanged. An optional label acts as an idempotency key that lets a
restarted job detect completed writes. Nothing is renamed or deleted, so the tables are safe on object stores.
Concurrent writers to a table are not supported.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketrec.frames import create_local_df, union_all
from basketrec.functions.hashing import hash_bucket
from basketrec.schemas import enforce_schema
from basketrec.sources.files import Folder

_COMMIT_MARKER_DIR = "_commits"
_REPLACE, _APPEND = "replace", "append"


def fingerprint(*parts: object) -> str:
    """Return a short, deterministic hash of ``parts`` that is safe to use in a file name."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]


def derive_stable_id(label: str) -> int:
    """Derive a deterministic, positive 64-bit id from ``label``."""
    return int(fingerprint(label)[:15], 16)


@dataclass(frozen=True)
class Commit:
    number: int
    mode: str
    tag: str

    @classmethod
    def parse(cls, name: str) -> "Commit":
        version, mode, tag = name.split("-")
        return cls(int(version), mode, tag)

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.mode}-{self.tag}"


class Table:
    """A table that supports overwrite and append. Writes are validated against ``schema`` if one is given."""

    partition_by: Sequence[str] = ()

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._file_schema = schema

    def exists(self) -> bool:
        return bool(self._commits())

    def has(self, label: str) -> bool:
        """Return whether the current snapshot includes a commit with this label."""
        return any(commit.tag == fingerprint(label) for commit in self._live())

    def read(self) -> DataFrame:
        return self._read(self._live())

    def read_before(self, label: str) -> DataFrame:
        """Read the snapshot before the commit with this label, or the current snapshot if there is no such commit."""
        return self._read(
            list(
                takewhile(lambda commit: commit.tag != fingerprint(label), self._live())
            )
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        self._write(df, _REPLACE, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, skipping the write if this label is already committed."""
        if label is None or not self.has(label):
            self._write(df, _APPEND, label)

    def ensure(self, label: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first overwriting it with ``build_fn()`` unless this label is already committed."""
        if not self.has(label):
            self.replace(build_fn(), label)
        return self.read()

    def unused_paths(self) -> list[str]:
        """List the paths left by superseded or uncommitted writes. They can be deleted while no job uses the table."""
        active_names = {commit.name for commit in self._live()}
        data_dirs = [name for name in self._attempts() if name not in active_names]
        markers = [
            f"{_COMMIT_MARKER_DIR}/{commit.name}"
            for commit in self._commits()
            if commit.name not in active_names
        ]
        return [f"{self.folder.path}/{name}" for name in data_dirs + markers]

    def _attempts(self) -> list[str]:
        return [
            name for name in self.folder.names() if name.partition("-")[0].isdigit()
        ]

    def _commits(self) -> list[Commit]:
        return [Commit.parse(name) for name in self.folder.names(_COMMIT_MARKER_DIR)]

    def _live(self) -> list[Commit]:
        commits = self._commits()
        start = max(
            (i for i, commit in enumerate(commits) if commit.mode == _REPLACE),
            default=0,
        )
        return commits[start:]

    def _path(self, commit: Commit) -> str:
        return f"{self.folder.path}/{commit.name}"

    def _read(self, commits: list[Commit]) -> DataFrame:
        if commits:
            reader = (
                self.spark.read.schema(self._file_schema)
                if self._file_schema
                else self.spark.read
            )
            paths = [self._path(commit) for commit in commits]
            # Spark's partition discovery supports only one root path per read.
            return (
                union_all(map(reader.parquet, paths))
                if self.partition_by
                else reader.parquet(*paths)
            )
        if self._file_schema is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return create_local_df(self.spark, [], self._file_schema.toDDL())

    def _write(self, df: DataFrame, mode: str, label: str | None) -> None:
        version = 1 + max(
            (int(name.partition("-")[0]) for name in self._attempts()), default=0
        )
        commit = Commit(version, mode, fingerprint(label))
        if self.schema:
            df = enforce_schema(df, self.schema, f"rows for {self.folder.path}")
        output_df = self._as_stored(df, commit)
        output_df.write.partitionBy(*self.partition_by).parquet(self._path(commit))
        self.folder.touch(_COMMIT_MARKER_DIR, commit.name)
        self._file_schema = output_df.schema

    def _as_stored(self, df: DataFrame, commit: Commit) -> DataFrame:
        return df


class KeyedTable(Table):
    """A merge-on-read table. Upserts write only the changed rows, and reads return the latest row for each key.

    Rows are hash-partitioned into ``buckets`` by the first key column. Buckets are read and compacted independently,
    so the cost of an upsert is bounded by the buckets it affects. The first write fixes the bucket count.
    """

    # Once a bucket has accumulated this many upserts, the next one compacts them into a single snapshot.
    COMPACT_AFTER = 32

    partition_by = ("_bucket",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int = 1,
    ):
        super().__init__(spark, path, schema)
        self.keys, self._buckets = list(keys), buckets
        self._bucket = hash_bucket(
            buckets, F.col(self.keys[0]).cast(schema[self.keys[0]].dataType)
        )
        self._listings: dict[Commit, list[str]] = {}

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys_df`` on the first key column, scanning only the relevant buckets."""
        return self._read(self._live(), self._touched(keys_df)).join(
            keys_df, self.keys[0], "left_semi"
        )

    def upsert(self, updates_df: DataFrame, label: str) -> None:
        """Insert or update the rows in ``updates_df``, which must have unique keys."""
        self.append(updates_df, label)

    def unused_paths(self) -> list[str]:
        commits = self._live()
        active_paths = {
            path for paths in self._piles(commits).values() for path in paths
        }
        written_paths = [
            f"{self._path(commit)}/{name}"
            for commit in commits
            for name in self._bucket_folders(commit)
        ]
        return super().unused_paths() + [
            path for path in written_paths if path not in active_paths
        ]

    def _touched(self, df: DataFrame) -> set[int]:
        return {
            bucket_id for (bucket_id,) in df.select(self._bucket).distinct().collect()
        }

    def _bucket_folders(self, commit: Commit) -> list[str]:
        if commit not in self._listings:
            names = self.folder.names(commit.name)
            if any(name.startswith("part-") for name in names):
                raise ValueError(f"{self.folder.path} was written without buckets")
            self._listings[commit] = [
                name for name in names if name.startswith("_bucket=")
            ]
        return self._listings[commit]

    def _piles(self, commits: list[Commit]) -> dict[int, list[str]]:
        """Map each bucket id to the paths of its latest full snapshot and subsequent deltas."""
        paths_by_bucket = defaultdict(list)
        for commit in commits:
            for name in self._bucket_folders(commit):
                bucket_id, _, n_buckets, write_type = name.removeprefix(
                    "_bucket="
                ).split("-")
                if int(n_buckets) != self._buckets:
                    raise ValueError(
                        f"{self.folder.path} has {n_buckets} buckets, not {self._buckets}"
                    )
                if write_type == "whole":
                    paths_by_bucket[int(bucket_id)].clear()
                paths_by_bucket[int(bucket_id)].append(f"{self._path(commit)}/{name}")
        return paths_by_bucket

    def _read(
        self, commits: list[Commit], buckets: set[int] | None = None
    ) -> DataFrame:
        bucket_paths = [
            paths
            for bucket_id, paths in self._piles(commits).items()
            if buckets is None or bucket_id in buckets
        ]
        if not bucket_paths:
            return create_local_df(self.spark, [], self.schema.toDDL())
        df = self.spark.read.schema(
            StructType([*self.schema]).add("_commit", "integer")
        ).parquet(*chain(*bucket_paths))
        if max(map(len, bucket_paths)) > 1:
            value_cols = [name for name in self.schema.names if name not in self.keys]
            df = df.groupBy(*self.keys).agg(
                *[F.max_by(name, "_commit").alias(name) for name in value_cols]
            )
        return df.select(*self.schema.names)

    def _as_stored(self, df: DataFrame, commit: Commit) -> DataFrame:
        commits = self._live()
        to_compact = {
            bucket_id
            for bucket_id, paths in self._piles(commits).items()
            if len(paths) >= self.COMPACT_AFTER
        }
        if to_compact:
            to_compact &= self._touched(df)
            df = (
                self._read(commits, to_compact)
                .join(df, self.keys, "left_anti")
                .unionByName(df)
            )
        write_type = F.when(self._bucket.isin(to_compact), "whole").otherwise("changes")
        bucket_name = F.format_string(
            f"%d-of-{self._buckets}-%s", self._bucket, write_type
        )
        return df.withColumns(
            {"_commit": F.lit(commit.number), "_bucket": bucket_name}
        ).hint("rebalance", "_bucket")
