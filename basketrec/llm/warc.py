"""Indexed WARC archives: records are selected from a Parquet index and fetched with coalesced range reads.

Tasks open the archives through Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import base64
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketrec.frames import column
from basketrec.limits import count_chunks
from basketrec.llm.warc_records import (
    Page,
    build_info_record,
    iter_gzip_members,
    build_page_record,
    parse_record,
)
from basketrec.operators.joins import Lookup
from basketrec.sources.files import Folder
from basketrec.workspace import materialize_observed

_LOCATION_COLUMNS = ["file", "offset", "length"]
INDEX_SCHEMA = (
    "file string, offset long, length long, url string, payload_digest string, payload_bytes long, "
    "record_type string, page_id long, refers_to long"
)
RECORD_SCHEMA = f"{INDEX_SCHEMA}, date string, payload binary"

# Size of the file splits distributed across tasks, target input size per task, and output batch size.
_STRETCH_BYTES = 8 << 20
_TASK_BYTES = 64 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES, _ROWS_AT_ONCE = 512, 256


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    file_bytes: int = 1 << 30,
    date: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to ``folder/archives``, then write and return the index.

    The index is written to ``folder/index``, which must not already exist. Identical payloads of at least
    ``revisit_from_bytes`` are deduplicated: the row with the smallest id becomes a response record and the others
    become revisit records. Each task attempt writes uniquely named files, and only the attempt that Spark commits is
    indexed. Executor loss therefore leaves at worst orphaned files, which readers ignore because they use the index.

    A null payload is written as empty and a null URL as ``about:blank``. Rows tied for the smallest id are all
    responses, and null ids are ignored when taking the minimum. Empty input produces an empty index. Other columns
    are ignored.
    """
    payload = F.coalesce(column(payload_col).cast("binary"), F.lit(b""))
    df = pages.select(
        column(id_col).cast("long"),
        column(url_col).cast("string"),
        payload,
        F.sha1(payload),
    )
    df = df.toDF("page_id", "url", "payload", "sha1")
    first_page = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    ).alias("first")
    eligible = df.where(F.octet_length("payload") >= revisit_from_bytes)
    duplicates = (
        eligible.groupBy("sha1")
        .agg(first_page, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    originals = Lookup.measured(
        duplicates.selectExpr(
            "sha1", "first.page_id AS first_id", "first.url AS first_url"
        )
    )

    target = Folder(pages.sparkSession, folder)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(_write, f"{target.uri}/archives", file_bytes, timestamp)
    _map_rows(originals.join(df, "sha1", "left"), write_fn, INDEX_SCHEMA).write.parquet(
        f"{target.path}/index"
    )
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(
        f"{Folder(spark, folder).path}/index"
    )


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index all records in the ``.warc.gz`` files at ``path``, including third-party files. Each file is read once."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    uri = F.regexp_replace("_metadata.file_path", "^file:/+", "file:///")
    return _map_rows(files.select(uri.alias("file")), _scan, INDEX_SCHEMA)


def read_records(index_rows: DataFrame, max_gap: int = 64 << 10) -> DataFrame:
    """Read the record and ``payload`` for each of the given index rows. Revisit records have a null payload.

    Only ``file``, ``offset`` and ``length`` come from the index; all other fields are parsed from the archives.
    Records at most ``max_gap`` bytes apart are coalesced into one read. Duplicate index rows produce duplicate
    records. A corrupt record fails the job with an error reporting its file and offset.
    """
    locations, metrics = materialize_observed(
        index_rows.select(*_LOCATION_COLUMNS), bytes=F.sum("length")
    )
    n_tasks = max(
        count_chunks(metrics["bytes"] or 0, _TASK_BYTES),
        index_rows.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = locations.repartition(
        n_tasks, "file", F.expr(f"offset div {_STRETCH_BYTES}")
    )
    return _map_rows(
        partitioned.sortWithinPartitions("file", "offset"),
        partial(_read, max_gap),
        RECORD_SCHEMA,
    )


def read_pages(index_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Read ``page_id``, ``url`` and ``payload`` for the given rows of ``index``, resolving revisits by digest.

    Each distinct payload is read once. The payload is null if the index has no matching response record.
    """
    responses = index.where("record_type = 'response'")
    first_responses = responses.groupBy("payload_digest").agg(
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("at")
    )
    locations = first_responses.join(
        index_rows.select("payload_digest").distinct(), "payload_digest"
    ).select("at.*")
    payloads = Lookup.measured(
        read_records(locations).select("payload_digest", "payload")
    )
    pages = index_rows.select("payload_digest", "page_id", "url")
    return payloads.join(pages, "payload_digest", "left").drop("payload_digest")


def coalesce_reads(
    rows: Iterable[dict], max_gap: int, max_span: int = _STRETCH_BYTES
) -> Iterator[list[dict]]:
    """Yield groups of index rows to fetch with one range read each. Rows must be from one file, sorted by offset."""
    group = []
    for row in rows:
        if group:
            gap = row["offset"] - group[-1]["offset"] - group[-1]["length"]
            if (
                gap > max_gap
                or row["offset"] + row["length"] - group[0]["offset"] > max_span
            ):
                yield group
                group = []
        group.append(row)
    if group:
        yield group


def _map_rows(df: DataFrame, func, schema_ddl: str) -> DataFrame:
    """Stream each partition's rows through ``func``, batching input and output to limit memory use."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, _ROWS_AT_ONCE)
            for batch in batches
            for i in range(0, len(batch), _ROWS_AT_ONCE)
        )
        results, buffered_bytes = [], 0
        for result in func(chain.from_iterable(rows.to_pylist() for rows in slices)):
            results.append(result)
            buffered_bytes += _ROW_BYTES + len(result.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(results, schema)
                results, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, schema)

    return df.mapInArrow(process_partition, schema_ddl)


def _locate(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _write(
    folder: str, file_bytes: int, date: str, rows: Iterator[dict]
) -> Iterator[dict]:
    for first_row in rows:
        (file_system, path), name = _locate(folder), f"{uuid.uuid4().hex}.warc.gz"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        ) as archive:
            offset = archive.write(build_info_record(name, date))
            for row in chain([first_row], rows):
                page = Page(
                    row["page_id"],
                    row["url"],
                    base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
                )
                is_revisit = row["first_id"] not in (None, page.page_id)
                original = (
                    Page(row["first_id"], row["first_url"], page.digest)
                    if is_revisit
                    else None
                )
                length = archive.write(
                    build_page_record(page, row["payload"], original, date)
                )
                yield dict(
                    file=f"{folder}/{name}",
                    offset=offset,
                    length=length,
                    url=page.target_uri,
                    payload_digest=page.digest,
                    payload_bytes=len(row["payload"]),
                    record_type="revisit" if original else "response",
                    page_id=page.page_id,
                    refers_to=original and original.page_id,
                )
                offset += length
                if offset >= file_bytes:
                    break


def _scan(files: Iterator[dict]) -> Iterator[dict]:
    for row in files:
        file_system, path = _locate(row["file"])
        with file_system.open_input_stream(
            path, compression=None, buffer_size=_STRETCH_BYTES
        ) as archive:
            for offset, member in iter_gzip_members(archive):
                yield _parse_record_at(
                    dict(row, offset=offset, length=len(member)), member
                )


def _read(max_gap: int, rows: Iterator[dict]) -> Iterator[dict]:
    for file, file_rows in groupby(rows, itemgetter("file")):
        file_system, path = _locate(file)
        with file_system.open_input_file(path) as archive:
            for group in coalesce_reads(file_rows, max_gap):
                start = group[0]["offset"]
                data = memoryview(
                    archive.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                )
                for row in group:
                    yield _parse_record_at(
                        row, data[row["offset"] - start :][: row["length"]]
                    )


def _parse_record_at(location: dict, member: bytes) -> dict:
    try:
        return location | parse_record(member)
    except (zlib.error, ValueError) as error:
        raise ValueError(
            f"damaged WARC record at byte {location['offset']} of {location['file']}"
        ) from error
