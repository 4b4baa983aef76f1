import base64
import gzip
import hashlib
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from basketrec import limits
from basketrec.llm import queries, warc
from basketrec.session import session_settings
from tests.llm.support import with_conflicting_columns
from tests.support import frame, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]

# Synthetic pages, including attempts to inject WARC headers and records.
PAGE_ROWS = [
    (5, "https://example.com/a", "<p>same</p>"),
    (2, "https://example.com/ü b\r\nWARC-Type: revisit", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (3, "https://example.com/null", None),
    (4, "", ""),
    (
        -1,
        "https://example.com/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n 😀\x00 ",
    ),
    (7, "https://example.com/long", "<b>é</b>" * 700_000),
    (None, "https://example.com/no-id", "<p>same</p>"),
    (None, "https://example.com/alone", "alone"),
]


def expected_report(rows: list[tuple], revisit_from_bytes: int = 0) -> list[tuple]:
    report = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            (
                i
                for i, _, other in rows
                if i is not None and (other or "") == (html or "")
            ),
            default=None,
        )
        is_revisit = len(payload) >= revisit_from_bytes and canonical_id not in (
            None,
            page_id,
        )
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        report.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return sorted(report, key=repr)


def collect_report(records) -> list[tuple]:
    return sorted(collect_sorted_rows(records, *REPORT_COLUMNS), key=repr)


def uri_to_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "a crawl"


@pytest.fixture(scope="module")
def index(spark, archive_dir):
    pages = with_conflicting_columns(
        frame(spark, PAGE_ROWS, PAGE_SCHEMA), "payload", "sha1", "offset"
    ).coalesce(2)
    return warc.write_archives(pages, str(archive_dir), file_bytes=1_500)


def test_records_round_trip(index):
    records = warc.read_records(index)
    assert (
        collect_report(records) == collect_report(index) == expected_report(PAGE_ROWS)
    )
    assert records.filter("record_type = 'revisit' AND payload IS NOT NULL").isEmpty()
    assert index.select("file").distinct().count() > 2


def test_read_pages_resolves_revisit_payloads(index):
    pages = warc.read_pages(index.filter("page_id NOT IN (2, 3)"), index)
    expected = [
        (page_id, (html or "").encode())
        for page_id, _, html in PAGE_ROWS
        if page_id not in (2, 3, None)
    ]
    assert collect_sorted_rows(pages, "page_id", "payload") == sorted(expected)


def test_every_indexed_range_is_one_well_formed_record(index):
    ids, references = set(), set()
    for row in index.collect():
        record = gzip.decompress(
            uri_to_path(row.file).read_bytes()[row.offset : row.offset + row.length]
        )
        header, _, body = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and len(fields) == len(lines)
            and fields["WARC-Type"] == row.record_type
        )
        assert (
            body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            and fields["WARC-Target-URI"] == row.url
        )
        ids.add(fields["WARC-Record-ID"] if row.record_type == "response" else None)
        references.add(fields.get("WARC-Refers-To"))
    assert {None} < references <= ids


def test_scanning_archives_reproduces_index(spark, index, archive_dir):
    rebuilt_index = warc.index_archives(spark, f"{archive_dir}/archives").filter(
        "record_type != 'warcinfo'"
    )
    assert collect_sorted_rows(rebuilt_index) == collect_sorted_rows(index)


def test_small_payloads_can_be_exempt_from_revisits(spark, folder):
    with session_settings(
        spark, {limits.BROADCAST_BYTES.key: 0, limits.HOT_KEY_ROWS.key: 2}
    ):
        index = warc.write_archives(
            frame(spark, PAGE_ROWS, PAGE_SCHEMA), folder, revisit_from_bytes=1
        )
    assert collect_report(warc.read_records(index, max_gap=0)) == expected_report(
        PAGE_ROWS, revisit_from_bytes=1
    )


def test_coalesce_reads_respects_max_gap_and_max_span():
    rows = [
        dict(offset=offset, length=10)
        for offset in (0, 0, 10, 25, 100, 110, 120, 130, 140)
    ]
    groups = warc.coalesce_reads(rows, max_gap=5, max_span=40)
    assert [[row["offset"] for row in group] for group in groups] == [
        [0, 0, 10, 25],
        [100, 110, 120, 130],
        [140],
    ]


def test_parses_only_selected_records_and_reports_corrupt_record_offset(spark, folder):
    index = warc.write_archives(
        frame(spark, PAGE_ROWS[:2], PAGE_SCHEMA).coalesce(1), folder
    )
    corrupt_entry = index.filter("page_id = 5").first()
    # Deliberately corrupt the middle of the record.
    with uri_to_path(corrupt_entry.file).open("r+b") as archive:
        archive.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        archive.write(b"\xff" * 8)
    assert collect_sorted_rows(
        warc.read_records(index.filter("page_id = 2")), "payload"
    ) == [(b"<p>same</p>",)]
    with pytest.raises(
        Exception, match=f"damaged WARC record at byte {corrupt_entry.offset}"
    ):
        warc.read_records(index).collect()


def test_empty_input_writes_empty_index_that_cannot_be_overwritten(spark, folder):
    assert (
        warc.read_records(
            warc.write_archives(frame(spark, [], PAGE_SCHEMA), folder)
        ).collect()
        == []
    )
    with pytest.raises(AnalysisException):
        warc.write_archives(frame(spark, PAGE_ROWS[:1], PAGE_SCHEMA), folder)


def test_round_trip_query_reports_every_page(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    assert collect_report(
        queries.warc_round_trip(spark, sample_dir)
    ) == expected_report(rows)
