"""Tests for parsing and loading CSV exports. All lines are synthetic, and some are deliberately malformed."""

from datetime import datetime

import pytest

from basketrec import schemas
from basketrec.session import session_settings
from basketrec.sources.exports import ExportLoader, parse_export_lines
from basketrec.sources.store import Table
from basketrec.sources.tables import read_table
from tests.support import frame, collect_sorted_rows

HEADER = "invoice,customer,name,product,name,time,quantity,amount,total"
RAW_FIELDS = ["1", "2", "Ann", "3", "tea", "2020-02-29 23:59:59", "-2", "1.5", "3.00"]
PARSED_ROW = (1, 2, "Ann", 3, "tea", datetime(2020, 2, 29, 23, 59, 59), -2.0, 1.5, 3.0)


def make_csv_line(position: int = 0, text: str = "1") -> str:
    return ",".join([*RAW_FIELDS[:position], text, *RAW_FIELDS[position + 1 :]])


def parse(spark, lines: list[str | None]) -> list[tuple]:
    rows = [
        ("f", line_no, line) for line_no, line in enumerate([HEADER, *lines], start=1)
    ]
    parsed = parse_export_lines(frame(spark, rows, schemas.EXPORT_LINES.toDDL()))
    return [
        row[1:] for row in collect_sorted_rows(parsed.drop("file_name", "line_text"))
    ]


def test_valid_fields_are_cast_without_trimming(spark):
    cases = [
        (0, '"7"', 7),
        (1, "", None),
        (1, '""', None),
        (1, "-9223372036854775808", -(2**63)),
        (2, '"Lee, ""Ann"""', 'Lee, "Ann"'),
        (2, '""""', '"'),
        (2, '""""""', '""'),
        (2, " Ann\t", " Ann\t"),
        (2, '" "', " "),
        (2, '"a\\"', "a\\"),
        (2, "a\rb", "a\rb"),
        (2, '""', None),
        (4, "NULL", "NULL"),
        (4, '"' + 'x,""' * 20_000 + '"', 'x,"' * 20_000),
        (5, "", None),
        (8, "", None),
    ]
    parsed = parse(
        spark, [make_csv_line(position, text) for position, text, _ in cases]
    )
    assert parsed == [
        (None, *PARSED_ROW[:position], value, *PARSED_ROW[position + 1 :])
        for position, _, value in cases
    ]


def test_malformed_line_reports_first_error_with_null_fields(spark):
    cases = {
        "shape": [
            make_csv_line(2, '"Ann'),
            make_csv_line(2, 'A"nn'),
            make_csv_line(2, '"Ann" '),
            make_csv_line(2, "a,b"),
            "1,2",
            " ",
            make_csv_line(0, "x") + ",",
        ],
        "number": [
            HEADER,
            ",,,,,,,,",
            "﻿" + make_csv_line(),
            make_csv_line(1, "9223372036854775808"),
            make_csv_line(1, "2.0"),
            make_csv_line(3, " 3"),
            *[
                make_csv_line(6, text)
                for text in ('"1,5"', "1e3", "NaN", "1.", ".5", "2 pcs", "١")
            ],
            "x" + make_csv_line(5, "pending"),
        ],
        "time": [
            make_csv_line(5, text)
            for text in (
                "2021-02-29 00:00:00",
                "2020-01-01 24:00:00",
                "2020-01-01 23:59:60",
                "2020-1-1 00:00:00",
                "2020-01-01T00:00:00",
                "2020-01-01",
            )
        ],
    }
    parsed = parse(spark, [line for lines in cases.values() for line in lines])
    assert parsed == [
        (error, *[None] * 9) for error, lines in cases.items() for _ in lines
    ]


def test_skips_blank_lines_and_keeps_duplicates(spark):
    assert (
        parse(spark, [None, make_csv_line(), "", make_csv_line()])
        == [(None, *PARSED_ROW)] * 2
    )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def test_line_numbers_continue_across_file_splits(spark, inbox, folder):
    lines = [
        "" if line_no % 50 == 0 else make_csv_line(0, str(line_no))
        for line_no in range(2, 400)
    ]
    (inbox / "a+b 1%.csv").write_bytes("\r\n".join(["﻿" + HEADER, *lines]).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        loaded_df = (
            ExportLoader(spark, str(inbox), folder).load_new_files().lines.read()
        )
    expected = [
        ("a+b 1%.csv", line_no, line_no, line_no)
        for line_no in range(2, 400)
        if line_no % 50
    ]
    assert (
        collect_sorted_rows(loaded_df, "file_name", "line_id", "line_no", "invoice_id")
        == expected
    )


def test_files_are_loaded_exactly_once_after_partial_failure(
    spark, inbox, folder, monkeypatch
):
    (inbox / "z.csv").write_text(f"{HEADER}\n{make_csv_line()}\nbroken\n")
    failing_loader = ExportLoader(spark, str(inbox), folder)
    monkeypatch.setattr(failing_loader, "quarantine", None)
    with pytest.raises(Exception, match="append"):
        failing_loader.load_new_files()
    assert Table(spark, f"{folder}/lines").exists()

    (inbox / "a.csv").write_text(f"{HEADER}\n{make_csv_line(0, '8')}\n")
    for _ in range(2):
        loader = ExportLoader(spark, str(inbox), folder).load_new_files()
    assert collect_sorted_rows(loader.quarantine.read()) == [
        ("z.csv", 3, "broken", "shape")
    ]
    rows_in_load_order = collect_sorted_rows(
        read_table(spark, f"{folder}/lines", schemas.INVOICE_LINES),
        "line_id",
        "invoice_id",
    )
    assert [invoice for _, invoice in rows_in_load_order] == [1, 8]
