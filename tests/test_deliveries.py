"""Tests for reading workbooks and CSV files. All input files, including the corrupt ones, are synthetic."""

import csv
import io
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from tests.support import (
    KNOWN_CATEGORIES,
    make_admission_line,
    save,
    stored,
    build_xlsx,
)
from wardcast.queries import streams
from wardcast.schema import ARCHIVED_FILES, EXPORT_HEADERS, RAW_COLUMNS, UPLOAD_HEADERS

UPLOAD_HEADER = ",".join(UPLOAD_HEADERS)
UPLOAD_ROW = ",".join(["47 Th", *KNOWN_CATEGORIES.values()])

texts = st.text(st.sampled_from(' \t\r\n",;\\<&a0é\U0001f3e5'), min_size=1, max_size=6)
tables = st.lists(st.lists(texts, min_size=2, max_size=4), min_size=1, max_size=4)
property_settings = settings(deadline=None, database=None)


def make_export_row(visit_id: str, **overrides) -> list:
    return [make_admission_line(0, visit_id, **overrides)[name] for name in RAW_COLUMNS]


def write_archive(directory: Path, table_name: str, contents: dict[str, bytes]) -> str:
    rows = [
        dict(
            zip(
                ARCHIVED_FILES,
                (file_no, file_name, datetime(2024, file_no, 10, 2, 30), content),
            )
        )
        for file_no, (file_name, content) in enumerate(contents.items(), 1)
    ]
    save(directory / f"{table_name}.parquet", rows, ARCHIVED_FILES)
    return str(directory)


@pytest.fixture
def exports(tmp_path) -> str:
    headers = list(EXPORT_HEADERS)
    first_workbook = build_xlsx(
        [
            headers,
            make_export_row("a", tglmasuk=datetime(2024, 3, 4, 8)),
            [],
            make_export_row("b", usia="?"),
        ]
    )
    reordered_workbook = build_xlsx(
        [
            ["extra", *(f" {header}\t" for header in reversed(headers)), "rm"],
            ["only an extra value"],
            ["x", *reversed(make_export_row("a", days=9)), "later"],
            ["x", *reversed(make_export_row("b")), "later"],
            ["x", *reversed(make_export_row(" c ", rm=12)), "later"],
        ],
        shared=True,
    )
    contents = {
        "first.xlsx": first_workbook,
        "../odd name: *.xlsx": reordered_workbook,
        "empty.xlsx": b"",
        "cut.xlsx": first_workbook[:200],
        "lacking.xlsx": build_xlsx(
            [[header.lower() for header in headers[1:]], make_export_row("z")]
        ),
        "again.xlsx": first_workbook,
        "headers.xlsx": build_xlsx([headers]),
        "_empty again.xlsx": b"",
    }
    return write_archive(tmp_path, "export_files", contents)


def test_inbox_stream_counts_each_file_once(spark, exports):
    months = sorted(streams.stream_workbook_inbox(spark, exports).collect())
    assert [month.received_month for month in months] == [
        f"2024-0{month_no}" for month_no in range(1, 9)
    ]
    assert [month.n_files for month in months] == [1] * 8
    assert [month.n_rejected for month in months] == [0, 0, 1, 1, 1, 0, 0, 1]
    assert (
        [month.n_lines for month in months]
        == [month.n_approved for month in months]
        == [2, 3, 0, 0, 0, 2, 0, 0]
    )


@pytest.fixture
def uploads(tmp_path) -> Path:
    contents = {
        "good.csv": (
            f'note,{UPLOAD_HEADER}\r\n"a ""b""\nc",{UPLOAD_ROW},surplus\r\n\r\n,,,\r\nshort,nan\r\n'
        ).encode("utf-8-sig"),
        "good.xlsx": build_xlsx(
            [
                list(UPLOAD_HEADERS)[::-1],
                [],
                [*list(KNOWN_CATEGORIES.values())[::-1], 47],
            ]
        ),
        "headers.csv": UPLOAD_HEADER.encode(),
        "empty.csv": b"",
        "wide.csv": f"{UPLOAD_HEADER}\n{UPLOAD_ROW}".encode("utf-16"),
        "semicolons.csv": f'{UPLOAD_HEADER}\n"{UPLOAD_ROW}'.replace(",", ";").encode(),
        "padded.csv": f" {UPLOAD_HEADER}\n{UPLOAD_ROW}".encode(),
        "open.csv": f'{UPLOAD_HEADER}\n{UPLOAD_ROW}\n"47 Th'.encode(),
        "open header.csv": f'{UPLOAD_HEADER},"note'.encode(),
        "text.xlsx": f"{UPLOAD_HEADER}\n{UPLOAD_ROW}".encode(),
    }
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, content in contents.items():
        (inbox / name).write_bytes(content)
    return inbox
