"""Round-trip tests for WARC archives. All pages and deliberately corrupted records are synthetic."""

import base64
import hashlib
import io
import struct

import duckdb
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.support import make_conflicting_columns, generate_text
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    collect_dicts,
    create_df,
    run_in_new_session,
    save,
    stored,
)
from wardcast.llm.queries import ARCHIVED_PAGES_SQL, TABLES, archived_pages
from wardcast.llm.warc import (
    build_page_index,
    read_archives,
    restore_pages,
    write_archives,
)
from wardcast.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    ArchiveError,
    compress_records,
    format_record,
    read_records,
)

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-02T03:04:05Z",
}
RECORDS = [
    format_record(FIELDS, generate_text(150, seed).encode()) for seed in range(60)
]
VALID_RECORD = format_record(FIELDS, b"hello")
HTML = [
    None,
    "",
    "é" * 500,
    "é" * 500,
    "é" * 500,
    "x" * 999,
    "x" * 999,
    "\r\n\r\nWARC/1.1\r\n\0",
    "z" * 3_000_000,
]
PAGES = [
    *(
        {"page_id": n, "url": f"http://example.org/{n}", "html": html}
        for n, html in enumerate(HTML)
    ),
    *(
        {
            "page_id": 100 + n,
            "url": "http://example.org/ü",
            "html": generate_text(300, n),
        }
        for n in range(40)
    ),
    *(
        {"page_id": page_id, "url": "http://example.org/again", "html": "é" * 500}
        for page_id in (None, 2, 4)
    ),
]


def read(*frames: bytes) -> list[dict]:
    return list(read_records(io.BytesIO(b"".join(frames))))


def run_index_sql(pages: list[dict]) -> list[dict]:
    with duckdb.connect() as connection:
        return (
            connection.register("pages", to_arrow_table(pages, TABLES["pages"]))
            .sql(ARCHIVED_PAGES_SQL)
            .to_arrow_table()
            .to_pylist()
        )


def test_archive_has_dictionary_frame_then_one_frame_per_record():
    dictionary_frame, *frames = compress_records(iter(RECORDS))
    assert struct.unpack("<II", dictionary_frame[:8]) == (
        DICTIONARY_FRAME_MAGIC,
        len(dictionary_frame) - 8,
    )
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(dictionary_frame[8:])
    )
    assert (
        list(map(zstandard.ZstdDecompressor(dictionary).decompress, frames)) == RECORDS
    )
    assert [row["offset"] for row in read(dictionary_frame, *frames)[:2]] == [
        len(dictionary_frame),
        len(dictionary_frame + frames[0]),
    ]
    assert all("error" in row for row in read(*frames))


def test_reads_archives_from_other_writers():
    dictionary = zstandard.train_dictionary(2000, RECORDS)
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    record = VALID_RECORD.replace(
        b"WARC/1.1",
        f"WARC/1.0\r\nNote: a\r\n\tb\r\nnote: c\r\nWARC-Payload-Digest: sha1:{digest}".encode(),
    )
    (row,) = read(
        struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(dictionary))
        + dictionary.as_bytes(),
        struct.pack("<II", 0x184D2A50, 3) + b"pad",
        zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False
        ).compress(record),
    )
    assert (row["payload"], row["fields"]["note"]) == (b"hello", "a b, c")


@pytest.mark.parametrize(
    ("record", "error"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9"), "version"),
        (VALID_RECORD.replace(b"WARC-Type", b"Kind"), "lacks warc-type"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "no field name"),
        (VALID_RECORD.replace(b"2024-01-02T", b"Tuesday "), "WARC-Date"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: -4"), "Content-Length"),
        (VALID_RECORD + VALID_RECORD, "exactly one"),
        (VALID_RECORD[:30], "no end"),
        (
            format_record(FIELDS | {"WARC-Payload-Digest": "sha1:00"}, b"hello"),
            "Digest",
        ),
    ],
)
def test_malformed_record_does_not_affect_adjacent_records(record, error):
    before, malformed, after = read(
        *map(zstandard.compress, (VALID_RECORD, record, VALID_RECORD))
    )
    assert (
        error in malformed["error"]
        and before["payload"] == after["payload"] == b"hello"
    )


def test_reports_corrupt_and_truncated_frames():
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    assert [
        "error" in row
        for row in read(valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]), valid_frame)
    ] == [True, False]
    for truncated_length in range(1, len(valid_frame)):
        assert [
            "error" in row for row in read(valid_frame, valid_frame[:truncated_length])
        ] == [False, True]
    assert read() == [] and "No Zstandard frame" in read(b"not an archive")[0]["error"]


@pytest.mark.parametrize("max_loaded_bytes", [1 << 30, 0], ids=["loaded", "streamed"])
@pytest.mark.usefixtures("either_join")
def test_edge_case_pages_round_trip(spark, tmp_path, max_loaded_bytes):
    pages_df = create_df(
        spark, PAGES, TABLES["pages"] | make_conflicting_columns("digest", "payload")
    ).repartition(2)
    archive_dir = f"{tmp_path}/a b"
    assert write_archives(pages_df, archive_dir, record_bytes_per_file=20_000) > 2
    records_df = read_archives(spark, archive_dir, max_loaded_bytes=max_loaded_bytes)
    assert_same_rows(
        collect_dicts(build_page_index(records_df).drop("url", "file", "offset")),
        run_index_sql(PAGES),
    )
    assert_same_rows(
        collect_dicts(restore_pages(records_df)),
        [page | {"html": page["html"] or ""} for page in PAGES],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_url_cannot_inject_headers_and_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_archives(create_df(spark, [], TABLES["pages"]), str(tmp_path))
        == read_archives(spark, str(tmp_path)).count()
        == 0
    )
    write_archives(
        create_df(spark, [{"url": None}, {"url": "a\r\nPage-ID: 7"}], TABLES["pages"]),
        str(tmp_path),
    )
    actual = (
        build_page_index(read_archives(spark, str(tmp_path)))
        .select("url", "page_id")
        .collect()
    )
    assert sorted(actual) == [("a%0D%0APage-ID:%207", None), ("about:blank", None)]


def test_corrupt_archive_fails_the_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes((zstandard.compress(VALID_RECORD) * 2)[:-3])
    assert [
        row.error is None
        for row in read_archives(spark, str(tmp_path), strict=False).collect()
    ] == [True, False]
    with pytest.raises(PythonException, match="cut.warc.zst is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_query_matches_reference_sql(spark, small_tables):
    assert_same_rows(
        collect_dicts(archived_pages(spark, small_tables)),
        run_index_sql(stored(small_tables, "pages")),
    )


def test_writer_and_reader_enforce_the_same_record_size_limit():
    archive = b"".join(
        compress_records(iter([VALID_RECORD]), max_record_bytes=len(VALID_RECORD))
    )
    assert [
        "error" in next(read_records(io.BytesIO(archive), len(VALID_RECORD) - delta))
        for delta in (0, 1)
    ] == [False, True]
    with pytest.raises(ArchiveError, match="at most"):
        list(
            compress_records(
                iter([VALID_RECORD]), max_record_bytes=len(VALID_RECORD) - 1
            )
        )


def test_query_runs_in_new_session_and_links_revisits_to_highest_page_id(
    spark, tmp_path
):
    save(tmp_path / "pages.parquet", PAGES, TABLES["pages"])
    query = "from wardcast.llm.queries import archived_pages; archived_pages(spark, '.').write.parquet('index')"
    run_in_new_session(query, tmp_path)

    def build_expected_row(page: dict) -> dict:
        payload = (page["html"] or "").encode()
        response_page_id = max(
            other["page_id"] or 0 for other in PAGES if other["html"] == page["html"]
        )
        is_revisit = len(payload) >= 1000 and page["page_id"] != response_page_id
        return {
            "page_id": page["page_id"],
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": response_page_id if is_revisit else None,
        }

    assert_same_rows(
        collect_dicts(spark.read.parquet(f"{tmp_path}/index")),
        list(map(build_expected_row, PAGES)),
    )
