"""Read and write .warc.zst web archives on the executors, deduplicating identical payloads."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardcast.functions.expressions import named_exprs
from wardcast.llm.warc_format import (
    MAX_RECORD_BYTES,
    compress_records,
    format_record,
    read_records,
)
from wardcast.operators.joins import look_up
from wardcast.session import ship_package
from wardcast.sources.files import open_location, write_files
from wardcast.sources.folder import Folder

ARCHIVE_SUFFIX = ".warc.zst"
MIN_REVISIT_BYTES = 1000
# The standard WARC profile for a revisit record whose payload is identical to an archived one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_BYTES_PER_FILE = 128 << 20
MAX_LOADED_BYTES = 128 << 20

_BATCH_BYTES = 4 << 20
_HEADER_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": _HEADER_FIELDS_TYPE,
        "http": _HEADER_FIELDS_TYPE,
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    record_bytes_per_file: int = RECORD_BYTES_PER_FILE,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> int:
    """Write rows of `page_id`, `url` and `html` as WARC records and return the number of files written.

    The folder must not already contain archives. The payload is the full HTML in UTF-8, with null treated as empty.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: rows with the largest page_id become response
    records, and the others, including those with a null id, become revisit records that refer to it. Only digests are
    shuffled to find duplicate payloads. A duplicate row is written again with the same record id.

    A null URL becomes about:blank, and whitespace in a URL is percent-encoded. Other columns are ignored, and empty
    input writes no files. A record larger than `max_record_bytes` fails the job, since a reader with the same limit
    would reject it.
    """
    ship_package(pages.sparkSession)
    if Folder(pages.sparkSession, folder).count(f"*{ARCHIVE_SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(string(html), '')) AS payload"
    )
    payloads = payloads.selectExpr(
        "*", "length(payload) AS n_bytes", "sha1(payload) AS digest"
    )
    large_payloads = payloads.where(F.col("n_bytes") >= min_revisit_bytes)
    duplicate_digests = (
        large_payloads.groupBy("digest")
        .agg(*named_exprs(response_id="max(page_id)", n="count(*)"))
        .where("n > 1")
        .drop("n")
    )
    payloads = look_up(
        payloads, duplicate_digests, ["digest"], "page_id, url", how="left"
    )
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, file_records in _group_by_size(
            records, len, record_bytes_per_file
        ):
            file_name = f"part-{TaskContext.get().partitionId():06}-{file_index:04}{ARCHIVE_SUFFIX}"
            for _, frames in _group_by_size(
                compress_records(file_records, max_record_bytes=max_record_bytes),
                len,
                _BATCH_BYTES,
            ):
                yield pa.record_batch(
                    {"name": [file_name], "content": [b"".join(frames)]}
                )

    # Sort for a deterministic order, so that a retried task writes the same files.
    sorted_payloads = payloads.sortWithinPartitions("page_id", "digest", "url")
    return write_files(
        sorted_payloads.mapInArrow(encode_partition, "name string, content binary"),
        folder,
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_loaded_bytes: int = MAX_LOADED_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read a folder's archives into one row per record: `file`, `offset`, `fields`, `http`, `payload` and `error`.

    `fields` and `http` map lowercased WARC and HTTP header names to their values. Checksums, required fields, lengths
    and SHA-1 payload digests are validated. A corrupt record fails the job or, if `strict` is false, produces a row
    with `error` set. Empty files and folders produce no rows.

    Files are not split across tasks. Spark loads files of up to `max_loaded_bytes` into memory, and larger ones are
    streamed through Arrow's file systems, a few records at a time. A frame that would decompress to more than
    `max_record_bytes` is treated as corrupt, so a decompression bomb cannot exhaust memory.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(folder)
    )
    is_small = F.col("length") <= max_loaded_bytes
    files = (files.where(is_small).select("path", "content")).unionByName(
        files.where(~is_small).select("path"), allowMissingColumns=True
    )

    def read_file(path: str, content: bytes | None) -> Iterator[dict]:
        with (
            _open_input_stream(path) if content is None else io.BytesIO(content)
        ) as stream:
            for record in read_records(stream, max_record_bytes):
                if strict and "error" in record:
                    raise ValueError(
                        f"{path} is damaged at byte {record['offset']}: {record['error']}"
                    )
                yield record | {"file": path}

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            record
            for batch in batches
            for file in batch.to_pylist()
            for record in read_file(**file)
        )
        for _, batch_rows in _group_by_size(
            rows, lambda row: 1000 + len(row.get("payload", b"")), _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(list(batch_rows), _RECORD_SCHEMA)

    return files.mapInArrow(decode_partition, from_arrow_schema(_RECORD_SCHEMA))


def build_page_index(records: DataFrame) -> DataFrame:
    """Index each archived page by payload size and SHA-1, the page it revisits (if any), and its file and offset.

    For a response, the size and digest are computed from the decoded payload. A revisit omits its payload, so they are
    read from its headers.
    """
    pages = records.selectExpr("*", "fields['warc-type'] AS record_type").where(
        "record_type IN ('response', 'revisit')"
    )
    return pages.selectExpr(
        "try_cast(fields['page-id'] AS bigint) AS page_id",
        "if(record_type = 'revisit', try_cast(http['content-length'] AS bigint), length(payload)) AS payload_bytes",
        "if(record_type = 'revisit', substr(fields['warc-payload-digest'], 6), sha1(payload)) AS payload_digest",
        "record_type",
        "try_cast(fields['refers-to-page-id'] AS bigint) AS refers_to",
        "fields['warc-target-uri'] AS url",
        "file",
        "offset",
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct `page_id`, `url` and `html`. A revisit gets its response's payload, or null if that is missing."""
    pages = records.where("fields['warc-type'] IN ('response', 'revisit')").selectExpr(
        "try_cast(fields['page-id'] AS bigint) AS page_id",
        "fields['warc-target-uri'] AS url",
        "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS response",
        "if(fields['warc-type'] = 'response', string(payload), NULL) AS html",
    )
    responses = pages.where("html IS NOT NULL")
    revisits = pages.where("html IS NULL").drop("html")
    referenced_payloads = (
        responses.select("response", "html")
        .join(revisits.select("response").distinct(), "response")
        .distinct()
    )
    # Payloads can be arbitrarily large, so never broadcast them.
    revisits = look_up(
        revisits,
        referenced_payloads,
        ["response"],
        "page_id, url",
        max_broadcast_rows=0,
        how="left",
    )
    return responses.unionByName(revisits).drop("response")


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    n_bytes: int,
    digest: str,
    response_id: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if response_id not in (None, page_id):
        payload = b""
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(response_id, digest),
            "Refers-To-Page-ID": response_id,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n"
    return format_record(fields, http_header.encode() + payload)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _open_input_stream(uri: str) -> pa.NativeFile:
    file_system, path = open_location(uri)
    return file_system.open_input_stream(path, compression=None, buffer_size=1 << 20)


def _group_by_size(items: Iterator, size_fn, target_size: int) -> groupby:
    """Split consecutive items into numbered groups with a total size of roughly `target_size`."""
    total_size = 0

    def next_group_index(item) -> int:
        nonlocal total_size
        offset, total_size = total_size, total_size + size_fn(item)
        return offset // target_size

    return groupby(items, next_group_index)
