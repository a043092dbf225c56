"""Write files with custom names from the executors. Spark's built-in writers only produce part files."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from wardcast.session import ship_package
from wardcast.sources.folder import Folder


def write_files(chunks_df: DataFrame, output_dir: str) -> int:
    """Write rows of `name` (a relative path) and binary `content` to a directory and return the file count.

    Consecutive rows with the same name are concatenated into one file. Each file is written to a temporary path and
    renamed once complete, overwriting any existing file, so failed or duplicate task attempts are safe.
    """
    ship_package(chunks_df.sparkSession)
    target = Folder(chunks_df.sparkSession, output_dir)
    target.create()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_location(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["content"].to_pylist())
        )
        n_files = 0
        for name, chunks in groupby(rows, itemgetter(0)):
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, buffer_size=1 << 16
            ) as stream:
                for _, content in chunks:
                    stream.write(content)
            if "/" in name:
                file_system.create_dir(f"{root}/{posixpath.dirname(name)}")
            file_system.move(temp_path, f"{root}/{name}")
            n_files += 1
        yield pa.record_batch({"n": [n_files]})

    return (
        chunks_df.select("name", "content")
        .mapInArrow(write_partition, "n bigint")
        .selectExpr("zeroifnull(sum(n))")
        .first()[0]
    )


def open_location(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, since Python workers have no JVM access."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
