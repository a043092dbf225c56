"""Shared Spark helpers for the corpus operators: text kernels, bounded sampling and skew-tolerant joins."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from wardcast.llm.arrays import chunks, to_list_array, release_memory
from wardcast.llm.texts import slice_by_bytes
from wardcast.schema import Schema, to_ddl, quote_identifier
from wardcast.session import use_default_conf, materialize, ship_package, make_work_path
from wardcast.sources.folder import Folder

SLICE_BYTES = 1 << 20
BLOCK_BYTES = 32 << 20
# Parquet cannot store a struct without fields, so an otherwise empty struct gets this placeholder.
_PLACEHOLDER_COLUMN = "no columns"
# Sample fraction, and the minimum sampled count for a hot key. Broadcast hot keys are capped in number and size.
_HOT_SAMPLE, _HOT_FROM = 0.01, 3
_MAX_HOT_KEYS, _MAX_HOT_KEY_BYTES = 100_000, 128
_FILTER_WORDS = 1 << 20


def normalized_text(column: str = "text") -> Column:
    """Normalize a text column for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def with_text_fields(
    docs: DataFrame,
    kernel: Callable[[pa.Array], pa.StructArray],
    fields: Schema,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the fields that a kernel computes from `text`, replacing any columns with the same names.

    Only the text is serialized to Python. The kernel receives about `slice_bytes` of whole texts per call, so its
    memory use depends on that setting and on the longest text, not on the partition size.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(to_ddl(fields))
    def text_fields(strings: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [kernel(chunk) for chunk in slice_by_bytes(strings, slice_bytes)]
        )

    computed = text_fields(normalized_text())
    return docs.withColumns({name: computed[name] for name in fields})


def nest_columns(rows: DataFrame, *exclude: str) -> Column:
    """Nest the caller's columns in a struct named `row` to avoid name collisions with intermediate columns."""
    columns = [
        quote_identifier(name) for name in rows.columns if name.lower() not in exclude
    ]
    return F.struct(*columns or [F.lit(0).alias(_PLACEHOLDER_COLUMN)]).alias("row")


def unnest_columns(rows: DataFrame, added: Iterable[str] = ()) -> DataFrame:
    """Flatten the `row` struct and append the `added` columns, which replace nested columns with the same names."""
    added = list(added)
    names = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in (*added, _PLACEHOLDER_COLUMN)
    )
    return rows.select(*(F.col("row")[name].alias(name) for name in names), *added)


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize rows as Parquet in shared storage. For large rows, this takes far less space than a checkpoint."""
    folder = folder or make_work_path(rows.sparkSession, "rows")
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `stored` for the intermediate tables of a multi-step job, and delete them on exit.

    Inside the context, Spark also cleans up each query's shuffle files as soon as the query finishes.
    """
    folder = Folder(spark, make_work_path(spark, "scratch"))
    try:
        with use_default_conf(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            yield lambda rows: stored(rows, f"{folder.path}/{uuid.uuid4().hex}")
    finally:
        folder.remove()


def find_frequency_threshold(
    rows: DataFrame, frequency_col: str, max_rows: int
) -> float:
    """Return a threshold on a positive column that at most `max_rows` rows reach; infinity if too many tie at the top.

    Uses a log-scale histogram with 16 bins per doubling, so the input rows are neither sorted nor collected.
    """
    histogram = (
        rows.groupBy(F.floor(16 * F.log2(frequency_col)))
        .agg(F.min(frequency_col), F.count("*"))
        .collect()
    )
    threshold = float("inf")
    for _, bin_min, n_rows in sorted(histogram, reverse=True):
        max_rows -= n_rows
        if max_rows < 0:
            break
        threshold = bin_min
    return threshold


def build_hash_filter(
    rows: DataFrame, column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a fixed-size bitmap of a column's 64-bit hashes and return a membership test for use in tasks.

    The test has no false negatives and few false positives.
    """
    by_word = rows.groupBy(
        F.expr(f"shiftright({column}, 6) & {_FILTER_WORDS - 1}").alias("word")
    )
    nonzero_words = by_word.agg(
        F.expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS bits")
    ).toArrow()
    words = np.zeros(_FILTER_WORDS, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    words_bc = rows.sparkSession.sparkContext.broadcast(words)
    return (
        lambda hashes: words_bc.value.take(hashes >> 6 & _FILTER_WORDS - 1)
        >> (hashes & 63)
        & 1
        == 1
    )


def skew_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join materialized rows to a lookup table of any size with one row per key, tolerating key skew.

    Hot keys are detected by sampling `rows`. Their lookup entries are broadcast, and only the other rows are shuffled.
    """
    sample = rows.select(key).sample(_HOT_SAMPLE, seed=0)
    counts = (
        sample.filter(F.octet_length(F.col(key).cast("string")) <= _MAX_HOT_KEY_BYTES)
        .groupBy(key)
        .count()
    )
    top_counts = (
        counts.filter(F.col("count") >= _HOT_FROM)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(materialize(top_counts.select(key)))
    cold_joined = rows.join(hot_keys, key, "left_anti").join(lookup_df, key)
    return cold_joined.unionByName(
        rows.join(F.broadcast(lookup_df.join(hot_keys, key, "left_semi")), key)
    )


def with_joined_sums(rows: DataFrame, keys_col: str, lookup_df: DataFrame) -> DataFrame:
    """Join each row's array of keys to a lookup table of any size and sum the matched values.

    The lookup table's first column is the join key. Each other column is summed and added to the column of the same
    name in `rows`. Only keys and row numbers take part in the lookup. Materializing the rows makes the generated row
    numbers stable, so ids may be null or duplicated.
    """
    key, *value_cols = lookup_df.columns
    rows = stored(rows.withColumn("row_no", F.monotonically_increasing_id()))
    matches = skew_join(
        rows.select("row_no", F.explode(keys_col).alias(key)), lookup_df, key
    )
    sums = matches.groupBy("row_no").agg(
        F.struct(*(F.sum(name).alias(name) for name in value_cols)).alias("found")
    )
    totals = {
        name: F.col(name) + F.zeroifnull(F.col("found")[name]) for name in value_cols
    }
    return (
        rows.drop(keys_col)
        .join(sums, "row_no", "left")
        .withColumns(totals)
        .drop("row_no", "found")
    )


def map_blocks_with_lookup(
    rows: DataFrame,
    get_sizes: Callable[[pa.RecordBatch], np.ndarray],
    get_keys: Callable[[pa.RecordBatch], np.ndarray],
    lookup_df: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply kernel(block, entries) to each block of rows and its matching entries from a lookup table of any size.

    A block is a run of consecutive rows totaling about BLOCK_BYTES, so data skew cannot inflate it. Each block's keys
    are deduplicated and joined to the lookup table's first column. The rows are materialized and bucketed by block, so
    the cogroup shuffles only the lookup results.
    """
    spark = rows.sparkSession
    block_bytes = BLOCK_BYTES
    ship_package(spark)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        n_bytes = 0
        seen_keys = np.zeros(0, np.int64)
        for batch in batches:
            for span in chunks(sizes := get_sizes(batch), block_bytes // 16):
                if n_bytes >= block_bytes:
                    block_id = block_id + 1
                    n_bytes = 0
                    seen_keys = seen_keys[:0]
                new_keys = np.setdiff1d(
                    get_keys(chunk := batch[span]), seen_keys, assume_unique=True
                )
                seen_keys = np.append(seen_keys, new_keys)
                n_bytes = n_bytes + sizes[span].sum()
                tagged = chunk.append_column("block", pa.repeat(block_id, len(chunk)))
                yield tagged.append_column(
                    "wanted",
                    to_list_array(np.zeros_like(new_keys), new_keys, len(chunk)),
                )

    block_schema = (
        StructType([*rows.schema])
        .add("block", LongType())
        .add("wanted", ArrayType(LongType()))
    )
    blocks = _materialize_bucketed(
        rows.mapInArrow(assign_blocks, block_schema), "block"
    )
    key = lookup_df.columns[0]
    requests = blocks.select(
        F.col("block").alias("asking"), F.explode("wanted").alias(key)
    )
    grouped = (
        blocks.drop("wanted")
        .groupBy("block")
        .cogroup(requests.join(lookup_df, key).drop(key).groupBy("asking"))
    )
    return grouped.applyInArrow(
        lambda block, entries: kernel(block.drop_columns("block"), entries), schema
    )


def sample_documents(
    docs: DataFrame, strata: Iterable[DataFrame], max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` doc_ids per stratum by hash, and return their `text` and `stratum` index.

    The documents are scanned once and not shuffled.
    """
    samples = (
        ids.selectExpr("doc_id", f"{index} AS stratum")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
        for index, ids in enumerate(strata)
    )
    return (
        docs.select("doc_id", normalized_text())
        .join(F.broadcast(reduce(DataFrame.union, samples)), "doc_id")
        .drop("doc_id")
    )


def limit_texts(rows: DataFrame, max_documents: int, max_bytes: int) -> DataFrame:
    """Select rows in order of the text hash `draw`, within both limits. Texts must be distinct and are not truncated."""
    rows = materialize(rows.withColumn("draw", F.xxhash64("text")))
    selected = []
    for digest, n_bytes in (
        rows.select("draw", F.octet_length("text"))
        .orderBy("draw")
        .limit(max_documents)
        .collect()
    ):
        if n_bytes <= max_bytes:
            selected.append(digest)
            max_bytes -= n_bytes
    selected = rows.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected, pa.int64())})
    )
    return rows.join(F.broadcast(selected), "draw")


def _materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize rows like `stored`, with one bucket per shuffle partition. The catalog entry is dropped on return."""
    spark = rows.sparkSession
    table_name = f"rows_{uuid.uuid4().hex}"
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(
        n_partitions, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    rows.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, "parquet", path=make_work_path(spark, "rows"), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
