"""Byte n-gram counts for the byte-level models.

A window packs a byte and its preceding bytes into one integer, with the most recent byte in the lowest bits. A gram is
a window suffix prefixed with a marker bit that encodes its length, so grams of all orders share one table and
gram >> 8 is the context.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.arrays import to_list_array
from wardcast.llm.frames import normalized_text
from wardcast.llm.texts import Texts, slice_by_bytes
from wardcast.session import materialize, ship_package

MAX_ORDER = 6
SLICE_BYTES = 2 << 20


def extract_byte_windows(texts: Texts, order: int) -> np.ndarray:
    """Pack each byte with its `order` preceding bytes. Texts are left-padded with 0xFF, which never occurs in UTF-8."""
    padded = np.pad(texts.data, (7, 1))
    windows = np.ndarray(len(texts.data), ">i8", padded, strides=(1,)).astype(np.int64)
    starts = texts.bounds[:-1]
    lengths = np.diff(texts.bounds)
    for offset in range(order):
        windows[starts[lengths > offset] + offset] |= -1 << 8 * (offset + 1)
    windows &= _order_marker(order) - 1
    return windows


def extract_grams(windows: np.ndarray, order: int) -> np.ndarray:
    """Extract the suffix gram of the given order from each window or longer gram."""
    return windows & _order_marker(order) - 1 | _order_marker(order)


def has_order(grams, order: int):
    """Return a boolean mask of the grams with the given order. Accepts an array or a Column."""
    return (grams >= _order_marker(order)) & (grams < 2 * _order_marker(order))


def grams_with_unknown_context(
    known_contexts: pd.Index,
    windows: np.ndarray,
    bounds: np.ndarray,
    orders: Sequence[int],
) -> pa.ListArray:
    """For each row of windows, return the distinct grams whose context is not in `known_contexts`.

    `known_contexts` must include every suffix of each context, which holds for a set of the most frequent contexts.
    """
    indices = np.arange(len(windows))
    positions = []
    grams = []
    for order in sorted(orders, reverse=True):
        windows = extract_grams(windows, order)
        unknown = np.flatnonzero(known_contexts.get_indexer(windows >> 8) < 0)
        indices = indices[unknown]
        windows = windows[unknown]
        positions.append(indices)
        grams.append(windows)
    gram_ids, grams = pd.factorize(np.concatenate(grams))
    pairs = np.sort(
        np.searchsorted(bounds, np.concatenate(positions), "right") - 1 << 32 | gram_ids
    )
    row_indices, gram_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)
    return to_list_array(row_indices, grams[gram_ids], len(bounds) - 1)


def count_grams(
    labelled_df: DataFrame,
    orders: Sequence[int],
    preprocess: Callable[[pa.Array], Texts] = Texts.of,
) -> DataFrame:
    """Count the grams in `text` per integer `label`, returning each `gram`, its count `n` and its context's `total`.

    The longest windows are pre-aggregated before the shuffle, and shorter grams are rolled up from those counts.
    """
    if not orders or min(orders) < 0 or max(orders) > MAX_ORDER:
        raise ValueError(f"Contexts must be 0 to {MAX_ORDER} bytes long")
    ship_package(labelled_df.sparkSession)

    def count_slice(strings: pa.Array) -> pa.Table:
        return pa.table(
            list(
                np.unique(
                    extract_byte_windows(preprocess(strings), max(orders)),
                    return_counts=True,
                )
            ),
            ["window", "n"],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                for strings in slice_by_bytes(
                    batch["text"].filter(pc.equal(batch["label"], label)),
                    8 * SLICE_BYTES,
                ):
                    counts = pa.concat_tables(
                        map(count_slice, slice_by_bytes(strings, SLICE_BYTES))
                    )
                    counts = counts.group_by("window", use_threads=False).aggregate(
                        [("n", "sum")]
                    )
                    yield from counts.append_column(
                        "label", pa.repeat(label, len(counts))
                    ).to_batches()

    texts_df = labelled_df.select(F.col("label").cast("int"), normalized_text())
    windows_df = texts_df.mapInArrow(
        count_partition, "window bigint, n_sum bigint, label int"
    )
    windows_df = windows_df.groupBy("label", "window").agg(F.sum("n_sum").alias("n"))
    suffix_exprs = ", ".join(
        f"`window` & {_order_marker(order) - 1}L | {_order_marker(order)}L"
        for order in orders
    )
    grams_df = windows_df.selectExpr(
        "label", "n", f"explode(array({suffix_exprs})) AS gram"
    )
    grams_df = grams_df.groupBy("label", "gram").agg(F.sum("n").alias("n"))
    # Each window partition has at most 256 rows, one per possible next byte.
    context_window = Window.partitionBy("label", F.shiftright("gram", 8))
    return materialize(grams_df.withColumn("total", F.sum("n").over(context_window)))


def _order_marker(order: int) -> int:
    return 1 << 8 * (order + 1)
