"""Bin-pack the document pieces of a whole corpus into as few training sequences as possible.

Pieces of equal length are interchangeable, so the packing is solved once, on the length histogram. Each piece is then
assigned a slot by its rank among pieces of the same length. This avoids the waste of packing each shard separately.
"""

import logging
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.arrays import sizes_to_bounds
from wardcast.llm.bin_completion import MAX_STEPS, Run, pack_lengths
from wardcast.llm.frames import nest_columns, stored, unnest_columns

# Ranks are computed in roughly this many similarly sized salt buckets, however skewed the length distribution is.
NUM_SALT_BUCKETS = 16_384

_log = logging.getLogger(__name__)


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    max_steps: int | None = MAX_STEPS,
) -> DataFrame:
    """Add or replace `sequence_id` and `offset` (contiguous from 0) for pieces with a `length` of 1 to `max_tokens`.

    The packing never uses more sequences than best-fit decreasing, and is optimal if bin completion finishes within
    `max_steps` (None for no limit). Otherwise, a warning reports the gap to the lower bound. Every piece is assigned
    in either case. The nullable `keys` break ties between pieces of equal length, so the result does not depend on
    partitioning. Duplicate rows each get their own slot, and empty input gives an empty result.
    """
    sort_key = F.struct(*keys).alias("order")
    df = stored(
        pieces.select(nest_columns(pieces), F.col("length").cast("bigint"), sort_key)
    )
    length_counts = dict(df.groupBy("length").count().limit(max_tokens + 1).collect())
    packing = pack_lengths(length_counts, max_tokens, max_steps)
    if gap := packing.n_bins - packing.lower_bound:
        _log.warning(
            "The search ended with %d sequences, %d more than its lower bound",
            packing.n_bins,
            gap,
        )
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(packing.runs))
    packed_df = (
        with_rank_by_length(df, length_counts)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    packed_df = packed_df.selectExpr(
        "row",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )
    return unnest_columns(packed_df, ["sequence_id", "offset"])


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: its `ids` and its pieces' `doc_ids`, `starts` and `offsets`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "ids"))
    ).alias("parts")
    # Repartition first: partial aggregation would not reduce the shuffle and would sort all token ids an extra time.
    return (
        packed_df.repartition("sequence_id").groupBy("sequence_id").agg(parts)
    ).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (ids, more) -> ids || more) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.start AS starts",
        "parts.offset AS offsets",
    )


def with_rank_by_length(df: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Add a 0-based `rank` within each length. Each length gets salt buckets (`lane`) in proportion to its row count."""
    lengths, counts = np.array(list(length_counts.items()), np.int64).reshape(-1, 2).T
    buckets_per_length = pa.table(
        {
            "length": lengths,
            "n_lanes": counts * NUM_SALT_BUCKETS // max(counts.sum(), 1) + 1,
        }
    )
    df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(buckets_per_length)), "length"
    )
    df = df.withColumn("lane", F.pmod(F.xxhash64("order"), "n_lanes"))
    bucket_sizes = (
        df.groupBy("length", "lane")
        .count()
        .toArrow()
        .sort_by([("length", "ascending"), ("lane", "ascending")])
    )
    bucket_lengths = bucket_sizes["length"].to_numpy()
    cumulative_counts = sizes_to_bounds(bucket_sizes["count"].to_numpy())
    rank_offsets = pa.array(
        cumulative_counts[:-1]
        - cumulative_counts[np.searchsorted(bucket_lengths, bucket_lengths)]
    )
    offsets_df = df.sparkSession.createDataFrame(
        bucket_sizes.drop_columns("count").append_column("before", rank_offsets)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("order")
    )
    return df.join(F.broadcast(offsets_df), ["length", "lane"]).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )


def _build_slot_table(runs: list[Run]) -> pa.Table:
    """Build one row per length in each run of identical sequences, with its rank range and first slot position."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, n_sequences in runs:
        offset = 0
        for length, copies in pattern:
            slots.append(
                (
                    length,
                    copies,
                    next_rank[length],
                    next_rank[length] + copies * n_sequences,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * n_sequences
            offset += copies * length
        sequence_id += n_sequences
    column_names = [
        "length",
        "copies",
        "first_rank",
        "end_rank",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(column_names)).T), column_names
    )
