"""Shortest-pack-first histogram packing (Krell et al., 2021).

Lengths are processed in descending order and assigned to the currently shortest packs. Identical packs are stored as
one pattern with a count, so each step places many pieces at once and the plan size depends on the sequence length
rather than the corpus size. Pieces are then joined to their slots by their rank among pieces of the same length.

The base algorithm can leave a lot of padding: about 50% if every piece is just over half a sequence long. The number
of packs is therefore capped by the padding budget. Once the cap is reached, a piece that does not fit the shortest
pack is split to fill it, and the remainder is returned to the histogram.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.frames import nest_columns, stored, unnest_columns
from wardcast.llm.packing import with_rank_by_length
from wardcast.operators.joins import look_up

MAX_PADDING_RATIO = 0.001
_TOKEN_ID_BYTES = 4


class PackPattern(NamedTuple):
    """A run of `count` identical packs of `fill` tokens each, numbered from `first_sequence`. Sorts shortest first."""

    fill: int
    first_sequence: int
    count: int


class PackSlot(NamedTuple):
    """The placement of `count` pieces of length `piece_length`, starting at rank `first_rank`.

    Each piece contributes `length` tokens after skipping its first `skip`. They are placed in consecutive sequences
    starting at `first_sequence`, with `copies` adjacent pieces per sequence starting at `offset`.
    """

    piece_length: int
    first_rank: int
    count: int
    skip: int
    length: int
    copies: int
    first_sequence: int
    offset: int


class PackingPlan(NamedTuple):
    patterns: list[PackPattern]
    slots: list[PackSlot]


class _HistogramBin(NamedTuple):
    """A group of pieces with the same number of tokens left to place. Sorts longest first."""

    minus_length: int
    piece_length: int
    first_rank: int
    count: int


def plan_packs(
    length_counts: Mapping[int, int],
    max_tokens: int,
    max_padding: float | None = MAX_PADDING_RATIO,
) -> PackingPlan:
    """Build a packing plan from a histogram of piece lengths. If `max_padding` is None, pieces are never split.

    Otherwise the padding ratio is at most `max_padding` or, if that is infeasible, the number of sequences is minimal.
    """
    if any(length is None or not 1 <= length <= max_tokens for length in length_counts):
        raise ValueError(f"Every piece must have 1 to {max_tokens} tokens")
    if max_padding is not None and not 0 <= max_padding < 1:
        raise ValueError(f"Padding is a share from 0 to below 1, not {max_padding}")
    min_packs = Fraction(
        sum(length * count for length, count in length_counts.items()), max_tokens
    )
    max_packs = (
        math.inf
        if max_padding is None
        else max(math.ceil(min_packs), min_packs // (1 - Fraction(max_padding)))
    )
    bins = sorted(
        _HistogramBin(-length, length, 0, count)
        for length, count in length_counts.items()
        if count
    )
    patterns, slots, n_packs = [], [], 0
    while bins:
        longest = heapq.heappop(bins)
        length, copies = -longest.minus_length, 1
        if patterns and (
            patterns[0].fill + length <= max_tokens or n_packs == max_packs
        ):
            shortest = heapq.heappop(patterns)
        else:
            # No existing pack has room for this length, so fill each new pack with as many of these pieces as fit.
            copies = min(max_tokens // length, longest.count)
            shortest = PackPattern(
                0, n_packs, min(longest.count // copies, max_packs - n_packs)
            )
            n_packs += shortest.count
        n_packs_used = min(shortest.count, longest.count)
        placed_length = min(length, max_tokens - shortest.fill)
        n_placed = n_packs_used * copies
        skip = longest.piece_length - length
        fill, first_sequence, count = shortest
        slots.append(
            PackSlot(
                longest.piece_length,
                longest.first_rank,
                n_placed,
                skip,
                placed_length,
                copies,
                first_sequence,
                fill,
            )
        )

        heapq.heappush(
            patterns,
            PackPattern(fill + copies * placed_length, first_sequence, n_packs_used),
        )
        if n_packs_used < count:
            heapq.heappush(
                patterns,
                PackPattern(fill, first_sequence + n_packs_used, count - n_packs_used),
            )
        if n_placed < longest.count:
            heapq.heappush(
                bins,
                longest._replace(
                    first_rank=longest.first_rank + n_placed,
                    count=longest.count - n_placed,
                ),
            )
        if placed_length < length:
            heapq.heappush(
                bins,
                longest._replace(minus_length=placed_length - length, count=n_placed),
            )
    return PackingPlan(patterns, slots)


def pack_shortest_first(
    pieces: DataFrame,
    max_tokens: int,
    max_padding: float | None = MAX_PADDING_RATIO,
    tiebreak_cols: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Pack pieces into sequences, adding or replacing `sequence_id` (zero-based) and `offset` (contiguous from 0).

    Expects the output of `tokenize_into_pieces`: rows with a `start` and a `length` of 1 to `max_tokens` tokens. A
    piece that must be split to satisfy `max_padding` becomes several rows, each with its own `start`, `length` and,
    if present, `ids`. Every token is placed exactly once. `tiebreak_cols`, which may contain nulls, order pieces of
    equal length so that the result is independent of partitioning. Duplicate rows get separate slots, other columns
    are preserved, and empty input yields empty output.
    """
    nested_df = stored(
        pieces.select(
            nest_columns(pieces),
            F.col("length").cast("bigint"),
            F.struct(*tiebreak_cols).alias("order"),
        )
    )
    length_counts = dict(
        nested_df.groupBy("length").count().limit(max_tokens + 1).collect()
    )
    slots = np.array(
        plan_packs(length_counts, max_tokens, max_padding).slots, np.int64
    ).reshape(-1, len(PackSlot._fields))
    slotted_df = _join_slots(
        with_rank_by_length(nested_df, length_counts),
        pa.table(list(slots.T), PackSlot._fields),
        length_counts,
    )
    placement_exprs = {
        "start": "row.start + skip",
        "length": "length",
        "sequence_id": "first_sequence + (rank - first_rank) DIV copies",
        "offset": "offset + (rank - first_rank) % copies * length",
    }
    if dict(pieces.dtypes).get("ids") == "binary":
        placement_exprs["ids"] = (
            f"substring(row.ids, int({_TOKEN_ID_BYTES} * skip + 1), int({_TOKEN_ID_BYTES} * length))"
        )
    return unnest_columns(
        slotted_df.withColumns(
            {name: F.expr(expr) for name, expr in placement_exprs.items()}
        ),
        placement_exprs,
    )


def compute_sequence_sizes(packed_df: DataFrame, max_tokens: int) -> DataFrame:
    """Compute `n_tokens` and `n_padding` per sequence, padding to `max_tokens` unless the length is a power of two."""
    sizes_df = packed_df.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"))
    return sizes_df.withColumn(
        "n_padding", F.expr(f"if(bit_count(n_tokens) = 1, 0, {max_tokens} - n_tokens)")
    )


def _join_slots(
    ranked_df: DataFrame, slots: pa.Table, length_counts: Mapping[int, int]
) -> DataFrame:
    """Range-join each piece to the slots whose rank range contains its rank.

    The ranks of each length are bucketed into as many spans as that length has slots. Using the span as a join key
    keeps the number of candidate slots per piece small, regardless of the total number of slots.
    """
    spark, (lengths, n_slots) = ranked_df.sparkSession, np.unique_counts(
        slots["piece_length"].to_numpy()
    )
    span_sizes = (
        np.array([length_counts[length] for length in lengths.tolist()], np.int64)
        // n_slots
        + 1
    )
    span_sizes_df = F.broadcast(
        spark.createDataFrame(
            pa.table({"piece_length": lengths, "span_size": span_sizes})
        )
    )
    slot_spans_df = (
        spark.createDataFrame(slots)
        .join(span_sizes_df, "piece_length")
        .selectExpr(
            *PackSlot._fields,
            "explode(sequence(first_rank DIV span_size, (first_rank + count - 1) DIV span_size)) AS span",
        )
    )
    pieces_df = ranked_df.selectExpr("row", "length AS piece_length", "rank").join(
        span_sizes_df, "piece_length"
    )
    candidates_df = look_up(
        pieces_df.withColumn("span", F.expr("rank DIV span_size")),
        slot_spans_df,
        ["piece_length", "span"],
        "rank",
    )
    return candidates_df.filter("rank >= first_rank AND rank < first_rank + count")
