"""A bit-level language model based on online logistic context mixing (Mahoney, 2005).

Text is normalized by lowercasing A-Z, collapsing whitespace to single spaces and appending a newline. Each bit is

1. predicted by one counter per context order, keyed by the context and the preceding bits of the current byte;
2. mixed in the logistic domain, using weights gated on the bit's position in its byte and word;
3. calibrated by an adaptive probability map for that bit, which learns a correction for each confidence level.

Counters and initial weights are fitted on all training texts. The weights and the map are then updated online while a
text is coded. This state is reset for every text, so a row's score is independent of all other rows.

The counters grow with the corpus, so they are kept in a DataFrame. The most frequent contexts (the hot keys) are
broadcast as a hash table, and the rest are joined to blocks of texts. Scores do not depend on the broadcast threshold.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import (
    chunks,
    distinct,
    hash_slots,
    release_memory,
    to_struct_array,
)
from wardcast.llm.byte_grams import (
    count_grams,
    extract_grams,
    has_order,
    extract_byte_windows,
)
from wardcast.llm.frames import (
    SLICE_BYTES,
    nest_columns,
    find_frequency_threshold,
    map_blocks_with_lookup,
    stored,
    normalized_text,
    unnest_columns,
    with_text_fields,
)
from wardcast.llm.texts import Texts, normalize_whitespace
from wardcast.schema import to_ddl

SCORE_FIELDS = {
    "n_bytes": "bigint",
    "code_bits": "double",
    "bits_per_byte": "double",
    "score": "double",
}

# Online learning: the number of bytes coded between updates, and the learning rates.
STEP_BYTES = 128
MIXER_RATE = 0.002
MAP_RATE = 0.004
# Number of in-word positions for the gate, and of confidence buckets (one logit wide) for the adaptive map.
WORD_POSITIONS = 6
CONFIDENCE_LEVELS = 12
# Logits are quantized to int8 with this many steps per unit.
LOGIT_STEPS = 12
MAX_LOGIT = 30

_PRIOR_COUNT = 0.4
_TEXT_BATCH_SIZE = 32
# Each task caches predictions for about 2 ** _KEPT_BITS windows.
_KEPT_BITS = 20
# Sentinel logit for a counter with no observations.
_UNKNOWN_LOGIT = -128
# Approximate memory cost of predicting one training window, in equivalent bytes of text.
_WINDOW_BYTES = 128
# Lookup table of the number of leading zero bits in each byte value.
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


class _GramLogitTable:
    """A hash table mapping sorted, observed n-grams to their eight per-bit logits, packed into one int64."""

    def __init__(self, grams: np.ndarray, logits: np.ndarray):
        self.grams, self.logits = pd.Index(grams), logits

    def look_up(self, grams: np.ndarray, logits: np.ndarray) -> None:
        """Overwrite `logits` in place for the bits whose contexts are known.

        An unseen n-gram uses the counters of its nearest neighbour, up to the first bit where the two differ.
        """
        if self.grams.empty:
            return
        known_grams = self.grams.to_numpy()
        indices = self.grams.get_indexer(grams)
        unseen = np.flatnonzero(indices < 0)
        insert_positions = np.searchsorted(known_grams, grams[unseen])
        neighbours = np.stack([insert_positions - 1, insert_positions]).clip(
            0, len(known_grams) - 1
        )
        xor_distances = known_grams[neighbours] ^ grams[unseen]
        indices[unseen], min_distance = np.choose(
            xor_distances.argmin(axis=0), neighbours
        ), xor_distances.min(axis=0)
        matched = self.logits.take(indices).view(np.int8).reshape(-1, 8)
        bits_to_mismatch = np.where(
            min_distance < 256, _LEADING_ZEROS[min_distance & 255], -1
        )[:, None] - np.arange(8)
        matched[unseen] = np.select(
            [bits_to_mismatch > 0, bits_to_mismatch == 0],
            [matched[unseen], -matched[unseen]],
            _UNKNOWN_LOGIT,
        )
        np.putmask(logits, matched != _UNKNOWN_LOGIT, matched)


class BitPredictors:
    """Per-bit counters for a set of contexts, built from each context's complete next-byte counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, orders: Sequence[int]):
        self.orders = sorted(orders)
        self.contexts = pd.Index(np.unique(grams >> 8))
        self._all, self._left_out = (
            _GramLogitTable(*_compute_packed_logits(grams, counts, leave_out))
            for leave_out in (False, True)
        )
        # Fast path: one probe of this table resolves most windows. On a collision, the more frequent context wins.
        grams_by_count = grams[np.argsort(counts)]
        longest_contexts = (
            grams_by_count[has_order(grams_by_count, self.orders[-1])] >> 8
        )
        self._slot_bits = len(grams).bit_length() + 1
        self._surely_held = np.zeros(1 << self._slot_bits, np.int64)
        self._surely_held[hash_slots(longest_contexts, self._slot_bits)] = (
            longest_contexts
        )

    def joined_with(
        self, contexts: pa.Table, leave_out: bool = False
    ) -> _GramLogitTable:
        """Merge the local counters with `contexts`, whose `followers` column lists each n-gram and its count."""
        grams, logits = _compute_packed_logits(
            *pc.list_flatten(contexts["followers"]).to_numpy().reshape(-1, 2).T,
            leave_out,
        )
        local_table = self._left_out if leave_out else self._all
        insert_positions = local_table.grams.to_numpy().searchsorted(grams)
        return _GramLogitTable(
            np.insert(local_table.grams.to_numpy(), insert_positions, grams),
            np.insert(local_table.logits, insert_positions, logits),
        )

    def missing(self, windows: np.ndarray) -> np.ndarray:
        """Return the distinct contexts of `windows` not stored locally. A stored context's suffixes are stored too."""
        longest_contexts = extract_grams(windows, self.orders[-1]) >> 8
        missing_contexts = []
        windows = windows[
            self._surely_held.take(hash_slots(longest_contexts, self._slot_bits))
            != longest_contexts
        ]
        for order in reversed(self.orders):
            windows = pd.unique(extract_grams(windows, order) & ~255)
            windows = windows[self.contexts.get_indexer(windows >> 8) < 0]
            missing_contexts.append(windows >> 8)
        return np.concatenate(missing_contexts)

    def predict(
        self,
        windows: np.ndarray,
        leave_out: bool = False,
        joined: _GramLogitTable | None = None,
    ) -> np.ndarray:
        """Return the logits of the observed bits of each window's last byte, indexed by order, window and bit.

        If given, `joined` replaces the local counters. An unseen context backs off to the next lower order.
        With `leave_out`, each training window's own occurrence is excluded from the counts (leave-one-out).
        """
        table = joined or (self._left_out if leave_out else self._all)
        # Predict once per distinct n-gram, from the lowest order to the highest.
        levels, grams = [], windows
        for order in reversed(self.orders):
            grams, inverse = (
                distinct(extract_grams(grams, order))
                if levels
                else (
                    extract_grams(grams, order),
                    np.arange(len(grams)),
                )
            )
            levels.append((grams, inverse))
        logits = np.zeros((1, len(grams), 8), np.int8)
        for grams, inverse in reversed(levels):
            logits = np.concatenate([logits, logits[-1:]])
            table.look_up(grams, logits[-1])
            logits = logits.take(inverse, axis=1)
        return logits[1:]


@dataclass(frozen=True)
class MixingModel:
    """Broadcast predictors and initial mixer weights, indexed by order, position in the word and bit.

    `rare` has one row of `followers` per `context` that is not broadcast, or is None if all contexts are broadcast.
    """

    predictors: Broadcast
    weights: np.ndarray
    rare: DataFrame | None = None

    def code_lengths(
        self, texts: Texts, predictions: "_Predictions | None" = None
    ) -> np.ndarray:
        """Return each text's code length in bits, using the block's predictions. Texts are batched by length."""
        if self.rare is not None and predictions is None:
            raise ValueError(
                "Part of this model is a table, which score_texts joins to the texts"
            )
        predictions = predictions or _Predictions(
            self.predictors.value, len(texts.data)
        )
        rows = predictions.rows_of(texts)
        longest_first = np.argsort(-np.diff(texts.bounds), kind="stable")
        nats = np.zeros(len(longest_first))
        for batch_start in range(0, len(longest_first), _TEXT_BATCH_SIZE):
            batch = longest_first[batch_start : batch_start + _TEXT_BATCH_SIZE]
            coder = _BatchCoder(self.weights, len(batch))
            positions = texts.bounds[batch, None] + np.arange(STEP_BYTES)
            ends = texts.bounds[batch + 1, None]
            while n_active := np.count_nonzero(positions[:, :1] < ends):
                positions = positions[:n_active]
                ends = ends[:n_active]
                valid_mask = positions < ends
                step_rows = (rows.take(positions, mode="clip") * valid_mask).astype(
                    np.intp
                )
                logits = predictions.logits.take(step_rows, axis=0).view(np.int8)
                gates = predictions.gates.take(step_rows)
                nats[batch[:n_active]] += coder.code(logits, gates, valid_mask)
                positions += STEP_BYTES
        return nats / math.log(2)


class _Predictions:
    """A cache of `logits` and `gates` by window, so that frequent windows are predicted only once per block.

    Row 0 has zero logits and pads the last step of a text. The other rows are indexed by a hash table. A window is not
    cached if its slot is occupied or the cache is full, and is recomputed the next time it is requested.
    """

    def __init__(
        self,
        predictors: BitPredictors,
        n_bytes: int,
        joined: _GramLogitTable | None = None,
    ):
        self._predictors = predictors
        self._joined = joined
        self._bits = min(n_bytes.bit_length() + 1, _KEPT_BITS)
        self._row_in_slot = np.zeros(1 << self._bits, np.int32)
        self._windows = np.full(1, -1)
        self._n_kept = 1
        # Store each window's logits contiguously, so that fetching them costs a single CPU cache miss.
        self.logits = np.zeros((1, len(predictors.orders)), np.int64)
        self.gates = np.zeros(1, np.int8)

    def rows_of(self, texts: Texts) -> np.ndarray:
        """Return the row index of each byte's window. The indices are only valid until the next call."""
        windows = extract_byte_windows(texts, self._predictors.orders[-1])
        rows = self._row_in_slot.take(hash_slots(windows, self._bits))
        cache_misses = np.flatnonzero(self._windows[rows] != windows)
        new_windows, inverse = distinct(windows[cache_misses])
        # Insert the most frequent windows first for better CPU cache locality.
        order = np.argsort(
            -np.bincount(inverse).clip(0, 1000).astype(np.int16), kind="stable"
        )
        new_rows = np.empty_like(order)
        new_rows[order] = self._add(new_windows[order])
        rows[cache_misses] = new_rows[inverse]
        return rows

    def _add(self, windows: np.ndarray) -> np.ndarray:
        """Append rows for new windows and return their indices. If several hash to a free slot, the first wins."""
        start = self._n_kept
        end = self._n_kept + len(windows)
        logits = (
            self._predictors.predict(windows, joined=self._joined)
            .view(np.int64)[..., 0]
            .T
        )
        for column, values in (
            (self._windows, windows),
            (self.logits, logits),
            (self.gates, positions_in_word(windows)),
        ):
            column.resize((end, *column.shape[1:]), refcheck=False)
            column[start:] = values
        if start < len(self._row_in_slot):
            slots = hash_slots(windows, self._bits)
            insertable = np.flatnonzero(self._row_in_slot[slots] == 0)[::-1]
            self._row_in_slot[slots[insertable]], self._n_kept = start + insertable, end
        return np.arange(start, end)


class _BatchCoder:
    """Mixer weights and adaptive maps for a batch of texts. All logits refer to the observed bit values.

    Every stage is an odd function of the logits, so the opposite bit gets the negated logit and the probabilities sum
    to 1. Each map therefore stores every confidence level twice, with opposite corrections, around a neutral entry.
    """

    def __init__(self, weights: np.ndarray, n_texts: int):
        weights_by_gate = (
            weights.swapaxes(0, 1).reshape(WORD_POSITIONS, -1) / LOGIT_STEPS
        )
        self.weights = np.tile(weights_by_gate.astype(np.float32), (n_texts, 1, 1))
        self.corrections = np.zeros(
            (n_texts * 8, 2 * CONFIDENCE_LEVELS + 1), np.float32
        )
        center_indices = np.arange(
            CONFIDENCE_LEVELS,
            self.corrections.size,
            self.corrections.shape[1],
            np.int16,
        )
        self._middles = center_indices.reshape(n_texts, 1, 8).repeat(STEP_BYTES, axis=1)
        # These matrices sum over the orders of each bit, and backpropagate each bit's error to its orders.
        self._to_bits = np.tile(np.eye(8, dtype=np.float32), (len(weights), 1))
        self._to_orders = MIXER_RATE / LOGIT_STEPS**2 * self._to_bits.T.copy()

    def code(
        self, logits: np.ndarray, gates: np.ndarray, valid_mask: np.ndarray
    ) -> np.ndarray:
        """Return one step's loss in nats for the first `len(logits)` texts, computed before the online update.

        Arguments are indexed by text and byte. Each byte has eight logits per order, grouped by order.
        """
        n_texts = len(logits)
        inputs = logits.astype(np.float32)
        weights = self.weights[:n_texts]
        corrections = self.corrections[: n_texts * 8]
        gate_one_hot = (
            gates[:, None] == np.arange(WORD_POSITIONS, dtype=np.int8)[:, None]
        ).astype(np.float32)
        weighted = gate_one_hot.mT @ weights
        weighted *= inputs
        mixed = (weighted @ self._to_bits).clip(-MAX_LOGIT, MAX_LOGIT)

        level = mixed.astype(np.int8).clip(
            np.int8(1 - CONFIDENCE_LEVELS), np.int8(CONFIDENCE_LEVELS - 1)
        )
        level += (mixed > 0).view(np.int8) - (mixed < 0).view(np.int8)
        map_indices = (level + self._middles[:n_texts]).astype(np.intp)
        mixed += corrections.take(map_indices, mode="wrap")
        odds_against = np.exp(np.negative(mixed, out=mixed), out=mixed)
        inverse_probability = odds_against + 1
        error = np.divide(odds_against, inverse_probability, out=odds_against)
        loss = valid_mask[:, None].astype(np.float32) @ np.log(
            inverse_probability, out=inverse_probability
        )

        map_gradient = np.zeros_like(corrections)
        np.add.at(map_gradient.ravel(), map_indices.ravel(), error.ravel())
        corrections += MAP_RATE * (map_gradient - map_gradient[:, ::-1])
        inputs *= np.matmul(error, self._to_orders, out=weighted)
        weights += gate_one_hot @ inputs
        return loss.sum(axis=(1, 2))


def fit_mixing_model(
    docs: DataFrame,
    orders: Sequence[int] = (1, 2, 3, 5),
    max_entries: int = 500_000,
    n_passes: int = 3,
) -> MixingModel:
    """Fit the model on the full `text` of every row. Nulls are treated as empty, and rows are not deduplicated.

    No counts are pruned. At most `max_entries` (context, byte) pairs are broadcast, and the rest are joined.
    The initial weights are fitted with `n_passes` Newton steps on the leave-one-out predictions of all training
    windows. A model fitted on an empty DataFrame assigns eight bits to every byte.
    """
    counts = count_grams(
        docs.select(F.lit(0).alias("label"), "text"),
        orders,
        to_newline_terminated_texts,
    )
    is_frequent = F.col("total") >= find_frequency_threshold(
        counts, "total", max_entries
    )
    frequent_grams = counts.where(is_frequent).select("gram", "n").toArrow()
    rare = (
        None
        if counts.where(~is_frequent).isEmpty()
        else _group_by_context(counts.where(~is_frequent))
    )
    predictors = BitPredictors(
        frequent_grams["gram"].to_numpy(), frequent_grams["n"].to_numpy(), orders
    )
    uniform_weights = np.full((len(orders), WORD_POSITIONS, 8), 1 / len(orders))
    model = MixingModel(
        docs.sparkSession.sparkContext.broadcast(predictors), uniform_weights
    )
    windows = counts.where(has_order(F.col("gram"), max(orders))).select("gram", "n")
    windows = _with_leave_one_out_logits(windows, model.predictors, rare)
    for _ in range(n_passes):
        model = MixingModel(
            model.predictors, model.weights + _newton_step(windows, model.weights)
        )
    return replace(model, rare=rare)


def score_texts(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Add or replace `n_bytes`, `code_bits`, `bits_per_byte` and `score`, the log10 probability of the whole text.

    Texts are never shuffled, but are materialized once if the model has rare contexts to join. A null or blank text
    is scored as just the terminating newline. Identical texts get identical scores, duplicate rows are preserved,
    and empty input gives empty output.
    """
    broadcast_model = replace(model, rare=None)

    def score_strings(
        strings: pa.Array, predictions: _Predictions | None = None
    ) -> pa.StructArray:
        texts = to_newline_terminated_texts(strings)
        bits = broadcast_model.code_lengths(texts, predictions)
        n_bytes = np.diff(texts.bounds)
        return to_struct_array(
            n_bytes=n_bytes,
            code_bits=bits,
            bits_per_byte=bits / n_bytes,
            score=-bits * math.log10(2),
        )

    if model.rare is None:
        return with_text_fields(docs, score_strings, SCORE_FIELDS, SLICE_BYTES)

    def estimate_row_sizes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return pc.binary_length(rows["text"]).to_numpy() + _WINDOW_BYTES

    def find_missing_contexts(rows: pa.RecordBatch) -> np.ndarray:
        predictors = broadcast_model.predictors.value
        return predictors.missing(
            extract_byte_windows(
                to_newline_terminated_texts(rows["text"]), predictors.orders[-1]
            )
        )

    def score_block(block: pa.Table, contexts: pa.Table) -> pa.Table:
        release_memory()
        predictors = broadcast_model.predictors.value
        predictions = _Predictions(
            predictors, block["text"].nbytes, predictors.joined_with(contexts)
        )
        # Sort by length so that texts of similar length are batched together.
        block, order = block.combine_chunks(), np.argsort(estimate_row_sizes(block))
        text_chunks = (
            block["text"].take(order[chunk])
            for chunk in chunks(estimate_row_sizes(block)[order], SLICE_BYTES)
        )
        scores = pa.concat_arrays(
            [
                score_strings(chunk.combine_chunks(), predictions)
                for chunk in text_chunks
            ]
        )
        return block.append_column("scores", scores.take(np.argsort(order)))

    # To avoid sending each text twice, carry the original only when it differs from the normalized text.
    original_text = F.when(
        ~F.col("text").eqNullSafe(normalized_text()), F.struct("text")
    ).alias("given")
    rows = docs.select(nest_columns(docs, "text"), normalized_text(), original_text)
    schema = rows.selectExpr(
        "*", f"cast(NULL AS struct<{to_ddl(SCORE_FIELDS)}>) AS scores"
    ).schema.toNullable()
    scored = map_blocks_with_lookup(
        rows, estimate_row_sizes, find_missing_contexts, model.rare, score_block, schema
    )
    return unnest_columns(
        scored.selectExpr(
            "row", "if(given IS NULL, text, given.text) AS text", "scores.*"
        ),
        ["text", *SCORE_FIELDS],
    )


def to_newline_terminated_texts(strings: pa.Array) -> Texts:
    texts = normalize_whitespace(pc.ascii_lower(strings))
    return Texts(
        np.insert(texts.data, texts.bounds[1:], ord("\n")),
        texts.bounds + np.arange(len(texts.bounds)),
    )


def positions_in_word(windows: np.ndarray) -> np.ndarray:
    """Return the offset of each window's last byte within its word, capped at `WORD_POSITIONS - 1`."""
    positions = np.full(len(windows), WORD_POSITIONS - 1)
    for position in range(WORD_POSITIONS - 2, -1, -1):
        preceding_byte = windows >> 8 * (position + 1) & 255
        positions[(preceding_byte == ord(" ")) | (preceding_byte == 0xFF)] = position
    return positions


def _compute_packed_logits(
    grams: np.ndarray, counts: np.ndarray, leave_out: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted n-grams and their packed logits, optionally leave-one-out. Needs complete counts per context."""
    sort_order = np.argsort(grams)
    grams, counts = grams[sort_order], counts[sort_order]

    def sum_counts_by_prefix(n_bits: int) -> np.ndarray:
        group_ids = np.cumsum(np.diff(grams >> 8 - n_bits, prepend=0) != 0)
        return np.bincount(group_ids, counts)[group_ids]

    logits = np.empty((len(grams), 8), np.int8)
    total = sum_counts_by_prefix(0)
    for bit in range(8):
        n_matching = sum_counts_by_prefix(bit + 1)
        logit = np.rint(
            LOGIT_STEPS
            * np.log(
                (n_matching - leave_out + _PRIOR_COUNT)
                / (total - n_matching + _PRIOR_COUNT)
            )
        )
        logits[:, bit], total = (
            np.where(total > leave_out, logit.clip(-127, 127), _UNKNOWN_LOGIT),
            n_matching,
        )
    return grams, logits.view(np.int64)[:, 0]


def _group_by_context(counts: DataFrame) -> DataFrame:
    # collect_list is bounded here: a context has at most 256 distinct next bytes.
    contexts = counts.groupBy(F.shiftright("gram", 8).alias("context"))
    return stored(
        contexts.agg(F.flatten(F.collect_list(F.array("gram", "n"))).alias("followers"))
    )


def _with_leave_one_out_logits(
    windows: DataFrame, predictors: Broadcast, rare: DataFrame | None
) -> DataFrame:
    """Return each training window's `gate`, count `n` and leave-one-out `logits` (one packed bigint per order)."""

    def predict_block(
        block: pa.Table | pa.RecordBatch, contexts: pa.Table | None = None
    ) -> pa.RecordBatch:
        grams = block["gram"].to_numpy()
        joined = (
            None
            if contexts is None
            else predictors.value.joined_with(contexts, leave_out=True)
        )
        packed = (
            predictors.value.predict(grams, leave_out=True, joined=joined)
            .view(np.int64)[..., 0]
            .T
        )
        logits = pa.ListArray.from_arrays(
            np.arange(len(grams) + 1, dtype=np.int32) * packed.shape[1], packed.ravel()
        )
        return pa.record_batch(
            {
                "gate": positions_in_word(grams),
                "n": block["n"].to_numpy(),
                "logits": logits,
            }
        )

    schema = "gate bigint, n bigint, logits array<bigint>"
    if rare is None:
        return stored(
            windows.mapInArrow(lambda batches: map(predict_block, batches), schema)
        )
    predicted = map_blocks_with_lookup(
        windows,
        lambda block: np.full(len(block), _WINDOW_BYTES),
        lambda block: predictors.value.missing(block["gram"].to_numpy()),
        rare,
        lambda block, contexts: pa.table(predict_block(block, contexts)),
        schema,
    )
    return stored(predicted)


def _newton_step(windows: DataFrame, all_weights: np.ndarray) -> np.ndarray:
    """Compute a damped Newton step for every weight set. Each task emits a partial Hessian and gradient per set."""
    n_orders = len(all_weights)
    shape = (WORD_POSITIONS, 8, n_orders + 1, n_orders)

    def accumulate_derivatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            gates = batch["gate"].to_numpy()
            counts = batch["n"].to_numpy()
            logits = (
                batch["logits"]
                .flatten()
                .to_numpy()
                .view(np.int8)
                .reshape(-1, n_orders, 8)
                .swapaxes(0, 1)
            )
            for gate, weights in enumerate(all_weights.transpose(1, 2, 0)):
                inputs = np.ascontiguousarray(logits[:, gates == gate].T) / LOGIT_STEPS
                n = counts[gates == gate, None]
                error = 1 / (
                    1
                    + np.exp((inputs @ weights[:, :, None]).clip(-MAX_LOGIT, MAX_LOGIT))
                )
                sums[gate] += (
                    np.concatenate(
                        [n * error * (1 - error) * inputs, n * error], axis=2
                    ).mT
                    @ inputs
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    totals = np.zeros(shape)
    for cell, value in (
        windows.mapInArrow(accumulate_derivatives, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    ):
        totals.flat[cell] = value
    step = np.linalg.solve(
        totals[:, :, :-1] + 10 * np.eye(n_orders), totals[:, :, -1, :, None]
    )[..., 0]
    step /= np.maximum(1, np.linalg.norm(step, axis=2, keepdims=True))
    # Round away floating-point noise caused by the order in which partial sums are added.
    return step.transpose(2, 0, 1).round(6)
