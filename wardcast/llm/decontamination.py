"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

Texts are compared as lowercased words without punctuation. Items are bucketed by length, and each document is scanned
with a sliding window of each size. Hash collisions between the CGK embeddings of windows and items produce candidates,
which are verified by the exact edit distance between the whole item and the text around the window.

A window is embedded only if it shares enough bigrams with the indexed items to possibly match. This prefilter skips
most of the work with no false negatives. The index of a small benchmark is broadcast, so documents are never shuffled.

A large benchmark is kept as a DataFrame. A join counts the word n-grams that each text shares with each item to find
the few candidate items per text. Tasks then index only those candidates, for a small group of texts at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import (
    sizes_to_bounds,
    chunks,
    find_key_ranges,
    to_list_array,
    bounds_to_row_indices,
    concat_ranges,
    splitmix64,
    to_struct_array,
)
from wardcast.llm.cgk import PADDING, WalkHashes, find_closest_passage
from wardcast.llm.frames import (
    nest_columns,
    build_hash_filter,
    stored,
    normalized_text,
    unnest_columns,
    with_text_fields,
)
from wardcast.llm.texts import WordSpans, extract_alphanumeric_words, slice_by_bytes
from wardcast.operators.joins import look_up
from wardcast.session import materialize

MATCHES_TYPE = "array<struct<edits: int, item_id: bigint, start: bigint, end: bigint>>"
# With a larger index, the bigram prefilter produces too many false positives.
MAX_BLOCK_BYTES = 256 << 10
# Longer items are indexed in equal parts. If an item is within the edit threshold, so is at least one of its parts.
MAX_PART_WORDS = 64
# Window sizes grow by 25%. Each part is assigned the largest size that does not exceed its length.
WINDOW_SIZES = np.unique(
    (1.25 ** np.arange(math.log(MAX_PART_WORDS, 1.25))).astype(np.int64)
)

_MAX_NGRAM_WORDS = 3
_PAIRS_PER_GROUP = 200
_MAX_BROADCAST_KEYS = 2_000_000
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class MatchRules:
    """A passage matches an item of n words if their word-level edit distance is at most `max_edit_share` * n.

    Exact matches are always found. `recall` is the fraction found among items with the maximum number of edits at
    random positions.
    """

    max_edit_share: float = 0.25
    recall: float = 0.99
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.max_edit_share < 1:
            raise ValueError("max_edit_share must be at least 0 and below 1")

    def max_edits(self, n_words: np.ndarray) -> np.ndarray:
        return np.floor(n_words * self.max_edit_share + 1e-9).astype(np.int64)


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Add or replace `matches`: the `edits`, `item_id`, `start` and `end` of each item found in `text`, closest first.

    `benchmark` has columns `item_id` and `text`. `start` and `end` are the code point offsets of the item's closest
    passage, with ties going to the earliest. Texts are not truncated. Documents and items that are null or have no
    words never match. A null `item_id` is reported as null. Items are deduplicated, duplicate documents are preserved,
    and there are no matches if either input is empty. Each index is limited to roughly `max_block_bytes` of text, and
    a larger benchmark is joined instead of broadcast. The number of document scans does not grow with benchmark size.
    """
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), normalized_text())
        .filter("text <> ''")
        .distinct()
    )
    rows = docs.select(nest_columns(docs), "text")
    if (
        benchmark.select(
            F.zeroifnull(F.sum(F.octet_length(normalized_text())))
        ).first()[0]
        <= max_block_bytes
    ):
        broadcast_index = rows.sparkSession.sparkContext.broadcast(
            ItemIndex(items.toArrow(), rules)
        )
        rows = with_text_fields(
            rows,
            lambda strings: broadcast_index.value.find(strings),
            {"matches": MATCHES_TYPE},
            _SLICE_BYTES,
        )
    else:
        matches_by_digest = _find_matches_by_join(
            docs.select(normalized_text()), items, rules, max_block_bytes
        )
        rows = look_up(
            rows.select("row", _text_digest()),
            matches_by_digest,
            ["digest"],
            "to_json(row)",
            how="left",
        )
        rows = rows.withColumn("matches", F.coalesce("matches", F.array()))
    return unnest_columns(
        rows.withColumn("matches", F.sort_array("matches")), ["matches"]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows whose text matches no benchmark item, preserving all columns."""
    matched = with_benchmark_matches(
        docs.select(nest_columns(docs), "text"), benchmark, rules
    )
    return unnest_columns(matched.filter("size(matches) = 0"))


class ItemIndex:
    """An index over one block of benchmark items, with hash tables for each window size."""

    def __init__(self, items: pa.Table, rules: MatchRules):
        words = extract_alphanumeric_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.hashes = words.hashes
        self.bounds = words.bounds
        self.lengths = np.diff(words.bounds)
        self.max_edits = rules.max_edits(self.lengths)
        n_parts = -(-self.lengths // MAX_PART_WORDS)
        item_idx = bounds_to_row_indices(sizes_to_bounds(n_parts))
        offset = (
            concat_ranges(np.zeros_like(n_parts), n_parts)
            * self.lengths[item_idx]
            // n_parts[item_idx]
        )
        starts = words.bounds[item_idx] + offset
        lengths = np.diff(starts, append=len(words))
        size_buckets = np.searchsorted(WINDOW_SIZES, lengths, "right") - 1
        self.tables = {
            int(bucket): _SizeTables.build(
                words,
                starts[size_buckets == bucket],
                lengths[size_buckets == bucket],
                int(WINDOW_SIZES[bucket]),
                rules,
            )
            for bucket in np.unique(size_buckets)
        }
        # For each hashed bigram, a bitmask of the window sizes whose parts contain it.
        self.sizes_with_pair = np.zeros(1 << (16 * len(words)).bit_length(), np.uint32)
        np.bitwise_or.at(
            self.sizes_with_pair,
            self._pair_slots(words),
            1 << size_buckets.astype(np.uint32).repeat(lengths),
        )

    def find(self, strings: pa.Array) -> pa.StructArray:
        words = extract_alphanumeric_words(strings)
        best_matches = {}
        for item_idx, start, end in self._regions(words):
            pattern = self.hashes[
                self.bounds[item_idx] : self.bounds[item_idx + 1]
            ].tolist()
            if passage := find_closest_passage(
                pattern, words.hashes[start:end].tolist(), self.max_edits[item_idx]
            ):
                match, key = (passage[0], start + passage[1], start + passage[2]), (
                    words.text[start],
                    item_idx,
                )
                best_matches[key] = min(match, best_matches.get(key, match))
        match_rows = np.array(
            [key + match for key, match in sorted(best_matches.items())], np.int64
        )
        text_idx, item_idx, edits, start_word, end_word = match_rows.reshape(-1, 5).T
        start, end = words.texts.char_offsets(
            text_idx, np.stack([words.starts[start_word], words.ends[end_word - 1]])
        )
        matches = to_struct_array(
            edits=edits.astype(np.int32),
            item_id=self.item_ids.take(item_idx),
            start=start,
            end=end,
        )
        return to_struct_array(matches=to_list_array(text_idx, matches, len(strings)))

    def _regions(self, words: WordSpans) -> Iterator[tuple[int, int, int]]:
        """Return the (item, start, end) word ranges to verify for hash collisions, merging overlapping ranges."""
        size_masks = self.sizes_with_pair[self._pair_slots(words)]
        stride = len(words) + 1
        hits = [np.empty((2, 0), np.int64)]
        for bucket, tables in self.tables.items():
            hits.extend(
                tables.collisions(words, np.flatnonzero(size_masks & 1 << bucket != 0))
            )
        window_start, part_start = np.hstack(hits)
        item_idx = np.searchsorted(self.bounds, part_start, "right") - 1
        text_idx = words.text[window_start]
        item_start = window_start - (part_start - self.bounds[item_idx])
        margin = self.max_edits[item_idx]
        start = np.maximum(item_start - margin, words.bounds[text_idx])
        end = np.minimum(
            item_start + self.lengths[item_idx] + margin, words.bounds[text_idx + 1]
        )
        start = np.sort(item_idx * stride + start)
        end = np.sort(item_idx * stride + end)
        gaps = np.flatnonzero(start[1:] >= end[:-1])
        start = np.append(start[:1], start[gaps + 1])
        end = np.append(end[gaps], end[-1:])
        return zip(
            (start // stride).tolist(),
            (start % stride).tolist(),
            (end % stride).tolist(),
        )

    def _pair_slots(self, words: WordSpans) -> np.ndarray:
        return (
            splitmix64(words.hashes + 3 * np.roll(words.hashes, -1))
            & len(self.sizes_with_pair) - 1
        ).view(np.int64)


@dataclass(frozen=True)
class _SizeTables:
    """Sorted hash keys for the parts of one window size, each mapped to the index of its part's first word.

    An edit changes at most two bigrams, so a match retains at least `min_pairs` of a part's bigrams within `reach`
    words, and the first of them is at most `lead` words from the start of the match.
    """

    hashes: WalkHashes
    keys: np.ndarray
    part_starts: np.ndarray
    min_pairs: int
    reach: int
    lead: int

    @classmethod
    def build(
        cls,
        words: WordSpans,
        starts: np.ndarray,
        lengths: np.ndarray,
        window_size: int,
        rules: MatchRules,
    ) -> "_SizeTables":
        max_edits = rules.max_edits(lengths)
        hashes = WalkHashes.for_recall(
            window_size, int(max_edits.max()), rules.recall, rules.seed
        )
        keys = np.vstack([keys for _, keys in _window_keys(hashes, words, starts)])
        order = np.argsort(keys, axis=None)
        limits = (
            (lengths - 1 - 2 * max_edits).min(),
            (lengths + max_edits).max(),
            2 * max_edits.max(),
        )
        return cls(
            hashes,
            keys.ravel()[order],
            starts.astype(np.int32)[order // keys.shape[1]],
            *map(int, limits),
        )

    def collisions(
        self, words: WordSpans, bigram_hits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays with one (window start, part start) column per window and part that share a hash key."""
        for starts, keys in _window_keys(
            self.hashes, words, self._possible_starts(bigram_hits, len(words))
        ):
            order = np.argsort(keys, axis=None)
            range_starts, n_parts = find_key_ranges(self.keys, keys.ravel()[order])
            hits = np.flatnonzero(n_parts)
            for batch in (hits[chunk] for chunk in chunks(n_parts[hits], 1 << 20)):
                window_starts = starts[order[batch] // keys.shape[1]].repeat(
                    n_parts[batch]
                )
                pairs = np.unique(
                    window_starts << 32
                    | self.part_starts[
                        concat_ranges(range_starts[batch], n_parts[batch])
                    ]
                )
                yield np.stack(np.divmod(pairs, 1 << 32))

    def _possible_starts(self, bigram_hits: np.ndarray, n_words: int) -> np.ndarray:
        if self.min_pairs < 1:
            return np.arange(n_words)
        last_hit = bigram_hits[self.min_pairs - 1 :]
        first_hit = bigram_hits[: len(last_hit)]
        earliest_start = np.maximum(
            np.maximum(first_hit - self.lead, last_hit + 2 - self.reach), 0
        )
        return np.unique(
            concat_ranges(earliest_start, np.maximum(first_hit + 1 - earliest_start, 0))
        )


def _window_keys(
    hashes: WalkHashes, words: WordSpans, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of window starts with their hash keys. Windows are padded past the end of their text."""
    for offset in range(0, len(starts), hashes.strings_at_once):
        batch_starts = starts[offset : offset + hashes.strings_at_once]
        positions = batch_starts[:, None] + np.arange(hashes.size)
        symbols = words.hashes.take(positions, mode="clip").astype(np.uint32) | 1
        yield batch_starts, hashes.keys(
            np.where(
                positions < words.bounds[words.text[batch_starts] + 1, None],
                symbols,
                PADDING,
            )
        )


def _text_digest() -> Column:
    return F.sha2(normalized_text(), 256).alias("digest")


def _find_matches_by_join(
    texts: DataFrame, items: DataFrame, rules: MatchRules, max_block_bytes: int
) -> DataFrame:
    """Return the `digest` and `matches` of each distinct text with at least one match."""
    # These join keys only select candidates, so a hash collision adds work but does not affect correctness.
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    items = stored(items.withColumn("item_key", F.xxhash64("text")))
    pairs = materialize(_find_candidate_pairs(texts, items, rules))
    n_pairs = pairs.count()
    group_id = F.pmod("text_key", n_pairs // _PAIRS_PER_GROUP + 1)
    candidate_keys = pairs.select("text_key", group_id.alias("text_group")).distinct()
    # Deduplicate texts before shuffling them to avoid skew.
    if n_pairs <= _MAX_BROADCAST_KEYS:
        candidate_texts = texts.join(F.broadcast(candidate_keys), "text_key").distinct()
    else:
        candidate_texts = texts.distinct().join(candidate_keys, "text_key")
    candidate_items = (
        pairs.select("item_key", group_id.alias("item_group"))
        .distinct()
        .join(items, "item_key")
    )

    def match_group(group_texts: pa.Table, group_items: pa.Table) -> pa.Table:
        results = []
        for block in chunks(
            pc.binary_length(group_items["text"]).to_numpy(), max_block_bytes
        ):
            index = ItemIndex(group_items[block], rules)
            text_slices = slice_by_bytes(
                group_texts["text"].combine_chunks(), _SLICE_BYTES
            )
            matches = pa.concat_arrays(
                [index.find(strings).field("matches") for strings in text_slices]
            )
            results.append(
                pa.table({"digest": group_texts["digest"], "matches": matches})
            )
        return pa.concat_tables(results)

    cogrouped = (
        candidate_texts.select("*", _text_digest())
        .groupBy("text_group")
        .cogroup(candidate_items.groupBy("item_group"))
    )
    exploded_matches = cogrouped.applyInArrow(
        match_group, f"digest string, matches {MATCHES_TYPE}"
    ).select("digest", F.explode("matches"))
    return exploded_matches.groupBy("digest").agg(
        F.collect_list("col").alias("matches")
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the `text_key` and `item_key` of every pair that could match.

    An edit changes at most q of an item's word q-grams, so a matching text contains all the others (Ukkonen, 1992).
    Each item uses the largest q, up to `_MAX_NGRAM_WORDS`, for which at least one q-gram must remain intact.
    """

    def extract_item_ngrams(strings: pa.Array) -> pa.StructArray:
        words = extract_alphanumeric_words(strings)
        n_words = np.diff(words.bounds)
        max_edits = rules.max_edits(n_words)
        q = (n_words // (max_edits + 1)).clip(1, _MAX_NGRAM_WORDS)
        ngrams, in_bounds = (
            by_length[q[words.text] - 1, np.arange(len(words))]
            for by_length in _hash_ngrams(words)
        )
        return to_struct_array(
            needed=n_words - q + 1 - q * max_edits,
            runs=to_list_array(words.text[in_bounds], ngrams[in_bounds], len(strings)),
        )

    items_with_ngrams = with_text_fields(
        items.drop("item_id").distinct(),
        extract_item_ngrams,
        {"needed": "bigint", "runs": "array<bigint>"},
    )
    item_ngrams = stored(
        items_with_ngrams.select(
            "item_key", "needed", F.explode_outer("runs").alias("run")
        )
    ).dropna()
    item_ngram_filter = build_hash_filter(item_ngrams, "run")

    def extract_text_ngrams(strings: pa.Array) -> pa.StructArray:
        words = extract_alphanumeric_words(strings)
        ngrams, in_bounds = _hash_ngrams(words)
        length_idx, word_idx = np.nonzero(in_bounds & item_ngram_filter(ngrams))
        unique_ngrams, ngram_idx = np.unique_inverse(ngrams[length_idx, word_idx])
        text_idx, ngram_idx = np.divmod(
            np.unique(words.text[word_idx] << 32 | ngram_idx), 1 << 32
        )
        return to_struct_array(
            runs=to_list_array(text_idx, unique_ngrams[ngram_idx], len(strings))
        )

    texts_with_ngrams = (
        with_text_fields(texts, extract_text_ngrams, {"runs": "array<bigint>"})
        .select("text_key", "runs")
        .distinct()
    )
    shared_ngrams = texts_with_ngrams.select(
        "text_key", F.explode_outer("runs").alias("run")
    ).join(item_ngrams, "run")
    return (
        shared_ngrams.groupBy("text_key", "item_key", "needed")
        .count()
        .filter("count >= needed")
        .drop("needed", "count")
    )


def _hash_ngrams(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return each word n-gram's hash and whether it ends within its text, both indexed by length and first word."""
    ngram_hashes = [words.hashes]
    for length in range(1, _MAX_NGRAM_WORDS):
        ngram_hashes.append(
            splitmix64(ngram_hashes[-1] + 3 * np.roll(words.hashes, -length))
        )
    words_remaining = words.bounds[words.text + 1] - np.arange(len(words))
    return (
        np.array(ngram_hashes).view(np.int64),
        np.arange(_MAX_NGRAM_WORDS)[:, None] < words_remaining,
    )
