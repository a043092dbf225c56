"""Test tokenized pieces against the reference tokenizer and bin packing against exhaustive search."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_document,
    create_documents_df,
    generate_text,
)
from tests.support import collect_dicts, stored
from wardcast.llm.bin_completion import best_fit_decreasing, count_bins, pack_lengths
from wardcast.llm.packing import assemble_sequences, pack_pieces
from wardcast.llm.queries import TOKENIZER_FILE, packed_sequences
from wardcast.llm.tokens import tokenize_into_pieces


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_to_bytes(text: str | None, name: str = TOKENIZER_FILE) -> bytes:
    return np.array(
        [*load_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0],
        "<u4",
    ).tobytes()


@cache
def brute_force_min_bins(
    lengths: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(rooms)
    candidates = (
        (*rooms[:i], free_space - lengths[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
        if free_space >= lengths[0]
    )
    return min(
        brute_force_min_bins(lengths[1:], capacity, tuple(sorted(candidate)))
        for candidate in candidates
    )


def assert_valid_packing(runs, counts: Counter, capacity: int) -> None:
    packed_counts = Counter()
    for pattern, n_bins in runs:
        assert sum(length * copies for length, copies in pattern) <= capacity
        for length, copies in pattern:
            packed_counts[length] += copies * n_bins
    assert packed_counts == counts


def count_gapless_sequences(pieces: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, n_improved = random.Random(0), 0
    for trial in range(1500):
        capacity = rng.choice([30, 31])
        lengths = sorted(
            (
                rng.randint(5, 16 if trial % 2 else capacity)
                for _ in range(rng.randint(1, 11))
            ),
            reverse=True,
        )
        packing = pack_lengths(Counter(lengths), capacity)
        assert_valid_packing(packing.runs, Counter(lengths), capacity)
        assert (
            packing.n_bins
            == packing.lower_bound
            == brute_force_min_bins(tuple(lengths), capacity)
        ), lengths
        n_improved += packing.n_bins < count_bins(
            best_fit_decreasing(Counter(lengths), capacity)
        )
    assert n_improved >= 10


def test_histogram_best_fit_matches_per_piece_best_fit():
    lengths = sorted(random.Random(1).choices(range(1, 70), k=900), reverse=True)
    free_spaces = []
    for length in lengths:
        best_space = min(
            (space for space in free_spaces if space >= length), default=None
        )
        free_spaces.append(
            (
                100
                if best_space is None
                else free_spaces.pop(free_spaces.index(best_space))
            )
            - length
        )
    runs = best_fit_decreasing(Counter(lengths), 100)
    assert sorted(
        100 - sum(size * copies for size, copies in pattern)
        for pattern, n_bins in runs
        for _ in range(n_bins)
    ) == sorted(free_spaces)


@pytest.mark.parametrize("max_steps", [0, 5, 2000])
def test_packing_trillion_pieces_is_valid_for_any_step_limit(max_steps):
    counts = Counter({length: 10**10 + length**3 for length in range(40, 150)})
    packing = pack_lengths(counts, 256, max_steps)
    assert_valid_packing(packing.runs, counts, 256)
    assert (
        packing.lower_bound
        <= packing.n_bins
        <= count_bins(best_fit_decreasing(counts, 256))
    )


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(TOKENIZER_FILE, True), (TOKENIZER_FILE, False), ("byte_bpe_50k.json", False)],
)
def test_piece_token_ids_match_reference_tokenizer(spark, name, by_word):
    tricky_text = "It's ~ a~b ~~ <|endoftext|>x e ́é ΟΔΟΣ Σ   \x1c 1,5 don 't\x0bWE'LL"
    texts = [*EDGE_CASE_TEXTS, tricky_text, "a " * 63, "a " * 64, generate_text(40_000)]
    docs_df = create_documents_df(
        spark, texts, **make_conflicting_columns("length", "pieces")
    )
    pieces = collect_dicts(
        tokenize_into_pieces(docs_df, get_tokenizer_path(name), 64, 0, by_word).orderBy(
            "piece"
        )
    )
    for doc_id, text in enumerate(texts):
        doc_pieces = [piece for piece in pieces if piece["doc_id"] == doc_id]
        assert b"".join(piece["ids"] for piece in doc_pieces) == encode_to_bytes(
            text, name
        )
        assert [(piece["piece"], piece["start"]) for piece in doc_pieces] == [
            (n, 64 * n) for n in range(len(doc_pieces))
        ]
        assert {piece["length"] for piece in doc_pieces[:-1]} <= {
            64
        } and 0 < 4 * doc_pieces[-1]["length"] == len(doc_pieces[-1]["ids"]) <= 256
    assert pieces[0]["pieces"] == pieces[0]["row"] == "mine"


def test_per_word_encoding_matches_reference_on_mixed_unicode_and_punctuation(spark):
    # Synthetic input built from random characters.
    rng = random.Random(0)
    unicode_chars = [chr(code) for code in range(0x600)]
    extra_fragments = [
        *"aZs.,;:!?'~ " * 60,
        *["<|endoftext|>", "'ll", "\u0301", "\u1100", "\u1161", "\u00a0"] * 20,
    ]
    texts = [" ".join(f"{c} {c}{c} a{c} {c}a, {c}." for c in unicode_chars)]
    texts += [
        "".join(rng.choices(unicode_chars + extra_fragments * n, k=2000))
        for n in range(1, 60)
    ]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, texts),
        get_tokenizer_path(),
        1 << 20,
        0,
        by_word=True,
    )
    assert {
        piece["doc_id"]: piece["ids"] for piece in collect_dicts(pieces_df)
    } == dict(enumerate(map(encode_to_bytes, texts)))


def test_sequences_contain_each_piece_at_its_offset_regardless_of_partitioning(spark):
    texts = [
        *(generate_text(n, n) for n in range(60)),
        *["same"] * 90,
        *[make_document(None, "twice")] * 2,
    ]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, texts, **make_conflicting_columns("offset", "rank")),
        get_tokenizer_path(),
        32,
        0,
        by_word=True,
    )
    packed_df = pack_pieces(pieces_df, 32)
    rows = collect_dicts(packed_df)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert len(rows) == pieces_df.count() and rows[0]["rank"] == "mine"
    assert count_gapless_sequences(rows, 32) == -(
        -sum(row["length"] for row in rows) // 32
    )
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in rows
    )
    assert sorted(
        map(str, collect_dicts(pack_pieces(pieces_df.repartition(5), 32)))
    ) == sorted(map(str, rows))


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                create_documents_df(spark, []), get_tokenizer_path(), 32, 0
            ),
            32,
        ).count()
        == 0
    )
    assert tokenize_into_pieces(
        spark.sql("SELECT '' AS text"), get_tokenizer_path(), 32, 7
    ).collect() == [(0, 0, 1, b"\7\0\0\0")]
    with pytest.raises(ValueError, match="from 1 to 32"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 33 AS length"), 32)


def test_query_checksums_every_piece_and_minimizes_sequence_count(spark, small_tables):
    pieces = collect_dicts(packed_sequences(spark, small_tables))
    expected = {}
    for row in stored(small_tables, "documents"):
        ids = encode_to_bytes(row["text"])
        expected |= {
            (row["doc_id"], offset // 4): zlib.crc32(ids[offset : offset + 8192])
            for offset in range(0, len(ids), 8192)
        }
    assert {
        (piece["doc_id"], piece["start"]): piece["ids_crc32"] for piece in pieces
    } == expected
    assert count_gapless_sequences(pieces, 2048) == -(
        -sum(piece["length"] for piece in pieces) // 2048
    )


def test_step_limited_search_logs_optimality_gap_and_unlimited_search_is_optimal(
    spark, caplog
):
    pieces_df = spark.sql(
        "SELECT 0 AS doc_id, posexplode(array(5, 4, 3, 3, 3, 2)) AS (piece, length)"
    )
    for max_steps, n_sequences, expect_warning in ((None, 2, False), (0, 3, True)):
        assert (
            pack_pieces(pieces_df, 10, max_steps=max_steps)
            .select("sequence_id")
            .distinct()
            .count()
            == n_sequences
        )
        assert (
            "3 sequences, 1 more than its lower bound" in caplog.text
        ) == expect_warning
