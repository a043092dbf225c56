"""Test shortest-pack-first histogram packing against a per-piece reference and verify that token IDs round-trip."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_document,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_dicts, create_df, save, stored
from wardcast.llm.packing import assemble_sequences
from wardcast.llm.queries import TOKENIZER_FILE, shortest_pack_first_sequences
from wardcast.llm.shortest_pack import (
    pack_shortest_first,
    plan_packs,
    compute_sequence_sizes,
)
from wardcast.llm.tokens import tokenize_into_pieces

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=12)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def reference_bin_fills(counts: dict[int, int], max_tokens: int) -> list[int]:
    fills = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        fills.sort()
        if not fills or fills[0] + length > max_tokens:
            fills.insert(0, 0)
        fills[0] += length
    return sorted(fills)


def check_contiguous_length(spans: list[tuple[int, int]]) -> int:
    """Assert that the (start, length) spans are contiguous from 0 and return their total length."""
    starts, lengths = zip(*sorted(spans))
    assert min(lengths) > 0 and list(starts) == list(
        accumulate(lengths[:-1], initial=0)
    )
    return sum(lengths)


def totals(rows: list[dict], key_col: str, start_col: str) -> dict:
    spans_by_key = defaultdict(list)
    for row in rows:
        spans_by_key[row[key_col]].append((row[start_col], row["length"]))
    return {key: check_contiguous_length(spans) for key, spans in spans_by_key.items()}


@settings(deadline=None)
@given(HISTOGRAMS)
def test_patterns_match_per_piece_reference_without_splitting(counts):
    plan = plan_packs(counts, 40, max_padding=None)
    assert sorted(
        pattern.fill for pattern in plan.patterns for _ in range(pattern.count)
    ) == reference_bin_fills(counts, 40)
    assert all(slot.length == slot.piece_length for slot in plan.slots)


@settings(deadline=None)
@given(HISTOGRAMS, st.sampled_from([None, 0, 0.05]))
def test_each_token_is_packed_exactly_once_within_padding_limit(counts, max_padding):
    rows = [
        {
            "piece": (slot.piece_length, slot.first_rank + n),
            "sequence": slot.first_sequence + n // slot.copies,
            "offset": slot.offset + n % slot.copies * slot.length,
            "skip": slot.skip,
            "length": slot.length,
        }
        for slot in plan_packs(counts, 40, max_padding).slots
        for n in range(slot.count)
    ]
    assert totals(rows, "piece", "skip") == {
        (length, n): length for length in counts for n in range(counts[length])
    }
    fills = totals(rows, "sequence", "offset")
    assert (
        sorted(fills) == list(range(len(fills)))
        and max(fills.values(), default=0) <= 40
    )
    assert max_padding is None or 40 * len(fills) - sum(fills.values()) <= max(
        39, max_padding * 40 * len(fills)
    )


def test_plan_size_is_bounded_and_pieces_are_split_only_when_needed():
    plan = plan_packs({1025: 10**12}, 2048)
    assert len(plan.slots) < 5000
    assert 1025 * 10**12 / 2048 / sum(
        pattern.count for pattern in plan.patterns
    ) == pytest.approx(0.999)
    assert len(plan_packs({1500: 10**12, 548: 10**12}, 2048).slots) == 2
    for invalid_length in (0, 2049, None):
        with pytest.raises(ValueError, match="1 to 2048 tokens"):
            plan_packs({invalid_length: 1}, 2048)


@pytest.mark.usefixtures("either_join")
def test_token_ids_round_trip_through_sequences(spark, tokenizer_file):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(19 + n % 9, n) for n in range(60)),
        *[generate_text(21)] * 40,
        generate_text(20_000),
    ]
    docs_df = create_documents_df(
        spark,
        texts,
        **make_conflicting_columns("rank", "skip", "count", "span", "sequence_id"),
    )
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_file, 64, 1)
    packed_df = pack_shortest_first(pieces_df, 64, max_padding=0)
    rows = collect_dicts(packed_df)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    restored_ids = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["start"]):
        restored_ids[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ].tolist()
    assert restored_ids == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in enumerate(texts)
    }
    assert (
        len(sequences) == -(-sum(map(len, restored_ids.values())) // 64)
        and len(rows) > pieces_df.count()
    )
    assert rows[0]["rank"] == rows[0]["skip"] == "mine"
    assert_same_rows(
        collect_dicts(pack_shortest_first(pieces_df.repartition(7), 64, max_padding=0)),
        rows,
    )


def test_packs_duplicate_and_null_id_pieces_without_padding_power_of_two_lengths(spark):
    schema = dict.fromkeys(("doc_id", "start", "length"), "bigint")
    pieces_df = create_df(
        spark,
        [{"doc_id": None, "start": 0, "length": length} for length in (13, 13, 8)],
        schema,
    )
    sizes_df = compute_sequence_sizes(
        pack_shortest_first(pieces_df, 16, max_padding=None), 16
    )
    assert sorted(sizes_df.collect()) == [(0, 13, 3), (1, 13, 3), (2, 8, 0)]
    assert pack_shortest_first(pieces_df.limit(0), 16).count() == 0


def test_query_packs_all_token_ids_with_minimal_padding(
    spark, medium_tables, tmp_path, tokenizer_file
):
    docs = stored(medium_tables, "documents") + [
        make_document(-1 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    save(tmp_path / "documents.parquet", docs, DOCUMENTS_SCHEMA)
    rows = collect_dicts(shortest_pack_first_sequences(spark, str(tmp_path)))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokens_by_doc = {
        doc["doc_id"]: [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for doc in docs
    }
    assert totals(rows, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for row in rows:
        token_ids = np.array(tokens_by_doc[row["doc_id"]], "<u4")
        assert (row["doc_tokens"], row["ids_crc32"]) == (
            len(token_ids),
            zlib.crc32(token_ids[row["start"] :][: row["length"]]),
        )
    fills = list(totals(rows, "sequence_id", "offset").values())
    assert max(fills) <= 2048 and len(fills) == -(-sum(fills) // 2048)
