"""Tests for benchmark matching, verified against a reference edit distance implementation."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    make_document,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_same_rows, collect_dicts, create_df, stored
from wardcast.llm.cgk import WalkHashes, find_closest_passage
from wardcast.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    with_benchmark_matches,
)
from wardcast.llm.queries import TABLES, benchmark_contamination


def reference_edit_distance(pattern: list, text: list, anywhere: bool = True) -> int:
    """Return the edit distance to the closest substring of `text`, or to the full text if `anywhere` is False."""
    positions = np.arange(len(text) + 1)
    symbols = np.array(text, object)
    dp_row = positions * (not anywhere)
    for i, symbol in enumerate(pattern, 1):
        dp_row = np.append(
            i, np.minimum(dp_row[1:] + 1, dp_row[:-1] + (symbols != symbol))
        )
        dp_row = np.minimum.accumulate(dp_row - positions) + positions
    return dp_row.min() if anywhere else dp_row[-1]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        words[pos : pos + n_deleted] = [f"new{rng.randrange(99)}"] * n_inserted
    return " ".join(words)


def create_benchmark_df(spark, items):
    return create_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        TABLES["benchmark"],
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=12),
    st.lists(st.integers(0, 3), max_size=20),
)
def test_closest_passage_matches_reference_edit_distance(pattern, text):
    edits, start, end = find_closest_passage(pattern, text, len(pattern))
    assert (
        edits
        == reference_edit_distance(pattern, text)
        == reference_edit_distance(pattern, text[start:end], anywhere=False)
    )
    assert find_closest_passage(pattern, text, edits - 1) is None


def test_cgk_embeddings_realign_after_deletion():
    original, unrelated = (
        np.random.default_rng(0).integers(0, 2**32, (2, 41), np.uint32) | 1
    )
    embeddings = WalkHashes.for_recall(40, 10, 0.99, seed=1).embed(
        np.array([original[:40], np.delete(original, 2), unrelated[:40]])
    )
    assert (embeddings[..., 0] != embeddings[..., 1]).mean() < 0.3 and (
        embeddings[..., 0] != embeddings[..., 2]
    ).mean() > 0.9
    assert len(WalkHashes.for_recall(40, 10, 0.5, seed=1).places) < len(
        WalkHashes.for_recall(40, 10, 0.999, seed=1).places
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 700], ids=["one block", "several blocks"]
)
@pytest.mark.usefixtures("either_join")
def test_matches_have_exact_distances_and_meet_target_recall(spark, block_bytes):
    rng = random.Random(3)
    items = [generate_text(n, 1000 + n) for n in (5, 8, 13, 21, 34, 60, 64, 150)]
    texts = [
        f"{generate_text(rng.randrange(30), seed)} {apply_random_edits(item, round(edit_rate * len(item.split())), rng)} "
        + generate_text(rng.randrange(30), -seed)
        for item in items
        for seed, edit_rate in enumerate([0, 0.1, *[0.25] * 12, 0.4, 0.7], 1)
    ]
    distances = {
        (doc_id, item_id): reference_edit_distance(item.split(), text.split())
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(items[pair[1]].split()) // 4
    }
    matched_df = with_benchmark_matches(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, enumerate(items)),
        max_block_bytes=block_bytes,
    )
    actual = {
        (row["doc_id"], match["item_id"]): match
        for row in collect_dicts(matched_df)
        for match in row["matches"]
    }
    for (doc_id, item_id), match in actual.items():
        passage = texts[doc_id][match["start"] : match["end"]].split()
        assert (
            match["edits"]
            == expected[doc_id, item_id]
            == reference_edit_distance(items[item_id].split(), passage, anywhere=False)
        )
    assert len(expected) > 100 and len(actual) >= 0.99 * len(expected)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = "Wie heißt die größte Stadt, und warum ist sie es?"
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, item),
            (2, None),
            (3, ""),
            (4, "?!"),
            (5, "xyzzy"),
        ],
    )
    long_text = f"\U0001f600 {generate_text(300_000)} WIE heißt die größte\nStadt — und warum ist sie es"
    item_halves = ["Wie heißt die größte Stadt", "und warum ist sie es?"]
    rows = [
        *EDGE_CASE_TEXTS,
        long_text,
        *item_halves,
        f"{item} {item}",
        *[make_document(None, "a Xyzzy.")] * 2,
    ]
    docs = create_documents_df(
        spark, rows, **make_conflicting_columns("matches", "more")
    ).coalesce(1)
    actual = collect_by_id(with_benchmark_matches(docs, benchmark_df))
    expected_match = {
        "edits": 0,
        "start": long_text.index("WIE"),
        "end": len(long_text),
    }
    assert actual[7]["matches"] == [
        expected_match | {"item_id": None},
        expected_match | {"item_id": 1},
    ]
    assert [match["start"] for match in actual[10]["matches"]] == [0, 0] and actual[7][
        "more"
    ] == "mine"
    multi_block_df = with_benchmark_matches(docs, benchmark_df, max_block_bytes=20)
    assert_same_rows(
        collect_dicts(multi_block_df),
        collect_dicts(with_benchmark_matches(docs, benchmark_df)),
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.dtypes == docs.dtypes and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [*range(7), 8, 9]
    assert "Exchange" not in get_executed_plan(clean_df)


def test_empty_documents_or_benchmark_produce_no_matches(spark):
    for items in ([], [(1, "?")]):
        assert drop_contaminated(
            create_documents_df(spark, EDGE_CASE_TEXTS),
            create_benchmark_df(spark, items),
        ).count() == len(EDGE_CASE_TEXTS)
    assert (
        with_benchmark_matches(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert (
        with_benchmark_matches(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, "?!")]),
            max_block_bytes=1,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="below 1"):
        MatchRules(max_edit_share=1)


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_tables
):
    items = [row["text"].casefold() for row in stored(medium_tables, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].casefold()
        for row in stored(medium_tables, "documents")
    }
    actual = dict(
        benchmark_contamination(spark, medium_tables)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    } and any(actual.values())
