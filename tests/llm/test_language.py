"""Tests for context trees against a reference PPM coder, and for language identification on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_conflicting_columns,
    make_document,
    create_documents_df,
    get_executed_plan,
    generate_text,
    strings,
)
from tests.support import assert_same_rows, collect_dicts, stored
from wardcast.llm.language import fit_language_trees, identify_languages
from wardcast.llm.queries import document_languages

TRAINING_DOCS = [
    make_document(seed, generate_text(150, seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(4)
]


def contexts(text: str, max_order: int):
    data = b"\xff" * max_order + text.encode()
    return [
        ([data[i - order : i] for order in range(max_order, -1, -1)], data[i])
        for i in range(max_order, len(data))
    ]


def reference_code_length(
    text: str, training_texts: list[str], max_order: int
) -> float:
    next_byte_counts, bits = defaultdict(Counter), 0.0
    for backoff_contexts, byte in (
        pair for sample in training_texts for pair in contexts(sample, max_order)
    ):
        for context in backoff_contexts:
            next_byte_counts[context][byte] += 1
    for backoff_contexts, byte in contexts(text, max_order):
        excluded = set()
        for context in backoff_contexts:
            if candidates := {
                symbol: n
                for symbol, n in next_byte_counts[context].items()
                if symbol not in excluded
            }:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [make_document(1, "zzz", None), make_document(None, None, "xx")]
    return fit_language_trees(
        create_documents_df(
            spark, TRAINING_DOCS + invalid_docs, **make_conflicting_columns("label")
        )
    )


def test_code_lengths_match_reference_coder(model):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(40, 9),
        generate_text(40, 9, "ru"),
        TRAINING_DOCS[0]["text"],
    ]
    assert list(model.trees) == ["de", "en", "ru"]
    for lang, bits in zip(model.trees, model.code_lengths(strings(texts))):
        training_texts = [row["text"] for row in TRAINING_DOCS if row["lang"] == lang]
        assert bits == pytest.approx(
            [reference_code_length(text, training_texts, 4) for text in texts]
        )


def test_pruned_trees_respect_max_entries_and_stay_normalized(spark):
    pruned_model = fit_language_trees(
        create_documents_df(spark, TRAINING_DOCS), max_entries=400
    )
    assert 200 < sum(len(tree.grams) for tree in pruned_model.trees.values()) <= 400
    for context in (b"ther", b"\xff\xff\xff\xff", b"qqqh", b"he a"):
        windows = (int.from_bytes(context) << 8) + np.arange(256)
        assert [
            np.exp2(-tree.code_lengths(windows)).sum()
            for tree in pruned_model.trees.values()
        ] == pytest.approx([1] * 3)


@pytest.mark.parametrize("max_entries", [0, 400])
def test_predictions_are_independent_of_broadcast_limit(spark, model, max_entries):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(40, 9, lang) for lang in SYLLABLES),
        *[make_document(None, generate_text(3))] * 2,
    ]
    docs = create_documents_df(
        spark,
        [*texts, generate_text(100_000, 2, "ru")],
        **make_conflicting_columns("score", "entries"),
    )
    capped_model = fit_language_trees(
        create_documents_df(spark, [*TRAINING_DOCS, make_document(-1, "", "aa")]),
        max_entries=max_entries,
    )
    assert_same_rows(
        collect_dicts(identify_languages(docs, capped_model)),
        collect_dicts(identify_languages(docs, model)),
    )
    assert identify_languages(docs.limit(0), capped_model).collect() == []


def test_distinguishes_over_a_thousand_languages(spark):
    docs = create_documents_df(
        spark, [make_document(n, f"w{n}w " * 3, f"lang {n}") for n in range(1001)]
    )
    assert (
        identify_languages(docs, fit_language_trees(docs))
        .filter("lang_pred = lang")
        .count()
        == 1001
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(5000, 1, "de") + generate_text(500_000, 2, "ru"),
        generate_text(12, 50),
    ]
    predictions_df = identify_languages(
        create_documents_df(
            spark, texts, **make_conflicting_columns("score", "lang_pred")
        ),
        model,
    )
    actual = collect_by_id(predictions_df)
    assert [(actual[n]["lang_pred"], actual[n]["score"]) for n in (0, 1, 2, 4)] == [
        ("und", 0)
    ] * 4
    assert [actual[n]["lang_pred"] for n in (7, 8)] == ["ru", "en"] and 1 / 3 <= actual[
        3
    ]["score"] <= 1
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    same_text_df = create_documents_df(
        spark, [make_document(1, "same", "nl"), make_document(1, "same", "af")]
    )
    for training_df, expected in (
        (same_text_df, ("af", 0.5)),
        (create_documents_df(spark, []), ("und", 0)),
    ):
        model = fit_language_trees(training_df)
        assert (
            identify_languages(same_text_df, model)
            .select("lang_pred", "score")
            .collect()
            == [expected] * 2
        )
        assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_identifies_language_of_held_out_documents(spark, small_tables):
    true_langs = {
        row["doc_id"]: row["lang"] for row in stored(small_tables, "documents")
    }
    rows = collect_dicts(document_languages(spark, small_tables))
    is_correct = [
        row["lang_pred"] == true_langs[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert (
        len(rows) == len(true_langs)
        and len(is_correct) > len(rows) / 6
        and np.mean(is_correct) >= 0.95
    )
