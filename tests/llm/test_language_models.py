"""Test context mixing against a bit-by-bit reference coder and the unigram baseline against SQL."""

import math
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    make_document,
    create_documents_df,
    generate_text,
    strings,
)
from tests.support import to_arrow_table, assert_same_rows, collect_dicts, stored
from wardcast.llm import context_mixing as mixing
from wardcast.llm import frames
from wardcast.llm.byte_grams import extract_grams, extract_byte_windows
from wardcast.llm.context_mixing import (
    BitPredictors,
    fit_mixing_model,
    to_newline_terminated_texts,
    score_texts,
    positions_in_word,
)
from wardcast.llm.queries import UNIGRAM_SCORES_SQL, language_model_scores
from wardcast.llm.texts import Texts
from wardcast.llm.unigrams import compute_unigram_scores

TRAINING_TEXTS = [generate_text(400, seed) for seed in range(30)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(
        create_documents_df(
            spark, [*TRAINING_TEXTS, None], **make_conflicting_columns("label")
        )
    )


def reference_code_length(model, text: str) -> float:
    """Return the code length in bits, predicting P(bit = 1) bit by bit and applying updates every STEP_BYTES bytes."""
    predictors = model.predictors.value
    windows = extract_byte_windows(
        to_newline_terminated_texts(strings([text])), predictors.orders[-1]
    )
    logits = predictors.predict(windows) / mixing.LOGIT_STEPS
    weights = model.weights.copy()
    corrections = defaultdict(float)
    bits = 0.0
    for byte_idx, (window, gate) in enumerate(zip(windows, positions_in_word(windows))):
        if byte_idx % mixing.STEP_BYTES == 0:
            active_weights = weights.copy()
            active_corrections = corrections.copy()
        for bit_idx in range(8):
            bit = window >> 7 - bit_idx & 1
            inputs = logits[:, byte_idx, bit_idx] * (1 if bit else -1)
            mixed_logit = active_weights[:, gate, bit_idx] @ inputs
            correction_key = bit_idx, min(
                int(abs(mixed_logit)), mixing.CONFIDENCE_LEVELS - 1
            )
            p_one = 1 / (
                1
                + math.exp(
                    -mixed_logit
                    - np.sign(mixed_logit) * active_corrections[correction_key]
                )
            )
            bits -= math.log2(p_one if bit else 1 - p_one)
            weights[:, gate, bit_idx] += mixing.MIXER_RATE * (bit - p_one) * inputs
            corrections[correction_key] += (
                mixing.MAP_RATE * (bit - p_one) * np.sign(mixed_logit)
            )
    return bits


def run_unigram_sql(rows: list[dict], is_held_out) -> list[dict]:
    split_table = to_arrow_table(rows, DOCUMENTS_SCHEMA).append_column(
        "held_out", [[is_held_out(row["doc_id"]) for row in rows]]
    )
    with duckdb.connect() as conn:
        return (
            conn.register("split_documents", split_table)
            .sql(UNIGRAM_SCORES_SQL)
            .to_arrow_table()
            .to_pylist()
        )


def test_code_lengths_match_reference_coder(model):
    texts = [
        "",
        "É 12 ?",
        *(generate_text(n, n) for n in range(1, 160, 4)),
        generate_text(150, 1, "de"),
    ]
    bits = model.code_lengths(to_newline_terminated_texts(strings(texts)))
    assert bits == pytest.approx(
        [reference_code_length(model, text) for text in texts], rel=1e-4
    )


@pytest.mark.parametrize("kept_bits", [3, 10, 20])
def test_prediction_cache_does_not_change_scores(model, monkeypatch, kept_bits):
    batches = [
        to_newline_terminated_texts(
            strings([generate_text(300, n, lang), "", "\0" * 9])
        )
        for n in range(4)
        for lang in ("en", "de")
    ]
    expected = [model.code_lengths(batch).tolist() for batch in batches]
    monkeypatch.setattr(mixing, "_KEPT_BITS", kept_bits)
    cache = mixing._Predictions(model.predictors.value, 10**6)
    assert [
        model.code_lengths(batch, cache).tolist() for batch in batches * 2
    ] == expected * 2
    assert len(cache.gates) <= 2**kept_bits + 2 * max(
        len(batch.data) for batch in batches
    )


def test_normalization_lowercases_and_collapses_whitespace():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(" \t\n\v\f\r\0\x08\x0e\x1c\x85\xa0aZÉ", k=rng.randrange(9)))
        for _ in range(3000)
    ]
    actual = to_newline_terminated_texts(strings(texts))
    expected = [b" ".join(text.encode().lower().split()) + b"\n" for text in texts]
    assert [
        part.tobytes() for part in np.split(actual.data, actual.bounds[1:-1])
    ] == expected


def test_bit_predictors_use_counts_and_back_off_to_shorter_contexts():
    windows = np.array([int.from_bytes(pair) for pair in (b"ab", b"ac", b"zb")])
    grams = np.append(extract_grams(windows[:2], 1), extract_grams(windows[:2], 0))
    last_bit_logits = (
        BitPredictors(grams, np.array([9, 1, 10, 30]), [0, 1]).predict(windows)[:, :, 7]
        / mixing.LOGIT_STEPS
    )
    order0_logit = math.log(10.4 / 30.4)
    order1_logit = math.log(9.4 / 1.4)
    assert last_bit_logits == pytest.approx(
        np.array(
            [
                [order0_logit, -order0_logit, order0_logit],
                [order1_logit, -order1_logit, order0_logit],
            ]
        ),
        abs=0.05,
    )


def test_bit_predictors_have_no_context_collisions():
    rng = np.random.default_rng(0)
    train_windows, query_windows = (
        rng.integers(0, n_contexts * 256, 8000) for n_contexts in (1500, 2000)
    )
    counts = Counter(
        (shift, window >> shift)
        for window in train_windows.tolist()
        for shift in range(8)
    )
    odds = [
        [
            (counts[n, window >> n] + 0.4) / (counts[n, window >> n ^ 1] + 0.4)
            for n in range(7, -1, -1)
        ]
        for window in [*train_windows.tolist(), *query_windows.tolist()]
    ]
    actual = BitPredictors(
        *np.unique_counts(extract_grams(train_windows, 2)), [2]
    ).predict(np.append(train_windows, query_windows))[0]
    assert np.array_equal(actual, np.rint(mixing.LOGIT_STEPS * np.log(odds)))


@pytest.mark.parametrize("max_entries", [0, 1500])
def test_scores_are_independent_of_broadcast_limit(
    spark, model, monkeypatch, max_entries
):
    monkeypatch.setattr(frames, "BLOCK_BYTES", 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[0],
        generate_text(300, 77),
        generate_text(99, 1, "de"),
        *[make_document(None, generate_text(20, 78))] * 2,
    ]
    docs_df = create_documents_df(
        spark,
        [generate_text(200_000, 5), *texts],
        **make_conflicting_columns("score", "block", "given", "wanted"),
    ).coalesce(2)
    limited_model = fit_mixing_model(
        create_documents_df(spark, [*TRAINING_TEXTS, None]), max_entries=max_entries
    )
    assert limited_model.weights == pytest.approx(model.weights, abs=1e-5)
    assert_same_rows(
        collect_dicts(score_texts(docs_df, limited_model)),
        collect_dicts(score_texts(docs_df, model)),
    )
    assert score_texts(create_documents_df(spark, []), limited_model).collect() == []
    assert (
        score_texts(docs_df.filter("doc_id = 4").select("text"), limited_model).count()
        == 1
    )


def test_next_byte_probabilities_sum_to_one_after_adaptation(model):
    prefix = generate_text(120, 77, "de").encode()
    texts = [prefix, *(prefix + bytes([byte]) for byte in range(256))]
    bits = model.code_lengths(
        Texts(
            np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        )
    )
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_fitted_weights_and_online_learning_reduce_code_length(
    spark, model, monkeypatch
):
    english_texts, german_texts = (
        to_newline_terminated_texts(strings([generate_text(3000, 99, lang)]))
        for lang in ("en", "de")
    )
    adaptive_bits = model.code_lengths(german_texts)
    monkeypatch.setattr(mixing, "MIXER_RATE", 0)
    map_only_bits = model.code_lengths(german_texts)
    monkeypatch.setattr(mixing, "MAP_RATE", 0)
    assert adaptive_bits < map_only_bits < model.code_lengths(german_texts)
    assert model.code_lengths(english_texts) < fit_mixing_model(
        create_documents_df(spark, TRAINING_TEXTS), n_passes=0
    ).code_lengths(english_texts)


def test_scoring_handles_edge_cases_and_long_texts_and_favors_natural_text(
    spark, model
):
    natural_text = generate_text(200, 100)
    shuffled_text = "".join(random.Random(0).sample(natural_text, len(natural_text)))
    long_text = generate_text(500_000, 5)
    texts = [
        *EDGE_CASE_TEXTS,
        natural_text,
        f" {natural_text.upper()}\n",
        shuffled_text,
        long_text,
    ]
    results = collect_by_id(
        score_texts(
            create_documents_df(spark, texts, **make_conflicting_columns("score")),
            model,
        )
    )
    assert (
        results[0]["n_bytes"] == 1
        and results[0]["score"] == results[1]["score"] == results[2]["score"]
    )
    assert results[7]["score"] == results[8]["score"] > results[9]["score"] / 1.5
    assert (
        results[10]["n_bytes"] == len(long_text) + 1
        and results[10]["bits_per_byte"] < 2.5
    )
    assert all(-math.inf < row["score"] < 0 for row in results.values())


def test_untrained_model_uses_eight_bits_per_byte(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_mixing_model(empty_df)
    assert score_texts(
        create_documents_df(spark, [generate_text(99)]), model
    ).first().bits_per_byte == pytest.approx(8, rel=1e-5)
    assert (
        score_texts(empty_df, model).collect()
        == compute_unigram_scores(empty_df, F.lit(True)).collect()
        == []
    )
    untrained_scores_df = compute_unigram_scores(
        create_documents_df(spark, ["a b"]), F.lit(False)
    )
    assert untrained_scores_df.select(
        "n_tokens", "n_known", "train_tokens", "base_score"
    ).collect() == [(3, 0, 0, 0)]


@pytest.mark.parametrize("broadcast_words", [0, 30, 10_000])
def test_unigram_scores_match_sql_for_any_broadcast_limit(spark, broadcast_words):
    rows = [
        make_document(n, text)
        for n, text in enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                *TRAINING_TEXTS[:6],
                "A a É é",
                generate_text(50_000),
            ]
        )
    ]
    rows += [rows[15], make_document(None, "a a"), make_document(15, "another text")]
    docs_df = create_documents_df(
        spark, rows, **make_conflicting_columns("n_known", "rare", "row_no", "word")
    )
    scores_df = compute_unigram_scores(
        docs_df, F.expr("NOT doc_id % 3 <=> 0"), broadcast_words
    )
    result_df = scores_df.selectExpr(
        "doc_id",
        "doc_id % 3 <=> 0 AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    )
    assert_same_rows(
        collect_dicts(result_df),
        run_unigram_sql(rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0),
    )


def test_query_matches_sql_and_model_is_comparable_to_baseline(spark, small_tables):
    expected = run_unigram_sql(
        stored(small_tables, "documents"),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2,
    )
    rows = collect_dicts(language_model_scores(spark, small_tables))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    held_out = [row for row in rows if row["held_out"]]
    assert (
        0
        > sum(row["score"] for row in held_out)
        > 1.3 * sum(row["base_score"] for row in held_out)
    )


def test_query_matches_reference_counts_for_edge_case_and_duplicate_rows(
    spark, tmp_path
):
    rows = [
        make_document(n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, *TRAINING_TEXTS[:9]])
    ]
    rows += [
        rows[9],
        make_document(9, "another text"),
        make_document(None, "a A"),
        make_document(None, None),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = [[*(row["text"] or "").encode().lower().split(), b""] for row in rows]
    held_out = [
        row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2
        for row in rows
    ]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "held_out": is_held_out,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in doc_tokens
            ),
            "n_bytes": len(b" ".join(doc_tokens[:-1])) + 1,
        }
        for row, doc_tokens, is_held_out in zip(rows, tokens, held_out)
    ]
    n_bytes = F.expr("bigint(round(-score / log10(2) / bits_per_byte))")
    result_df = language_model_scores(spark, str(tmp_path)).withColumn(
        "n_bytes", n_bytes
    )
    assert_same_rows(collect_dicts(result_df.select(*expected[0])), expected)
