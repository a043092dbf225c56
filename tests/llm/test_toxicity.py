"""Test CRF marginals against exhaustive enumeration, and toxicity tagging on held-out texts. All insults are made up."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    make_document,
    create_documents_df,
    get_executed_plan,
    generate_text,
    strings,
)
from tests.support import create_df, stored
from wardcast.llm import toxicity
from wardcast.llm.crf import (
    TrainingBatch,
    Chains,
    forward_backward,
    log_likelihood_gradient,
)
from wardcast.llm.queries import TABLES, toxicity_scores
from wardcast.llm.texts import extract_alphanumeric_words
from wardcast.llm.toxicity import (
    drop_toxic,
    fit_on_documents,
    fit_on_spans,
    tag_toxicity,
)

INSULTS = ("blorpish", "blorpface", "zükwit", "gormuck")


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(80, seed).split()
    for insult in rng.choices(INSULTS, k=rng.randint(1, 3)):
        words.insert(rng.randrange(80), insult)
    return " ".join(words)


def create_labels_df(spark, labels: list):
    return create_df(
        spark,
        [{"doc_id": doc_id, "toxic": label} for doc_id, label in labels],
        TABLES["labels"],
    )


def get_span_texts(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["spans"]]


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [f"{generate_toxic_text(0)} bystander {n}" for n in range(40)]
    texts = [
        *map(generate_toxic_text, range(60)),
        *near_duplicates,
        *(generate_text(80, seed) for seed in range(100, 400)),
        None,
    ]
    labels = [
        *((n, int(n < 100)) for n in range(len(texts))),
        (None, 1),
        (150, None),
        (151, 7),
        (0, 1),
        (1, 0),
    ]
    return fit_on_documents(
        create_documents_df(spark, texts, **make_conflicting_columns("toxic")),
        create_labels_df(spark, labels),
    )


@pytest.mark.parametrize("transition", [-4.0, 0.0, 2.5, 15.0])
def test_marginals_match_exhaustive_enumeration(transition):
    rng = np.random.default_rng(0)
    chains = [rng.normal(-transition / 2, 4, n) for n in rng.integers(1, 10, 60)]
    unary_marginals = []
    pairwise_marginals = []
    for scores in chains:
        tags = np.array(list(product((0, 1), repeat=len(scores))))
        pairs = tags * np.pad(tags[:, 1:], ((0, 0), (0, 1)))
        weights = np.exp(tags @ scores + transition * pairs.sum(axis=1))
        unary_marginals.extend(weights @ tags / weights.sum())
        pairwise_marginals.extend(weights @ pairs / weights.sum())
    has_next = np.concatenate([np.arange(len(scores))[::-1] > 0 for scores in chains])
    np.testing.assert_allclose(
        forward_backward(np.concatenate(chains), transition, has_next),
        [unary_marginals, pairwise_marginals],
        atol=1e-12,
    )


def enumerate_taggings(
    scores: np.ndarray, transition: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return every tag sequence for one text and its probability, starting with the all-zero sequence."""
    tags = np.array(list(product((0, 1), repeat=len(scores))))
    weights = np.exp(
        tags @ scores + transition * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
    )
    return tags, weights / weights.sum()


@pytest.mark.parametrize("hidden", [False, True])
def test_gradients_match_finite_differences_of_enumerated_log_likelihood(hidden):
    chains = Chains.of(
        extract_alphanumeric_words(strings(["a b c d", "", "e", "f g h"]))
    )
    batch = TrainingBatch(
        chains, np.array([0, 1, 1, 0, 1, 0, 0, 0]), np.array([True, False, True, False])
    )

    def log_likelihood(params: np.ndarray) -> float:
        total = 0.0
        for start, end, has_span in zip(
            chains.bounds, chains.bounds[1:], batch.has_span
        ):
            tags, probabilities = enumerate_taggings(params[start:end], params[-1])
            total += np.log(
                probabilities
                @ (
                    tags.any(1) == has_span
                    if hidden
                    else (tags == batch.tags[start:end]).all(1)
                )
            )
        return total

    params = np.random.default_rng(0).normal(-1, 2, 9)
    numerical_gradient = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in 1e-6 * np.eye(9)
    ]
    assert np.append(
        *log_likelihood_gradient(batch, params[:-1], params[-1], hidden)
    ) == pytest.approx(numerical_gradient, abs=1e-7)


def test_score_matches_logistic_calibration_of_enumerated_marginals(spark, model):
    texts = ["th gormuck an blorpish zükwit", "blorpy", "th an he"]
    for text, row in zip(
        texts,
        tag_toxicity(create_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect(),
    ):
        scores = (
            model.field.weights[
                Chains.of(extract_alphanumeric_words(strings([text]))).features
            ].sum(axis=0)
            + model.field.bias
        )
        tags, probabilities = enumerate_taggings(
            scores.astype(float), model.field.transition
        )
        flagged_marginals = np.array(
            [
                min(marginal, 1 - 1e-6)
                for marginal in probabilities @ tags
                if marginal >= toxicity.EVIDENCE_THRESHOLD
            ]
        )
        evidence = [
            1,
            *np.log1p(
                [
                    -np.log(np.prod(1 - flagged_marginals)),
                    flagged_marginals.sum(),
                    flagged_marginals.sum(),
                ]
            ),
        ]
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.curve @ evidence)), abs=1e-5
        )


@pytest.mark.parametrize("toxic_share", [0.2, 0.06])
def test_learns_words_that_are_toxic_only_in_combination(spark, toxic_share):
    rng = random.Random(1)
    markers = ["qa", "wib", "xolt", "yump", "zarf"]
    labels = [int(rng.random() < toxic_share) for _ in range(1500)]
    texts = []
    for seed, is_toxic in enumerate(labels):
        words = generate_text(rng.randrange(30, 120), seed).split()
        for marker in rng.sample(markers, 3 if is_toxic else int(rng.random() < 0.8)):
            words.insert(rng.randrange(30), marker)
        texts.append(" ".join(words))
    docs_df = create_documents_df(spark, texts)
    actual = collect_by_id(
        tag_toxicity(
            docs_df,
            fit_on_documents(
                docs_df, create_labels_df(spark, enumerate(labels[:1000]))
            ),
        )
    )
    clean_predictions, toxic_predictions = (
        [actual[n]["score"] >= 0.7 for n in range(1000, 1500) if labels[n] == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) >= 0.9 and np.mean(clean_predictions) <= 0.01


def test_learns_spans_from_document_labels_and_generalizes_known_stems(spark, model):
    texts = [
        f"Ünd \U0001f600 {generate_text(9, 900)} “ZÜKWIT”, th gormuck!",
        f"{generate_text(30, 901)} blorpy an blorpest",
        "an bystander",
    ]
    tagged_df = tag_toxicity(
        create_documents_df(spark, texts, **make_conflicting_columns("score", "spans")),
        model,
    )
    actual = collect_by_id(tagged_df)
    assert [get_span_texts(actual[n]) for n in range(3)] == [
        ["ZÜKWIT", "gormuck"],
        ["blorpy", "blorpest"],
        [],
    ]
    assert [actual[n]["score"] >= 0.7 for n in range(3)] == [True, True, False]
    assert "Exchange" not in get_executed_plan(tagged_df)


def test_document_length_causes_no_false_negatives_or_false_positives(spark, model):
    long_text = generate_text(300_000, 902)
    rows = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} gormuck th blorpish",
        *[make_document(None, generate_toxic_text(903))] * 2,
        make_document(3, "a"),
    ]
    docs_df = create_documents_df(spark, rows, **make_conflicting_columns("score"))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1, 2, 3, 3, 4, 5, 6, 7]
    assert (
        tag_toxicity(docs_df.filter("doc_id < 3"), model)
        .select("score", "spans")
        .collect()
        == [(0, [])] * 3
    )


def test_learns_toxic_phrases_of_harmless_words_from_span_labels(spark):
    def make_text(seed: int) -> str:
        return f"{generate_text(9, seed)} {'wet sock' if seed % 3 == 0 else 'wet'} {generate_text(9, -seed)} sock é"

    docs_df = create_documents_df(spark, [*map(make_text, range(150)), None])
    start_sql = "instr(text, 'wet sock') - 1"
    spans = F.expr(
        f"if({start_sql} >= 0, array(named_struct('start', {start_sql}, 'end', {start_sql} + 8), NULL), NULL)"
    )
    actual = collect_by_id(
        tag_toxicity(
            create_documents_df(spark, [make_text(300), make_text(301)]),
            fit_on_spans(docs_df.withColumn("spans", spans)),
        )
    )
    assert (
        get_span_texts(actual[0]),
        get_span_texts(actual[1]),
    ) == (
        ["wet sock"],
        [],
    ) and actual[1]["score"] < 0.1 < 0.7 < actual[0]["score"]


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]],
    ids=["none", "all clean", "all toxic"],
)
def test_flags_nothing_when_training_labels_lack_a_class(spark, labels):
    docs_df = create_documents_df(
        spark, [generate_toxic_text(0), generate_toxic_text(1)]
    )
    model = fit_on_documents(docs_df, create_labels_df(spark, labels))
    assert (
        drop_toxic(docs_df, model).count() == 2
        and tag_toxicity(create_documents_df(spark, []), model).collect() == []
    )


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda batches, _: sum(len(batch.has_span) for batch in batches),
    )
    docs_df = create_documents_df(
        spark, [generate_text(80, seed)[:100] for seed in range(50)]
    )
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(50)])
    assert (
        fit_on_documents(docs_df, labels_df, max_documents=10),
        fit_on_documents(docs_df, labels_df, max_bytes=450),
    ) == (10, 4)


def test_predicts_held_out_labels(spark, medium_tables):
    actual = collect_by_id(toxicity_scores(spark, medium_tables))
    held_out = [
        row
        for row in stored(medium_tables, "labels")
        if actual[row["doc_id"]]["held_out"]
    ]
    clean_predictions, toxic_predictions = (
        [
            actual[row["doc_id"]]["predicted"]
            for row in held_out
            if row["toxic"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) >= 0.8 and np.mean(clean_predictions) <= 0.03
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in actual.values()
    )
