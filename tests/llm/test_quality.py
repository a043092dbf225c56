"""Test Kneser-Ney perplexities against the textbook recursion and the quality filter against labeled data."""

import math
import random
from collections import Counter, defaultdict
from string import ascii_lowercase

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    make_document,
    create_documents_df,
    generate_text,
    strings,
)
from tests.support import collect_dicts, create_df, stored
from wardcast.llm.kneser_ney import (
    BEGIN,
    END,
    FALLBACK_DISCOUNTS,
    fit_ngram_model,
    compute_perplexities,
)
from wardcast.llm.quality import (
    QualityConfig,
    Vocabulary,
    drop_low_quality,
    fit_quality_model,
    evaluate_quality,
)
from wardcast.llm.queries import TABLES, quality_filter_results
from wardcast.llm.texts import split_on_whitespace

VOCABULARY = Vocabulary(
    np.unique(split_on_whitespace(strings([generate_text(2000)])).hashes.view(np.int64))
)


def reference_spelling_bits(training_words: list[bytes], word: bytes) -> float:
    """Return the word's cost in bits under order-2 prediction by partial matching (escape method C, with exclusion)."""

    def get_context_pairs(data: bytes) -> list[tuple[bytes, int]]:
        return [((b"\xff\xff" + data)[i : i + 2], byte) for i, byte in enumerate(data)]

    training_pairs = [
        pair
        for training_word in training_words
        for pair in get_context_pairs(training_word)
    ]
    bits = 0.0
    for context, byte in get_context_pairs(word):
        excluded = set()
        for start in range(3):
            counts = Counter(
                symbol
                for prefix, symbol in training_pairs
                if prefix[start:] == context[start:] and symbol not in excluded
            )
            if counts:
                bits -= math.log2(
                    (counts[byte] or len(counts)) / (counts.total() + len(counts))
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def extract_ngrams(
    text: str | None, order: int, vocabulary: Vocabulary = VOCABULARY
) -> list[tuple]:
    ids = [
        *[BEGIN] * (order - 1),
        *vocabulary.tokenize(strings([text or ""]))[0].tolist(),
        END,
    ]
    return [tuple(ids[i : i + order]) for i in range(len(ids) - order + 1)]


class ReferenceKneserNey:
    def __init__(
        self, texts: list[str], order: int, vocabulary: Vocabulary = VOCABULARY
    ):
        counts = Counter(
            gram for text in texts for gram in extract_ngrams(text, order, vocabulary)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.vocabulary = vocabulary
        for n in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[n] = FALLBACK_DISCOUNTS
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k
                    - (k + 1)
                    * count_of_counts[1]
                    / (count_of_counts[1] + 2 * count_of_counts[2])
                    * count_of_counts[k + 1]
                    / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
                )
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            counts = Counter(gram[1:] for gram in counts)

    def probability(self, gram: tuple) -> float:
        if not gram:
            return 1 / (self.vocabulary.n_ids - END)
        counts = self.followers[gram[:-1]]
        lower_order_prob = self.probability(gram[1:])
        token_discounts = {
            token: self.discounts[len(gram)][min(count, 3) - 1]
            for token, count in counts.items()
        }
        discounted_count = counts.get(gram[-1], 0) - token_discounts.get(gram[-1], 0)
        return (
            (discounted_count + sum(token_discounts.values()) * lower_order_prob)
            / sum(counts.values())
            if counts
            else lower_order_prob
        )


@pytest.mark.parametrize(("order", "n_texts"), [(1, 30), (3, 30), (4, 1), (2, 0)])
def test_perplexities_match_reference_for_any_broadcast_limit(spark, order, n_texts):
    training_texts = [generate_text(200, seed) for seed in range(n_texts)]
    model = fit_ngram_model(
        create_documents_df(spark, training_texts),
        VOCABULARY.tokenize,
        VOCABULARY.n_ids,
        order,
    )
    reference = ReferenceKneserNey(training_texts, order)
    texts = [*EDGE_CASE_TEXTS, generate_text(200), generate_text(300, 77), "th th th"]
    context = extract_ngrams(generate_text(200), order)[5][:-1]
    assert sum(
        reference.probability((*context, token))
        for token in range(END, VOCABULARY.n_ids)
    ) == pytest.approx(1)
    expected = [
        math.exp(
            -np.mean(
                [
                    math.log(reference.probability(gram))
                    for gram in extract_ngrams(text, order)
                ]
            )
        )
        for text in texts
    ]
    docs_df = create_documents_df(
        spark, texts, **make_conflicting_columns("perplexity", "weight", "gram")
    )
    for broadcast_grams in (0, 300, 100_000):
        results = (
            compute_perplexities(docs_df, model, broadcast_grams)
            .orderBy("doc_id")
            .collect()
        )
        assert [row.perplexity for row in results] == pytest.approx(
            expected
        ) and results[0].weight == "mine"


def test_quality_metrics_match_reference_with_spelling_model(spark):
    training_texts = [generate_text(200, seed) for seed in range(20)]
    texts = [generate_text(80, 77), "qux th Zébu 42", ""]
    model = fit_quality_model(create_documents_df(spark, training_texts))
    reference = ReferenceKneserNey(training_texts, 3, model.tokenize.__self__)
    unigram_counts = Counter(
        gram[-1]
        for text in training_texts
        for gram in extract_ngrams(text, 3, reference.vocabulary)
    )

    def find_oov_words(text: str) -> list[tuple[bytes, bool]]:
        """Return each out-of-vocabulary word and whether it repeats the previous word."""
        words = text.split()
        ids = model.tokenize(strings([text]))[0]
        first_word_id = reference.vocabulary.n_ids - len(reference.vocabulary.words)
        return [
            (f"{word} ".encode(), word == prev_word)
            for word, prev_word, token_id in zip(words, ["", *words], ids)
            if token_id < first_word_id
        ]

    singleton_words = [
        word for text in training_texts for word, _ in find_oov_words(text)
    ]
    for text, row in zip(
        texts,
        compute_perplexities(create_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect(),
    ):
        grams, oov_words = extract_ngrams(
            text, 3, reference.vocabulary
        ), find_oov_words(text)
        ngram_bits = -sum(math.log2(reference.probability(gram)) for gram in grams)
        spelling_bits = sum(
            reference_spelling_bits(singleton_words, word) for word, _ in oov_words
        )
        n_predictions = len(grams) + sum(not is_repeat for _, is_repeat in oov_words)
        assert row.perplexity == pytest.approx(
            2 ** ((ngram_bits + spelling_bits) / n_predictions)
        )
        unigram_bits = -sum(
            math.log2(
                (unigram_counts[gram[-1]] + 1)
                / (unigram_counts.total() + reference.vocabulary.n_ids - END)
            )
            for gram in grams
        )
        assert row.disorder == pytest.approx(
            2 ** ((ngram_bits - unigram_bits) / len(grams))
        )


def test_drops_shuffled_texts_and_keeps_held_out_good_texts(spark, data_folder):
    docs = stored(f"{data_folder}/sf0.1", "documents")
    rng = random.Random(0)
    good_labels = [
        row for row in stored(f"{data_folder}/sf0.1", "labels") if row["quality"] == 1
    ]
    trusted_ids, held_out_ids = (
        {row["doc_id"] for row in split}
        for split in (good_labels[400:], good_labels[:400])
    )
    rows = [
        row
        for row in docs
        if row["doc_id"] in trusted_ids or row["doc_id"] in held_out_ids
    ]
    # Add a deliberately corrupted copy of each held-out text with its words shuffled.
    for row in [row for row in rows if row["doc_id"] in held_out_ids]:
        words = row["text"].split()
        rows.append(
            row
            | {
                "doc_id": -1 - row["doc_id"],
                "text": " ".join(rng.sample(words, len(words))),
            }
        )
    results = collect_by_id(
        evaluate_quality(
            create_documents_df(spark, rows),
            create_df(spark, good_labels[400:], TABLES["labels"]),
        )
    )
    assert np.mean([results[doc_id]["keep"] for doc_id in held_out_ids]) >= 0.99
    assert np.mean([results[-1 - doc_id]["keep"] for doc_id in held_out_ids]) <= 0.2


@pytest.mark.usefixtures("either_join")
def test_drops_junk_using_per_language_quantiles(spark):
    good_docs = [
        make_document(
            n, generate_text(150, n, "en" if n % 4 else "de"), "en" if n % 4 else "de"
        )
        for n in range(240)
    ]
    words = generate_text(150, 999).split()
    # Deliberately corrupted texts: a navigation menu, all caps, symbols, keyword stuffing, and junk after a clean prefix.
    junk_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(sorted(words[:15] * 10)),
    ]
    junk_texts.append(generate_text(500, 998) + " | $$$" * 100_000)
    edge_case_docs = [
        make_document(None, generate_text(150, 997)),
        good_docs[200],
        make_document(400, None, None),
        make_document(401, generate_text(99, 1, "ru"), "ru"),
    ]
    rows = [
        *good_docs,
        *(make_document(300 + n, text) for n, text in enumerate(junk_texts)),
        *edge_case_docs,
    ]
    docs_df = create_documents_df(
        spark, rows, **make_conflicting_columns("keep", "trusted", "content_hash")
    )
    trusted_df = spark.range(200).selectExpr("explode(array(id, id, NULL)) AS doc_id")
    results = collect_dicts(evaluate_quality(docs_df, trusted_df))
    assert len(results) == len(rows)
    assert (
        len(
            {
                round(row["threshold"] / 3 ** (10 / row["n_tokens"]), 6)
                for row in results
            }
        )
        == 4
    )
    assert sorted(row["doc_id"] for row in results if not row["keep"]) == list(
        range(300, 305)
    )
    filtered_df = drop_low_quality(docs_df, trusted_df)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == len(
        rows
    ) - len(junk_texts)


def test_repeated_trusted_words_get_distinct_token_ids(spark):
    text = " ".join(f"word{number}" for number in range(5000))
    ids, _ = fit_quality_model(create_documents_df(spark, [text, text])).tokenize(
        strings([text])
    )
    assert len(set(ids)) == 5000


def test_drops_gibberish_and_foreign_text_and_keeps_unseen_clean_text(spark):
    clean_texts = [generate_text(150, seed) for seed in range(240)]
    rng = random.Random(0)
    # Synthetic input: clean texts with every letter randomized, and German texts mislabeled as English.
    gibberish_texts = [
        "".join(c if c == " " else rng.choice(ascii_lowercase) for c in text)
        for text in clean_texts[:20]
    ]
    foreign_texts = [generate_text(150, seed, "de") for seed in range(5)]
    filtered_df = drop_low_quality(
        create_documents_df(spark, clean_texts + gibberish_texts + foreign_texts),
        spark.range(200).toDF("doc_id"),
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(240))


def test_junk_does_not_inflate_threshold_for_language_without_trusted_documents(spark):
    clean_docs = [
        make_document(n, generate_text(150, n), "en" if n < 100 else None)
        for n in range(140)
    ]
    # Synthetic navigation menus make up 20% of the documents with a null language.
    junk_docs = [
        make_document(n, " | ".join(generate_text(150, n).split()), None)
        for n in range(140, 150)
    ]
    filtered_df = drop_low_quality(
        create_documents_df(spark, clean_docs + junk_docs),
        spark.range(100).toDF("doc_id"),
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(140))


def test_threshold_equals_quantile_when_tolerance_is_one(spark):
    rows = [
        make_document(n, generate_text(20 + n, n), "known" if n < 40 else "other")
        for n in range(120)
    ]
    config = QualityConfig(quantile=0.25, tolerance=1)
    results = collect_dicts(
        evaluate_quality(
            create_documents_df(spark, rows), spark.range(40).toDF("doc_id"), config
        ).filter("lang = 'other'")
    )
    assert results[0]["threshold"] == pytest.approx(
        sorted(row["perplexity"] for row in results)[19], rel=0.0011
    )


def test_keeps_all_documents_when_trusted_set_is_empty(spark):
    empty_trusted_df = spark.range(0).toDF("doc_id")
    assert drop_low_quality(
        create_documents_df(spark, EDGE_CASE_TEXTS),
        empty_trusted_df,
        QualityConfig(tolerance=1),
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        evaluate_quality(create_documents_df(spark, []), empty_trusted_df).count() == 0
    )


def test_query_agrees_with_quality_labels(spark, medium_tables):
    results = collect_by_id(quality_filter_results(spark, medium_tables))
    labels = stored(medium_tables, "labels")
    bad_keep_flags, good_keep_flags = (
        [results[row["doc_id"]]["keep"] for row in labels if row["quality"] == label]
        for label in (0, 1)
    )
    unlabeled_ids = results.keys() - {row["doc_id"] for row in labels}
    assert np.mean(good_keep_flags) >= 0.99 and np.mean(bad_keep_flags) <= 0.1
    assert np.mean(
        [results[doc_id]["keep"] for doc_id in unlabeled_ids]
    ) == pytest.approx(len(good_keep_flags) / len(labels), abs=0.05)
