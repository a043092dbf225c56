"""Test BM25 search against brute-force scoring of every document for every benchmark item."""

import math
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_document,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_dicts, create_df
from wardcast.llm import lexical_search
from wardcast.llm.fp_tree import DocumentTree, TopKResults, QueryBatch, BM25Params
from wardcast.llm.lexical_search import search_documents
from wardcast.llm.queries import RANKED_DOCUMENTS_SQL, TABLES, ranked_documents

BENCHMARK_SCHEMA = TABLES["benchmark"]


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_bm25(
    docs: list[dict], items: list[dict], k: int = 10, k1: int = 8, b: int = 90
) -> list[dict]:
    term_freqs = [
        (doc["doc_id"], Counter(terms))
        for doc in docs
        if (terms := extract_terms(doc["text"]))
    ]
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    query_terms = defaultdict(set)
    for item in items:
        query_terms[item["item_id"]].update(extract_terms(item["text"]))

    def compute_score(terms: set, tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * len(term_freqs) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in terms & tf.keys()
        )

    rows = []
    for item_id, terms in query_terms.items():
        top_k = sorted(
            (-compute_score(terms, tf), doc_id)
            for doc_id, tf in term_freqs
            if doc_id is not None
        )[:k]
        ranked = (
            (rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )
        rows += [
            dict(zip(("item_id", "rank", "doc_id", "score"), (item_id, *hit)))
            for hit in ranked
        ]
    return rows


@settings(deadline=None)
@given(
    st.integers(1, 80),
    st.integers(1, 20),
    st.integers(1, 6),
    st.floats(0.02, 2),
    st.integers(0, 2**32),
)
def test_tree_search_returns_top_k_and_breaks_ties_by_lower_id(
    n_documents, n_terms, k, density, seed
):
    rng = np.random.default_rng(seed)
    bm25_params = BM25Params()
    tf = rng.poisson(density, (n_documents, n_terms))
    length_norms = rng.choice([10, 100, 700], n_documents)
    doc_ids = rng.permutation(n_documents) - 5
    weights = rng.choice([0, 0, 3, 900], (5, n_terms))
    query_idx, term_idx = weights.nonzero()
    queries = QueryBatch(
        term_idx, weights[query_idx, term_idx], query_idx.searchsorted(range(6))
    )
    top_k = TopKResults(5, k)
    for shard in np.array_split(np.arange(n_documents), min(n_documents, 2)):
        DocumentTree(
            tf[shard].astype(np.uint8), length_norms[shard], doc_ids[shard]
        ).search(queries, top_k, bm25_params)
    for scores, actual_scores, actual_ids in zip(
        weights @ bm25_params.saturated(tf, length_norms[:, None]).T,
        top_k.scores,
        top_k.doc_ids,
    ):
        assert (
            list(zip(-actual_scores, actual_ids[actual_scores > 0]))
            == sorted(zip(-scores[scores > 0], doc_ids[scores > 0]))[:k]
        )


def test_score_bounds_prune_duplicates_and_documents_without_rare_terms():
    tf = (
        np.random.default_rng(0)
        .poisson(3 / np.arange(1, 41) ** 1.5, (3000, 40))
        .astype(np.uint8)
    )
    tf[:1000] = 1
    tree = DocumentTree(tf, np.full(3000, 100), np.arange(3000)[::-1])
    top_k = TopKResults(1, 3)
    assert (
        tree.search(
            QueryBatch(np.array([38, 39]), np.array([900, 900]), np.array([0, 2])),
            top_k,
            BM25Params(),
        )
        < 100
    )
    assert top_k.doc_ids.tolist() == [[2000, 2001, 2002]]


@pytest.mark.parametrize(
    ("block_terms", "k1", "b"), [(50_000, 8, 90), (150, 8, 90), (50_000, 0, 100)]
)
def test_edge_case_rankings_match_brute_force_for_any_block_size(
    spark, monkeypatch, block_terms, k1, b
):
    monkeypatch.setattr(lexical_search, "SHARD_TERMS", 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(5 + n, n) for n in range(150)),
        *[generate_text(30, 7)] * 80,
        generate_text(60_000),
        "É é_A-b İ\x7fZ9",
    ]
    docs = [make_document(1000 - n, text) for n, text in enumerate(texts)]
    docs += [docs[20], make_document(None, generate_text(12, 3))]
    query_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(12, n) for n in range(15)),
        generate_text(3000, 99),
        "É",
        "a B z9",
        "unheard-of",
    ]
    items = [{"item_id": n, "text": text} for n, text in enumerate(query_texts)]
    items += [
        items[9],
        {"item_id": 9, "text": generate_text(4, 50)},
        {"item_id": None, "text": generate_text(9, 60)},
    ]
    extra_columns = make_conflicting_columns(
        "term", "terms", "n", "m", "score", "rank", "block"
    )
    input_dfs = create_documents_df(spark, docs, **extra_columns).repartition(
        3
    ), create_df(spark, items, BENCHMARK_SCHEMA | extra_columns)
    result_df = search_documents(
        *input_dfs, ranking=BM25Params(k1, b), block_terms=block_terms
    )
    assert_same_rows(collect_dicts(result_df), brute_force_bm25(docs, items, 10, k1, b))


@pytest.mark.parametrize(
    ("texts", "asked"),
    [([], ["a"]), (["a"], []), ([None, "?"], ["a"]), (["a"], [None, "b"])],
)
def test_no_matches_returns_empty_result(spark, texts, asked):
    items_df = create_df(
        spark,
        [{"item_id": n, "text": text} for n, text in enumerate(asked)],
        BENCHMARK_SCHEMA,
    )
    result_df = search_documents(create_documents_df(spark, texts), items_df)
    assert result_df.collect() == [] and [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_query_matches_reference_sql(spark, medium_tables):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{medium_tables}/{name}.parquet").create_view(name)
        expected = conn.sql(RANKED_DOCUMENTS_SQL).to_arrow_table().to_pylist()
    assert len(expected) > 100
    assert_same_rows(collect_dicts(ranked_documents(spark, medium_tables)), expected)
