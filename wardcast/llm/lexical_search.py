"""Exact BM25 search of a whole corpus for a table of query items, using FP-trees of the documents.

Texts are read once. Each is reduced to its length and a term vector restricted to the query terms, and all statistics
are computed from these vectors. Each task indexes them in a series of bounded-size trees and carries every item's top
k documents from tree to tree, so the pruning threshold keeps rising. Only each task's top k per item are shuffled.

Items that fit in one block are broadcast. Otherwise, item blocks are cogrouped with shards of the term vectors.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardcast.functions.expressions import named_exprs
from wardcast.llm.arrays import chunks, to_list_array, to_struct_array
from wardcast.llm.fp_tree import DocumentTree, TopKResults, QueryBatch, BM25Params
from wardcast.llm.frames import build_hash_filter, stored, with_text_fields
from wardcast.llm.texts import Texts, WordSpans
from wardcast.operators.joins import look_up
from wardcast.session import materialize

# Target number of (item, term) pairs per block and (document, term) pairs per shard.
BLOCK_TERMS = 50_000
SHARD_TERMS = 4_000_000
# Maximum documents per tree. A tree holds fewer if documents x terms would exceed TREE_CELLS.
TREE_DOCUMENTS = 4096
TREE_CELLS = 8_000_000
_TERM_VECTOR_FIELDS = {"n": "bigint", "terms": "array<bigint>", "tfs": "array<int>"}


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    ranking: BM25Params = BM25Params(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return each item's top k documents with a positive score: `item_id`, 1-based `rank`, `doc_id` and `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters in the full `text`, with A-Z lowercased; null text
    has no terms. Terms are identified by 64-bit hashes. Given N documents with terms and L terms in total, a document
    with n terms has the length norm m = 100 - b + b n N div L. A term with document frequency df has the weight
    w = floor(1000 ln((2 N + 2) / (2 df + 1))). The score is the sum of w (10^9 tf div (1000 tf + k1 m)) over the
    item's distinct terms. Ties are broken by ascending doc_id.

    Rows with the same item_id, including null, form one item with the union of their terms. Duplicate documents are
    counted and ranked separately. Documents with a null doc_id count toward the statistics but are not ranked. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"A search returns one document or more, not {k}")
    query_terms = with_text_fields(
        items.select("item_id", "text"), _term_vectors, _TERM_VECTOR_FIELDS
    )
    query_terms = materialize(
        query_terms.selectExpr("item_id", "explode_outer(terms) AS term")
        .dropna(subset="term")
        .distinct()
    )
    # The filter's few false positives are harmless because they match no item downstream.
    is_wanted = build_hash_filter(query_terms, "term")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    vectors = stored(
        with_text_fields(
            texts, lambda chunk: _term_vectors(chunk, is_wanted), _TERM_VECTOR_FIELDS
        ).drop("text")
    )
    n_documents, n_terms = vectors.selectExpr(
        "count_if(n > 0)", "greatest(sum(n), 1)"
    ).first()

    idf_expr = f"floor(1000 * ln({2 * n_documents + 2}D / (2 * df + 1)))"
    weights = (
        _document_frequencies(vectors)
        .selectExpr("*", f"{idf_expr} AS weight")
        .where("weight > 0")
    )
    weighted_terms = materialize(look_up(query_terms, weights, ["term"], "item_id"))
    b = ranking.b_percent
    norm_expr = (
        f"{100 - b} + (cast(n AS decimal(20,0)) * {b * n_documents}) DIV {n_terms} AS m"
    )
    candidates = vectors.where("doc_id IS NOT NULL AND size(terms) > 0").selectExpr(
        "doc_id", norm_expr, "terms", "tfs"
    )

    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    hits = _top_k_per_partition(weighted_terms, candidates, k, ranking, block_terms)
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )


def _term_vectors(
    strings: pa.Array, is_wanted: Callable | None = None
) -> pa.StructArray:
    """Return each text's total term count, plus the distinct terms that pass the filter and their frequencies."""
    texts = Texts.of(pc.ascii_lower(strings))
    words = WordSpans(
        texts,
        (texts.data - ord("a") < 26)
        | (texts.data - ord("0") < 10)
        | (texts.data >= 0x80),
    )
    terms = words.hashes.view(np.int64)
    text_idx = words.text
    if is_wanted:
        match_idx = np.flatnonzero(is_wanted(terms))
        terms = terms[match_idx]
        text_idx = text_idx[match_idx]
    term_codes, terms = pd.factorize(terms)
    pairs, tfs = np.unique(text_idx << 32 | term_codes, return_counts=True)
    return to_struct_array(
        n=np.diff(words.bounds),
        terms=to_list_array(pairs >> 32, terms[pairs & 0xFFFFFFFF], len(strings)),
        tfs=to_list_array(pairs >> 32, tfs.astype(np.int32), len(strings)),
    )


def _document_frequencies(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*named_exprs(df="count(*)"))
    )


def _top_k_per_partition(
    items: DataFrame, vectors: DataFrame, k: int, ranking: BM25Params, block_terms: int
) -> DataFrame:
    """Return (item_id, doc_id, score) rows that form a superset of each item's global top k."""
    schema = (
        StructType([items.schema["item_id"]]).add("doc_id", "long").add("score", "long")
    )
    n_blocks = math.ceil(items.count() / block_terms)
    if n_blocks <= 1:
        block = items.sparkSession.sparkContext.broadcast(items.toArrow())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _search(block.value, batches, k, ranking).to_batches()

        return vectors.mapInArrow(search_partition, schema)

    n_shards = math.ceil(
        vectors.selectExpr("greatest(sum(size(terms)), 1)").first()[0] / SHARD_TERMS
    )
    blocks = items.selectExpr(
        "*",
        f"pmod(hash(item_id), {n_blocks}) AS block",
        f"explode(sequence(1, {n_shards})) AS shard",
    )
    shards = vectors.selectExpr(
        "*",
        f"explode(sequence(0, {n_blocks - 1})) AS block",
        f"pmod(hash(doc_id), {n_shards}) + 1 AS shard",
    )
    cogrouped = blocks.groupBy("block", "shard").cogroup(
        shards.groupBy("block", "shard")
    )
    return cogrouped.applyInArrow(
        lambda block, shard: _search(block, shard.to_batches(), k, ranking), schema
    )


def _search(
    block: pa.Table, batches: Iterable[pa.RecordBatch], k: int, ranking: BM25Params
) -> pa.Table:
    """Return the top k documents in `batches` for each item in a block of (item_id, term, df, weight) rows."""
    item_ids = block["item_id"].unique()
    block = block.append_column(
        "item", pc.index_in(block["item_id"], item_ids)
    ).sort_by("item")
    item_idx, terms, weights = (
        block[name].to_numpy() for name in ("item", "term", "weight")
    )
    term_index = pd.Index(
        block.sort_by([("df", "descending"), ("term", "ascending")])["term"]
        .unique()
        .to_numpy()
    )
    queries = QueryBatch(
        term_index.get_indexer(terms),
        weights,
        item_idx.searchsorted(np.arange(len(item_ids) + 1)),
    )
    top_k = TopKResults(len(item_ids), k)
    cells_per_doc = max(len(term_index), len(item_ids), TREE_CELLS // TREE_DOCUMENTS)
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in chunks(np.full(len(batch), cells_per_doc), TREE_CELLS)
    ):
        col_idx = term_index.get_indexer(docs["terms"].flatten().to_numpy())
        tfs = docs["tfs"].flatten().to_numpy()
        if (is_query_term := col_idx >= 0).any():
            tf = np.zeros((len(docs), len(term_index)), np.min_scalar_type(tfs.max()))
            tf[
                pc.list_parent_indices(docs["terms"]).to_numpy()[is_query_term],
                col_idx[is_query_term],
            ] = tfs[is_query_term]
            DocumentTree(tf, docs["m"].to_numpy(), docs["doc_id"].to_numpy()).search(
                queries, top_k, ranking
            )
    hit_idx = top_k.scores.nonzero()
    return pa.table(
        {
            "item_id": item_ids.take(hit_idx[0]),
            "doc_id": top_k.doc_ids[hit_idx],
            "score": top_k.scores[hit_idx],
        }
    )
