"""Predefined corpus queries over a directory of Parquet tables, with DuckDB equivalents where expressible in SQL."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.chat import format_conversations, parse_turns, extract_loss_text
from wardcast.llm.context_mixing import fit_mixing_model, score_texts
from wardcast.llm.decontamination import with_benchmark_matches
from wardcast.llm.language import fit_language_trees, identify_languages
from wardcast.llm.lexical_search import search_documents
from wardcast.llm.nearest_neighbors import nearest_neighbors
from wardcast.llm.packing import pack_pieces
from wardcast.llm.quality import evaluate_quality
from wardcast.llm.shortest_pack import pack_shortest_first
from wardcast.llm.simhash import group_near_duplicates
from wardcast.llm.tokens import tokenize_into_pieces
from wardcast.llm.toxicity import TOXICITY_THRESHOLD, fit_on_documents, tag_toxicity
from wardcast.llm.unigrams import compute_unigram_scores
from wardcast.llm.warc import build_page_index, read_archives, write_archives
from wardcast.llm.whitening import (
    fit_whitening,
    identity_error,
    is_finite_vector,
    whiten,
)
from wardcast.operators.joins import join_on
from wardcast.session import materialize, make_work_path
from wardcast.sources.tables import conform_to_schema, table_path

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
WHITENED_COMPONENTS = 8


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from <data_dir>/<name>.parquet and conform it to its schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)),
        TABLES[name],
        f"The table {name}",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and the best match's edit distance and span."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    return with_benchmark_matches(docs, load(spark, sf_dir, "benchmark")).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "inline_outer(slice(matches, 1, 1)) AS (edit_distance, item_id, match_start, match_end)",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, then read them back and return the page index."""
    archive_dir = make_work_path(spark, "archives")
    write_archives(load(spark, sf_dir, "pages"), archive_dir)
    return build_page_index(read_archives(spark, archive_dir)).drop(
        "url", "file", "offset"
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest doc_id in its near-duplicate group."""
    groups = group_near_duplicates(
        load(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token training sequences."""
    pieces = tokenize_documents(load(spark, sf_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def tokenize_documents(
    docs: DataFrame,
    end_id: int = END_ID,
    tokenizer_dir: str | None = None,
    with_total: bool = False,
) -> DataFrame:
    """Tokenize documents into pieces that each fit in a sequence. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    texts = docs.select("doc_id", "text")
    return tokenize_into_pieces(
        texts,
        tokenizer_path,
        SEQUENCE_TOKENS,
        end_id,
        by_word=True,
        with_total=with_total,
    )


def shortest_pack_first_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences with at most 0.1% padding."""
    pieces = tokenize_documents(
        load(spark, sf_dir, "documents"), end_id=1, with_total=True
    )
    return pack_shortest_first(pieces.drop("piece"), SEQUENCE_TOKENS).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out to measure accuracy."""
    docs = load(spark, sf_dir, "documents").withColumn("held_out", _is_in_fold(2, of=4))
    predictions = identify_languages(
        docs, fit_language_trees(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "code_bits")


TURN_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM joined
"""


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and of the text under the loss mask."""
    parsed_df = format_conversations(turns).withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "learned": extract_loss_text(F.col("segments")),
        }
    )
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "sha2(array_join(transform(turns, t -> t.role || chr(10) || t.text || chr(10)), ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "is_valid",
        "is_complete",
    )


UNIGRAM_SCORES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, held_out, list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '') AS tokens
    FROM split_documents
), tokens AS (
    SELECT row_no, doc_id, held_out, unnest(tokens) AS token FROM docs
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
"""


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context-mixing model and a unigram baseline.

    A seventh of the documents are held out. Each model scans the texts separately and only the scores are joined, so
    no task needs two Python workers.
    """
    docs = load(spark, sf_dir, "documents").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )
    held_out = _is_in_fold(2, of=7)
    join_keys = ["doc_id", "text_hash"]
    mixing_scores = (
        score_texts(docs, fit_mixing_model(docs.filter(~held_out)))
        .drop("text")
        .dropDuplicates(join_keys)
    )
    scored = join_on(
        compute_unigram_scores(docs, ~held_out), mixing_scores, join_keys, "inner"
    ).withColumn("held_out", held_out)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_filter_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score perplexity under a model of the documents labeled high quality, and apply per-language thresholds."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    return evaluate_quality(docs, load(spark, sf_dir, "labels").filter("quality = 1"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A third of the labels are held out for evaluation."""
    held_out = _is_in_fold(1, of=3)
    docs = load(spark, sf_dir, "documents")
    tagged = tag_toxicity(
        docs, fit_on_documents(docs, load(spark, sf_dir, "labels").filter(~held_out))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return tagged.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of each embedding whose vec_id is divisible by 100."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return nearest_neighbors(vectors, vectors.filter("vec_id % 100 = 0"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize the embeddings to integers with a large offset and whiten them onto the top 8 principal components.

    Returns one row per vector and component. `deviation` is the vector's squared distance from the mean, scaled by n
    squared to make it an integer; it is null if it overflows a bigint.
    """
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings")).filter(
        is_finite_vector("embedding")
    )
    quantized_df = vectors.selectExpr(
        "vec_id",
        "transform(embedding, c -> floor(1024 * double(c)) + 100000D) AS embedding",
    )
    model = fit_whitening(quantized_df, WHITENED_COMPONENTS)

    def squared_deviation(x: Column, dimension: Column) -> Column:
        total = F.get(F.lit(model.moments.sums.tolist()), dimension).try_cast("bigint")
        diff = F.try_subtract(
            F.try_multiply(x.try_cast("bigint"), F.lit(model.moments.n)), total
        )
        return F.try_multiply(diff, diff)

    deviation = F.aggregate(
        F.transform("embedding", squared_deviation), F.lit(0).cast("bigint"), F.try_add
    )
    whitened_df = materialize(
        whiten(quantized_df, model).select(
            "vec_id", deviation.alias("deviation"), "whitened"
        )
    )
    return whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (position, whitened)"
    ).select(
        "vec_id",
        (F.col("position") + 1).alias("component"),
        F.lit(model.moments.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()), "position")
        .cast("double")
        .alias("explained"),
        F.lit(identity_error(whitened_df)).alias("identity_error"),
    )


RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), terms AS MATERIALIZED (
    SELECT is_item, id, term, count(*) AS tf FROM texts, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) found(term) GROUP BY ALL
), lengths AS (
    SELECT id, count(*) OVER () AS n_documents, 10 + 90 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
    FROM terms WHERE NOT is_item GROUP BY id
), postings AS (
    SELECT id, term, tf, m, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w
    FROM terms JOIN lengths USING (id) WHERE NOT is_item
), scores AS (
    SELECT i.id AS item_id, d.id AS doc_id,
        sum(w::BIGINT * (1000000000 * d.tf // (1000 * d.tf + 8 * m)))::BIGINT AS score
    FROM terms i JOIN postings d USING (term) WHERE i.is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return search_documents(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether a row is in `fold` out of `of` folds, by the CRC-32 of its doc_id string. Null ids are in none."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
