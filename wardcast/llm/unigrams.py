"""A unigram language model with add-one (Laplace) smoothing, used as the baseline for other language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words are broadcast. These are
the hot keys, so the join for the remaining words is small and free of skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs
from wardcast.llm.arrays import (
    to_list_array,
    reduce_rows,
    release_memory,
    to_struct_array,
)
from wardcast.llm.frames import (
    nest_columns,
    find_frequency_threshold,
    stored,
    normalized_text,
    unnest_columns,
    with_joined_sums,
    with_text_fields,
)
from wardcast.llm.texts import slice_by_bytes, split_on_whitespace
from wardcast.session import ship_package

MAX_BROADCAST_WORDS = 250_000
MAX_BROADCAST_WORD_BYTES = 64
# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
# Tokenization needs about 20x the input size in memory.
_SLICE_BYTES = 3 << 20


def compute_unigram_scores(
    docs: DataFrame, is_training: Column, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Score each document, dropping `text` and adding or replacing `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end-of-text token is appended. `base_score` is the sum
    of log10((c + 1) / (N + V + 1)) over the tokens, where c is a token's count among the N tokens (V distinct) of the
    rows where `is_training` is true. `n_known` counts the tokens with c > 0. Text is never truncated, and null is
    treated as empty. Duplicate rows are counted and preserved. Without training rows every score is 0, and empty input
    gives empty output.
    """
    training_flag = F.coalesce(is_training, F.lit(False)).alias("trains")
    counts = stored(_count_tokens(docs.select(training_flag, normalized_text())))
    n_tokens, n_distinct, n_end_tokens = counts.agg(
        *named_exprs(
            n="zeroifnull(sum(c))",
            v="count_if(c > 0)",
            ends=f"zeroifnull(max(if(word = '{_END_TOKEN}', c, 0)))",
        )
    ).first()
    short_words = counts.filter(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    frequent_words = short_words.filter(
        F.col("uses")
        >= find_frequency_threshold(short_words, "uses", max_broadcast_words)
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        frequent_words.select("word", "c").toArrow().combine_chunks()
    )

    def score_frequent_words(texts: pa.Array) -> pa.StructArray:
        words = split_on_whitespace(pc.ascii_lower(texts))
        tokens = words.strings()
        vocab_indices = pc.index_in(tokens, broadcast_counts.value["word"])
        train_counts = (
            broadcast_counts.value["c"].take(vocab_indices).fill_null(0).to_numpy()
        )
        rare_indices = pc.indices_nonzero(vocab_indices.is_null()).to_numpy()
        return to_struct_array(
            n_tokens=np.diff(words.bounds) + 1,
            n_known=reduce_rows(np.sign(train_counts), words.bounds)
            + (n_end_tokens > 0),
            log_counts=reduce_rows(np.log10(train_counts + 1), words.bounds)
            + math.log10(n_end_tokens + 1),
            rare=to_list_array(
                words.text[rare_indices],
                tokens.take(rare_indices).cast(pa.string()),
                len(texts),
            ),
        )

    fields = {
        "n_tokens": "bigint",
        "n_known": "bigint",
        "log_counts": "double",
        "rare": "array<string>",
    }
    scored = with_text_fields(
        docs.select(nest_columns(docs, "text"), "text"),
        score_frequent_words,
        fields,
        _SLICE_BYTES,
    )
    known_words = counts.filter("c > 0").selectExpr(
        "word", "1L AS n_known", "log10(c + 1) AS log_counts"
    )
    scored = with_joined_sums(scored.drop("text"), "rare", known_words).withColumns(
        {
            "train_tokens": F.lit(n_tokens).cast("bigint"),
            "base_score": F.col("log_counts")
            - F.col("n_tokens") * math.log10(n_tokens + n_distinct + 1),
        }
    )
    return unnest_columns(scored, ["n_tokens", "n_known", "train_tokens", "base_score"])


def _count_tokens(docs: DataFrame) -> DataFrame:
    """Count the occurrences of each `word` in the training rows (`c`) and in all rows (`uses`)."""
    ship_package(docs.sparkSession)

    def count_slice(texts: pa.Array) -> pa.Table:
        words, frequencies = (
            split_on_whitespace(pc.ascii_lower(texts))
            .strings()
            .value_counts()
            .flatten()
        )
        words = pa.concat_arrays([words.cast(pa.string()), pa.array([_END_TOKEN])])
        return pa.table({"word": words, "uses": np.append(frequencies, len(texts))})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            for is_training in (False, True):
                for texts in slice_by_bytes(
                    batch["text"].filter(pc.equal(batch["trains"], is_training)),
                    8 * _SLICE_BYTES,
                ):
                    counts = pa.concat_tables(
                        map(count_slice, slice_by_bytes(texts, _SLICE_BYTES))
                    )
                    counts = counts.group_by("word", use_threads=False).aggregate(
                        [("uses", "sum")]
                    )
                    yield from counts.append_column(
                        "trains", pa.repeat(is_training, len(counts))
                    ).to_batches()

    partial_counts = docs.mapInArrow(
        count_partition, "word string, uses_sum bigint, trains boolean"
    )
    return partial_counts.groupBy("word").agg(
        *named_exprs(c="sum(if(trains, uses_sum, 0))", uses="sum(uses_sum)")
    )
