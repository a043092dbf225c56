"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained and scored with joins.

Each n-gram is encoded as its token ids packed into one long, with the most recent token in the lowest bits. Ids start
at 1, so all orders can share one table.

The model stores one additive weight per observed n-gram: its gain over backing off, plus the back-off weight it applies
to the next token. These terms telescope, so a text's log probability is a per-token constant plus the weights of all
its n-grams, and scoring is a single equi-join. The most frequent n-grams would be that join's hot keys, so they are
broadcast instead, and a fixed-size Bloom filter keeps most unseen n-grams out of the shuffle.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs
from wardcast.llm.arrays import (
    to_list_array,
    bounds_to_row_indices,
    reduce_rows,
    to_struct_array,
)
from wardcast.llm.frames import (
    SLICE_BYTES,
    nest_columns,
    find_frequency_threshold,
    skew_join,
    scratch_space,
    stored,
    normalized_text,
    unnest_columns,
    with_joined_sums,
    with_text_fields,
)
from wardcast.llm.texts import slice_by_bytes
from wardcast.session import ship_package

BEGIN, END, FIRST_FREE_ID = 1, 2, 3
MAX_BROADCAST_GRAMS = 500_000
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# The Bloom filter's size in longs, and the moduli that select an n-gram's two bits within a long. All are prime.
_FILTER_WORDS, _FILTER_BITS = 1_048_573, (59, 61)

# Maps texts to a flat array of token ids (FIRST_FREE_ID and above) and each text's offsets into it.
type Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Maps texts and token ids to each text's log probability and prediction count for content the ids do not encode.
type Spell = Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray]]
type Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model. `table` holds `gram`, `weight` and `uses` for each observed n-gram.

    `orderless` holds the unigram log probability of each token id. All logarithms are base 10.
    """

    table: DataFrame
    per_token: float
    orderless: np.ndarray
    tokenize: Tokenize
    order: int
    spell: Spell | None = None


def max_vocab_size(order: int) -> int:
    """Return the largest vocabulary size for which an n-gram of this order fits in one long."""
    return 1 << 63 // order


def fit_ngram_model(
    docs: DataFrame, tokenize: Tokenize, vocab_size: int, order: int = 3
) -> NgramModel:
    """Fit on the full `text` of every row. Token ids must be below `vocab_size`. Empty input gives a uniform model."""
    if vocab_size > max_vocab_size(order):
        raise ValueError(
            f"An order of {order} allows at most {max_vocab_size(order)} token ids"
        )
    uniform_prob = 1 / (vocab_size - END)
    with scratch_space(docs.sparkSession) as store:
        counts, weight_dfs, lower_probs = (
            _adjusted_counts(docs, tokenize, order, store),
            [],
            uniform_prob,
        )
        for n in range(1, order + 1):
            backoffs, ngrams = _estimate_order(
                counts[n], lower_probs, n, 63 // order, store
            )
            ngrams = store(ngrams) if n < order else stored(ngrams.drop("probability"))
            weight_dfs += [backoffs, ngrams.drop("probability")]
            lower_probs = ngrams.drop("weight", "uses")
        *lower_dfs, top_order_df = weight_dfs
        merged = (
            reduce(DataFrame.union, lower_dfs)
            .groupBy("gram")
            .agg(*named_exprs(weight="sum(weight)", uses="max(uses)"))
        )
        table = stored(merged).union(top_order_df)
        ids, frequencies = (
            column.to_numpy()
            for column in counts[1].select("gram", "uses").toArrow().columns
        )
    empty_context_weight = (
        table.where("gram = 0").agg(F.expr("zeroifnull(sum(weight))")).first()[0]
    )
    unigram_logprobs = np.log10(
        (np.bincount(ids, frequencies, vocab_size) + 1)
        / (frequencies.sum() + vocab_size - END)
    )
    return NgramModel(
        table,
        empty_context_weight + math.log10(uniform_prob),
        unigram_logprobs,
        tokenize,
        order,
    )


def compute_perplexities(
    docs: DataFrame, model: NgramModel, max_broadcast_grams: int = MAX_BROADCAST_GRAMS
) -> DataFrame:
    """Drop `text` and add or replace `n_tokens` (including the end token), `perplexity` and `disorder`.

    Perplexity is normalized per prediction: one per token, plus any added by the model's `spell`. `disorder` is the
    ratio of token perplexity to unigram perplexity, so it measures token order rather than token choice.
    Texts are not truncated, and a null text is scored as just the end token. Duplicate rows are preserved, and empty
    input gives empty output.
    """
    is_frequent = F.col("uses") >= find_frequency_threshold(
        model.table, "uses", max_broadcast_grams
    )
    frequent_df, rare_df = (
        model.table.where(cond).select("gram", "weight")
        for cond in (is_frequent, ~is_frequent)
    )
    grams, weights = (column.to_numpy() for column in frequent_df.toArrow().columns)
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (
            pd.Index(grams),
            np.append(weights, 0),
            _build_bloom_filter(rare_df),
            model.orderless,
        )
    )
    tokenize = model.tokenize
    order = model.order
    spell = model.spell
    per_token = model.per_token

    def score_frequent(strings: pa.Array) -> pa.StructArray:
        index, weights, bloom_filter, unigram_logprobs = model_bc.value
        ids, bounds = tokenize(strings)
        unigram_scores = (
            reduce_rows(unigram_logprobs.take(ids), bounds) + unigram_logprobs[END]
        )
        grams, bounds = _extract_ngrams(ids, bounds, order)
        grams = grams.ravel()
        n_tokens = np.diff(bounds) - 1
        bounds = bounds * order
        weight_idx = index.get_indexer(grams)
        rare_idx = np.flatnonzero(weight_idx < 0)
        rare_idx = rare_idx[_might_contain(bloom_filter, grams[rare_idx])]
        spelling_scores, n_spelling_predictions = (
            spell(strings, ids) if spell else (np.zeros(len(strings)), 0)
        )
        return to_struct_array(
            n_tokens=n_tokens,
            n_predictions=n_tokens + n_spelling_predictions,
            weight=reduce_rows(weights[weight_idx], bounds) + n_tokens * per_token,
            spelled=spelling_scores,
            by_frequency=unigram_scores,
            rare=to_list_array(
                bounds_to_row_indices(bounds)[rare_idx], grams[rare_idx], len(strings)
            ),
        )

    logprob_fields = dict.fromkeys(("weight", "spelled", "by_frequency"), "double")
    fields = {
        "n_tokens": "bigint",
        "n_predictions": "bigint",
        **logprob_fields,
        "rare": "array<bigint>",
    }
    scored_df = with_text_fields(
        docs.select(nest_columns(docs, "text"), "text"), score_frequent, fields
    )
    scored_df = with_joined_sums(scored_df.drop("text"), "rare", rare_df)
    metrics = named_exprs(
        perplexity="pow(10, -(weight + spelled) / n_predictions)",
        disorder="pow(10, (by_frequency - weight) / n_tokens)",
    )
    return unnest_columns(
        scored_df.select("row", "n_tokens", *metrics),
        ["n_tokens", "perplexity", "disorder"],
    )


def _extract_ngrams(
    ids: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with BEGIN and END. Return the n-grams of every order ending at each token, and the new offsets."""
    bounds = bounds + 2 * np.arange(len(bounds))
    tokens = np.zeros(bounds[-1], np.int64)
    tokens[bounds[:-1]], tokens[bounds[1:] - 1] = BEGIN, END
    tokens[tokens == 0] = ids
    grams = [tokens]
    for _ in range(1, order):
        contexts = np.roll(grams[-1], 1)
        contexts[bounds[:-1]] = grams[-1][bounds[:-1]]
        grams.append(contexts << 63 // order | tokens)
    return np.stack(grams, axis=1), bounds


def _adjusted_counts(
    docs: DataFrame, tokenize: Tokenize, order: int, store: Store
) -> dict[int, DataFrame]:
    """Return a DataFrame per order with each `gram`, its raw count `uses` and its adjusted count `a`.

    The adjusted count is the raw count at the highest order, and the number of distinct preceding tokens otherwise.
    """
    ship_package(docs.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings in (
            chunk
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], SLICE_BYTES)
        ):
            grams, bounds = _extract_ngrams(*tokenize(strings), order)
            yield pa.record_batch(
                list(np.unique_counts(np.delete(grams[:, -1], bounds[:-1]))),
                ["gram", "uses"],
            )

    partial_counts = docs.select(normalized_text()).mapInArrow(
        count_ngrams, "gram bigint, uses bigint"
    )
    counts_by_order = {
        order: store(
            partial_counts.groupBy("gram").agg(
                *named_exprs(a="sum(uses)", uses="sum(uses)")
            )
        )
    }
    for n in range(order - 1, 0, -1):
        by_suffix = counts_by_order[n + 1].groupBy(
            _ngram_suffix(63 // order * n).alias("gram")
        )
        counts_by_order[n] = store(
            by_suffix.agg(*named_exprs(a="count(*)", uses="sum(uses)"))
        )
    return counts_by_order


def _estimate_order(
    counts: DataFrame,
    lower_probs: DataFrame | float,
    n: int,
    bits_per_token: int,
    store: Store,
) -> tuple[DataFrame, DataFrame]:
    """Return the context back-off weights of order `n`, and its n-grams with their weight and `probability`.

    `lower_probs` holds the probabilities of order n - 1, or the uniform token probability when n is 1.
    """
    discounts = _estimate_discounts(
        dict(counts.where("a <= 4").groupBy("a").count().collect())
    )
    discount = F.lit(discounts)[F.least("a", F.lit(3)) - 1]
    ngrams = counts.withColumn("context", F.shiftright("gram", bits_per_token))
    backoff_mass = (F.sum(discount) / F.sum("a")).alias("left_over")
    contexts = store(
        ngrams.groupBy("context").agg(
            backoff_mass, *named_exprs(total="sum(a)", uses="sum(uses)")
        )
    )
    ngrams = skew_join(ngrams, contexts.drop("uses"), "context")
    ngrams = ngrams.select(
        "gram",
        "uses",
        "left_over",
        ((F.col("a") - discount) / F.col("total")).alias("own"),
    )
    if n == 1:
        ngrams = ngrams.withColumn("lower", F.lit(lower_probs))
    else:
        with_suffix = store(ngrams).withColumn(
            "suffix", _ngram_suffix(bits_per_token * (n - 1))
        )
        ngrams = skew_join(with_suffix, lower_probs.toDF("suffix", "lower"), "suffix")
    return contexts.selectExpr(
        "context AS gram", "log10(left_over) AS weight", "uses"
    ), ngrams.selectExpr(
        "gram",
        "log10(1 + own / (left_over * lower)) AS weight",
        "uses",
        "own + left_over * lower AS probability",
    )


def _ngram_suffix(n_bits: int) -> Column:
    return F.col("gram").bitwiseAND((1 << n_bits) - 1)


def _estimate_discounts(count_freqs: dict[int, int]) -> list[float]:
    """Estimate one order's three discounts from the number of n-grams with each count from 1 to 4."""
    if len(count_freqs) == 4:
        ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        discounts = [
            count - (count + 1) * ratio * count_freqs[count + 1] / count_freqs[count]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def _build_bloom_filter(grams: DataFrame) -> np.ndarray:
    mask_expr = " | ".join(
        f"shiftleft(1L, int(gram % {modulus}))" for modulus in _FILTER_BITS
    )
    by_word = grams.groupBy((F.col("gram") % _FILTER_WORDS).alias("word"))
    with scratch_space(grams.sparkSession) as store:
        nonzero_words = store(
            by_word.agg(*named_exprs(bits=f"bit_or({mask_expr})"))
        ).toArrow()
    words = np.zeros(_FILTER_WORDS, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _might_contain(bloom_filter: np.ndarray, grams: np.ndarray) -> np.ndarray:
    words = bloom_filter[grams % _FILTER_WORDS]
    return (
        reduce(np.bitwise_and, (words >> grams % modulus for modulus in _FILTER_BITS))
        & 1
        == 1
    )
