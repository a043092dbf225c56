"""Quality filtering: drop documents whose perplexity under a model of trusted text is unusually high for the language.

The vocabulary is every word that occurs more than once in the trusted text, with case and punctuation preserved. An
out-of-vocabulary (OOV) word is scored in two parts: a word-shape token, and its spelling under a byte-level model.
Plausible new words therefore get a small penalty, while gibberish, navigation menus, all-caps text and runs of symbols
get a large one. Each consecutive repeat of a word is a different token, which also penalizes keyword stuffing.

Word choice varies so much between clean texts that perplexity alone does not reveal scrambled word order, so word
order has its own metric (`disorder`) and threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.expressions import named_exprs
from wardcast.llm.arrays import sizes_to_bounds, distinct, concat_ranges, reduce_rows
from wardcast.llm.byte_grams import count_grams, extract_byte_windows
from wardcast.llm.frames import (
    SLICE_BYTES,
    limit_texts,
    nest_columns,
    sample_documents,
    normalized_text,
    unnest_columns,
)
from wardcast.llm.kneser_ney import (
    FIRST_FREE_ID,
    NgramModel,
    Spell,
    fit_ngram_model,
    max_vocab_size,
    compute_perplexities,
)
from wardcast.llm.language import ContextTree
from wardcast.llm.texts import Texts, WordSpans, slice_by_bytes, split_on_whitespace
from wardcast.operators.joins import look_up
from wardcast.session import materialize, ship_package

VERDICT_COLUMNS = (
    "n_tokens",
    "perplexity",
    "threshold",
    "disorder",
    "disorder_threshold",
    "keep",
)
# Quantiles come from an exact histogram of all documents, with bins 0.1% of perplexity wide.
_BINS_PER_NAT = 1000
# Low-quality text dominates the upper quantiles of unverified documents, but reaches the median only as a majority.
_MAX_UNCHECKED_QUANTILE = 0.5

# Character classes used in word shapes. Any other character, such as a lowercase letter, is class 0.
_CHAR_CLASSES = (punctuation, ascii_uppercase, digits, ".?!", ",;:")
_BYTE_TO_CHAR_CLASS = np.array(
    [
        max(
            (k for k, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars),
            default=0,
        )
        for byte in range(256)
    ]
)
# A word shape consists of the character classes of the first byte and the last two bytes.
_WORD_SHAPE_DIMS = (len(_CHAR_CLASSES) + 1,) * 3
_MAX_REPEATS = 64
_FIRST_REPEAT_ID = FIRST_FREE_ID + math.prod(_WORD_SHAPE_DIMS)
_FIRST_WORD_ID = _FIRST_REPEAT_ID + _MAX_REPEATS
# Bytes of context in the spelling model. The alphabet bounds the number of n-grams, so all counts can be broadcast.
_SPELLING_ORDER = 2


@dataclass(frozen=True)
class QualityConfig:
    """Threshold and training settings for the quality filter.

    A language's perplexity threshold is `tolerance` times the `quantile` of its perplexities. Short texts give little
    evidence, so every text also gets the tolerance of `grace_tokens` extra tokens. The disorder threshold is
    `disorder_tolerance` times the same quantile of disorder. A mean over few tokens has higher variance, so for a text
    of n tokens that factor is raised to the power sqrt(1 + 100 / n).

    The model is trained on at most `max_training_documents` whole texts, sampled by hash and limited to
    `max_training_bytes` in total.
    """

    order: int = 3
    max_training_documents: int = 5_000
    max_training_bytes: int = 64 << 20
    quantile: float = 0.9
    tolerance: float = 3.0
    grace_tokens: int = 10
    disorder_tolerance: float = 1.4


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the words that have their own token id."""

    words: np.ndarray

    @property
    def n_ids(self) -> int:
        return _FIRST_WORD_ID + len(self.words)

    def tokenize(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_on_whitespace(strings)
        keys, repeats = _word_keys(words)
        shape_positions = (
            words.starts,
            np.maximum(words.ends - 2, words.starts),
            words.ends - 1,
        )
        shapes = np.ravel_multi_index(
            [_BYTE_TO_CHAR_CLASS[words.texts.data[pos]] for pos in shape_positions],
            _WORD_SHAPE_DIMS,
        )
        oov_ids = np.where(
            repeats > 0, _FIRST_REPEAT_ID + repeats - 1, FIRST_FREE_ID + shapes
        )
        vocab_idx = pc.index_in(keys, pa.array(self.words)).fill_null(-1).to_numpy()
        return (
            np.where(vocab_idx < 0, oov_ids, _FIRST_WORD_ID + vocab_idx),
            words.bounds,
        )


def fit_quality_model(
    trusted_docs: DataFrame, config: QualityConfig = QualityConfig()
) -> NgramModel:
    """Fit a Kneser-Ney model on the `text` of all given rows, with a byte-level spelling model for OOV words."""
    ship_package(trusted_docs.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings in (
            chunk
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], SLICE_BYTES)
        ):
            yield pa.record_batch(
                list(np.unique_counts(_word_keys(split_on_whitespace(strings))[0])),
                ["word", "n"],
            )

    word_counts = (
        trusted_docs.select(normalized_text())
        .mapInArrow(count_words, "word bigint, n bigint")
        .groupBy("word")
        .agg(*named_exprs(n="sum(n)"))
    )
    # Words seen only once fall back to their shape tokens, which lets the model learn the OOV rate.
    vocab_df = materialize(word_counts.filter("n > 1").select("word"))
    if _FIRST_WORD_ID + vocab_df.count() > max_vocab_size(config.order):
        raise ValueError(
            f"The trusted text has too many different words for an order of {config.order}"
        )
    vocabulary = Vocabulary(np.sort(vocab_df.toArrow()["word"].to_numpy()))
    model = fit_ngram_model(
        trusted_docs, vocabulary.tokenize, vocabulary.n_ids, config.order
    )
    return (
        model
        if trusted_docs.isEmpty()
        else replace(model, spell=_fit_spelling_model(trusted_docs, vocabulary))
    )


def evaluate_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Score rows of `doc_id`, `lang` and `text`, dropping `text` and adding VERDICT_COLUMNS.

    Documents whose doc_id is in `trusted_ids` are split in half by text hash. The model is trained on a bounded sample
    of one half. The other half is unseen by the model, like the rest of the corpus, so it is used to calibrate each
    language's quantile. A language with no calibration documents uses all of its documents instead, with the quantile
    capped at the median.

    A null language is its own group, null text is treated as empty, and a null id is never trusted. Texts are not
    truncated. A document is kept unless a metric exceeds its threshold, and all are kept if none is trusted. Duplicate
    rows are preserved in the output but deduplicated for training. Input columns named like the output columns are
    replaced, and empty input gives an empty result.
    """
    is_train_split = F.xxhash64(normalized_text()) % 2 == 0
    train_sample = (
        sample_documents(docs, [trusted_ids], 2 * config.max_training_documents)
        .filter(is_train_split)
        .distinct()
    )
    model = fit_quality_model(
        limit_texts(
            train_sample, config.max_training_documents, config.max_training_bytes
        ),
        config,
    )
    df = docs.select(
        nest_columns(docs, "text"),
        "doc_id",
        "lang",
        is_train_split.alias("may_train"),
        "text",
    )
    trusted_flags = (
        trusted_ids.select("doc_id", F.lit(True).alias("trusted"))
        .filter("doc_id IS NOT NULL")
        .distinct()
    )
    df = look_up(
        materialize(compute_perplexities(df, model)),
        trusted_flags,
        ["doc_id"],
        "perplexity",
        how="left",
    )
    quantiles = _quantiles_by_language(
        df.withColumn("is_yardstick", F.expr("trusted <=> true AND NOT may_train")),
        config,
    )
    thresholds = named_exprs(
        threshold=f"usual_perplexity * pow({config.tolerance}D, 1 + {config.grace_tokens} / n_tokens)",
        disorder_threshold=f"usual_disorder * pow({config.disorder_tolerance}D, sqrt(1 + 100 / n_tokens))",
    )
    df = look_up(df, quantiles, ["lang"], "doc_id").select("*", *thresholds)
    keep = F.expr("perplexity <= threshold AND disorder <= disorder_threshold")
    return unnest_columns(df.withColumn("keep", keep), VERDICT_COLUMNS)


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    join_keys = ["doc_id", "content_hash"]
    df = docs.select(
        nest_columns(docs),
        "doc_id",
        "lang",
        "text",
        F.xxhash64(normalized_text(), "lang").alias("content_hash"),
    )
    rejected = (
        evaluate_quality(df.drop("row"), trusted_ids, config)
        .filter("NOT keep")
        .select(*join_keys)
        .distinct()
    )
    return unnest_columns(
        look_up(
            df.select("row", *join_keys), rejected, join_keys, "doc_id", how="left_anti"
        )
    )


def _quantiles_by_language(df: DataFrame, config: QualityConfig) -> DataFrame:
    """Compute usual_perplexity and usual_disorder per `lang`. Tasks pre-aggregate counts per bin to avoid skew."""

    def quantile_expr(metric: str) -> str:
        bin_expr = f"floor({_BINS_PER_NAT} * ln({metric})) + 1"
        calibration_quantile, fallback_quantile = (
            f"percentile_disc({fraction}D) WITHIN GROUP (ORDER BY {value})"
            for fraction, value in (
                (config.quantile, f"if(is_yardstick, {bin_expr}, NULL)"),
                (min(config.quantile, _MAX_UNCHECKED_QUANTILE), bin_expr),
            )
        )
        return f"exp(coalesce({calibration_quantile}, {fallback_quantile}) / {_BINS_PER_NAT})"

    return df.groupBy("lang").agg(
        *named_exprs(
            usual_perplexity=quantile_expr("perplexity"),
            usual_disorder=quantile_expr("disorder"),
        )
    )


def _fit_spelling_model(trusted_docs: DataFrame, vocabulary: Vocabulary) -> Spell:
    """Fit a prediction by partial matching (PPM) model on the words seen once, which best resemble unseen words."""

    def get_oov_words(strings: pa.Array) -> Texts:
        return _extract_oov_words(strings, vocabulary.tokenize(strings)[0])[0]

    counts_df = count_grams(
        trusted_docs.selectExpr("0 AS label", "text"),
        range(_SPELLING_ORDER + 1),
        get_oov_words,
    )
    grams, counts = (
        column.to_numpy() for column in counts_df.select("gram", "n").toArrow().columns
    )
    tree = trusted_docs.sparkSession.sparkContext.broadcast(
        ContextTree(grams, counts, _SPELLING_ORDER)
    )

    def score_spelling(
        strings: pa.Array, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words, text_idx = _extract_oov_words(strings, ids)
        windows, window_idx = distinct(extract_byte_windows(words, _SPELLING_ORDER))
        bits = reduce_rows(
            tree.value.code_lengths(windows).take(window_idx), words.bounds
        )
        # A repeat adds no information, so it incurs its spelling cost but is not counted, which would dilute the mean.
        is_first_in_run = ids[ids < _FIRST_WORD_ID] < _FIRST_REPEAT_ID
        return -math.log10(2) * np.bincount(text_idx, bits, len(strings)), np.bincount(
            text_idx[is_first_in_run], minlength=len(strings)
        )

    return score_spelling


def _extract_oov_words(strings: pa.Array, ids: np.ndarray) -> tuple[Texts, np.ndarray]:
    """Return the OOV words, each terminated by a space, and the index of the text that each came from."""
    words = split_on_whitespace(strings)
    oov_idx = np.flatnonzero(ids < _FIRST_WORD_ID)
    sizes = words.lengths[oov_idx] + 1
    data = words.texts.data.take(
        concat_ranges(words.starts[oov_idx], sizes), mode="clip"
    )
    bounds = sizes_to_bounds(sizes)
    data[bounds[1:] - 1] = ord(" ")
    return Texts(data, bounds), words.text[oov_idx]


def _word_keys(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each word combined with its number of immediately preceding repeats, and that number."""
    hashes = words.hashes.view(np.int64)
    positions = np.arange(len(words))
    is_first_in_run = (hashes != np.roll(hashes, 1)) | (
        np.diff(words.text, prepend=-1) != 0
    )
    repeats = np.minimum(
        positions - np.maximum.accumulate(positions * is_first_in_run), _MAX_REPEATS
    )
    return hashes ^ repeats << 32, repeats
