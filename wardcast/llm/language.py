"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a static tree of byte contexts, built from counts over all its training texts. A text is assigned to
the language whose tree encodes it in the fewest bits.

The most frequent contexts are broadcast. The rest stay in a DataFrame and are joined to the texts that contain them.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.arrays import (
    distinct,
    find,
    to_list_array,
    reduce_rows,
    to_struct_array,
)
from wardcast.llm.byte_grams import (
    SLICE_BYTES,
    count_grams,
    extract_grams,
    grams_with_unknown_context,
    has_order,
    extract_byte_windows,
)
from wardcast.llm.frames import (
    nest_columns,
    find_frequency_threshold,
    map_blocks_with_lookup,
    normalized_text,
    unnest_columns,
    with_joined_sums,
    with_text_fields,
)
from wardcast.llm.texts import Texts
from wardcast.operators.joins import look_up
from wardcast.schema import to_ddl
from wardcast.session import materialize

UNDETERMINED = "und"
PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "code_bits": "double"}


class ContextTree:
    """The PPM context tree of one language. A context's parent is the same context without its oldest byte.

    Escapes use method C with exclusion: a context's escape count is the number of distinct bytes it predicts, and
    bytes predicted by a longer context are excluded from shorter ones, so the probabilities sum to exactly 1.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, max_order: int):
        sort_idx = np.argsort(grams)
        self.max_order = max_order
        self.grams = grams[sort_idx]
        self.counts = counts[sort_idx]
        self.contexts, node, self.n_followers = np.unique(
            self.grams >> 8, return_inverse=True, return_counts=True
        )
        self.totals = np.bincount(node, self.counts)
        parent_counts = np.zeros(len(grams))
        for order in range(1, max_order + 1):
            mask = has_order(self.grams, order)
            parent_counts[mask] = self.counts[
                np.searchsorted(self.grams, extract_grams(self.grams[mask], order - 1))
            ]
        self.totals_in_parent = np.bincount(node, parent_counts)

    def code_lengths(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each window."""
        probability = np.ones(len(windows))
        excluded_bytes, excluded_total = np.zeros((2, len(windows)))
        is_pending = np.ones(len(windows), bool)
        for order in range(self.max_order, -1, -1):
            idx = np.flatnonzero(is_pending)
            grams = extract_grams(windows[idx], order)
            node, in_tree = find(self.contexts, grams >> 8)
            idx = idx[in_tree]
            grams = grams[in_tree]
            node = node[in_tree]
            gram_idx, is_match = find(self.grams, grams)
            # A context whose bytes are all excluded escapes with probability 1.
            escape_count = np.maximum(self.n_followers[node] - excluded_bytes[idx], 1)
            total = self.totals[node] - excluded_total[idx] + escape_count
            probability[idx] *= (
                np.where(is_match, self.counts[gram_idx], escape_count) / total
            )
            excluded_bytes[idx], excluded_total[idx] = (
                self.n_followers[node],
                self.totals_in_parent[node],
            )
            is_pending[idx[is_match]] = False
        probability[is_pending] /= 256 - excluded_bytes[is_pending]
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageTrees:
    """Per-language trees of frequent contexts, plus an optional DataFrame of `rare` ones (`label`, `gram`, count `n`).

    A label is the language's index in `trees`.
    """

    trees: dict[str, ContextTree]
    max_order: int
    rare: DataFrame | None = None

    @cached_property
    def contexts(self) -> pd.Index:
        return pd.Index(
            np.unique(np.concatenate([tree.contexts for tree in self.trees.values()]))
        )

    def grown_by(self, entries: pa.Table) -> "LanguageTrees":
        """Return a new model extended with the given rare-context entries. Duplicate entries are ignored."""
        labels, grams, gram_counts = (
            entries[name].to_numpy() for name in ("label", "gram", "n")
        )
        trees = dict(self.trees)
        for label, (lang, tree) in enumerate(self.trees.items()):
            new_grams, first_idx = np.unique(grams[labels == label], return_index=True)
            if len(new_grams):
                counts = np.append(tree.counts, gram_counts[labels == label][first_idx])
                trees[lang] = ContextTree(
                    np.append(tree.grams, new_grams), counts, self.max_order
                )
        return LanguageTrees(trees, self.max_order)

    def code_lengths(self, strings: pa.Array) -> np.ndarray:
        """Return the code length in bits per language (rows) and text (columns). Duplicate windows are encoded once."""
        if self.rare is not None:
            raise ValueError(
                "Part of these trees is a table, which identify_languages joins to the texts"
            )
        texts = Texts.of(strings)
        return self.summed_code_lengths(
            extract_byte_windows(texts, self.max_order), texts.bounds
        )

    def summed_code_lengths(
        self, windows: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        windows, inverse = distinct(windows)
        # Sort the windows so the trees are accessed in order, which improves cache locality.
        windows, ranks = np.unique(windows, return_inverse=True)
        bits_by_lang = (
            tree.code_lengths(windows)[ranks] for tree in self.trees.values()
        )
        return np.array(
            [reduce_rows(bits.take(inverse), bounds) for bits in bits_by_lang]
        )

    def predict(self, strings: pa.Array) -> pa.StructArray:
        n = len(strings)
        if not self.trees:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, n),
                score=np.zeros(n),
                code_bits=pa.nulls(n, pa.float64()),
            )
        return self.choose(self.code_lengths(strings), _has_letter(strings))

    def choose(self, bits: np.ndarray, has_letter: pa.Array) -> pa.StructArray:
        min_bits = bits.min(axis=0)
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(list(self.trees)).take(bits.argmin(axis=0)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0),
            code_bits=pc.if_else(has_letter, min_bits, None),
        )


def fit_language_trees(
    docs: DataFrame, max_order: int = 4, max_entries: int = 1_000_000
) -> LanguageTrees:
    """Fit one context tree per language from `text` and `lang`. Rows missing either are ignored; duplicates all count.

    No counts are pruned. At most `max_entries` (context, byte) pairs are broadcast, taken from the contexts with the
    highest relative frequency in any one language. The rest are joined, so results do not depend on that limit. Any
    number of languages is supported, but the time to encode a text grows with it.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    languages = sorted(
        lang for (lang,) in labelled_df.select("lang").distinct().collect()
    )
    labels_df = docs.sparkSession.createDataFrame(
        pa.table(
            {
                "lang": pa.array(languages, pa.string()),
                "label": np.arange(len(languages)),
            }
        )
    )
    counts = count_grams(
        labelled_df.join(F.broadcast(labels_df), "lang"), range(max_order + 1)
    )
    sizes_df = counts.groupBy("label").agg(F.max("total").alias("n_bytes"))
    counts = counts.join(F.broadcast(sizes_df), "label").selectExpr(
        "label", "gram", "n", "total / n_bytes AS share"
    )
    # Broadcast each context for all languages or for none, so a single lookup shows whether it needs the join.
    counts = materialize(
        counts.withColumn(
            "share", F.max("share").over(Window.partitionBy(F.shiftright("gram", 8)))
        )
    )
    is_frequent = F.col("share") >= find_frequency_threshold(
        counts, "share", max_entries
    )
    frequent_df, rare_df = (
        counts.where(cond).select("label", "gram", "n")
        for cond in (is_frequent, ~is_frequent)
    )
    labels, grams, gram_counts = (
        column.to_numpy() for column in frequent_df.toArrow().columns
    )
    fitted_labels = sorted(row.label for row in sizes_df.collect())
    trees = {
        languages[i]: ContextTree(
            grams[labels == i], gram_counts[labels == i], max_order
        )
        for i in fitted_labels
    }
    # A language whose texts are all empty has no tree, so reindex the labels to match the remaining trees.
    rare_df = rare_df.withColumn(
        "label",
        F.array_position(F.lit(fitted_labels).cast("array<int>"), F.col("label")).cast(
            "int"
        )
        - 1,
    )
    return LanguageTrees(trees, max_order, None if rare_df.isEmpty() else rare_df)


def identify_languages(docs: DataFrame, model: LanguageTrees) -> DataFrame:
    """Add or replace `lang_pred`, its probability `score` under equal priors, and the code length `code_bits`.

    Only `text` is read, without truncation, and there is no shuffle unless the model has rare contexts to join. Ties
    go to the language that sorts first. Texts that are null or contain no letters get `und`, score 0 and null bits, as
    do all texts if the model has no languages. Duplicate rows are preserved, and empty input gives empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(replace(model, rare=None))
    if model.rare is None:
        return with_text_fields(
            docs,
            lambda strings: model_bc.value.predict(strings),
            PREDICTION_FIELDS,
            SLICE_BYTES,
        )
    # Join predictions back on the digest, so texts are shuffled only if the caller reads them downstream.
    digest = F.unhex(F.sha2(normalized_text(), 256)).alias("digest")
    predictions = _predict_by_join(
        docs.select(digest, "text"), model_bc, model.rare
    ).dropDuplicates(["digest"])
    return unnest_columns(
        look_up(
            docs.select(nest_columns(docs), digest),
            predictions,
            ["digest"],
            "to_json(row)",
        ),
        PREDICTION_FIELDS,
    )


def _predict_by_join(
    docs: DataFrame, model_bc: Broadcast, rare_df: DataFrame
) -> DataFrame:
    """Return each row's `digest` and prediction.

    Code lengths are additive, so each distinct window with a rare context is encoded once and joined back.
    """
    order = model_bc.value.max_order
    bits_cols = [f"bits_{label}" for label in range(len(model_bc.value.trees))]

    def split_windows(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        texts = Texts.of(strings)
        windows = extract_byte_windows(texts, order)
        rare_idx = np.flatnonzero(
            model_bc.value.contexts.get_indexer(extract_grams(windows, order) >> 8) < 0
        )
        rare = to_list_array(
            np.searchsorted(texts.bounds, rare_idx, "right") - 1,
            windows[rare_idx],
            len(strings),
        )
        return (
            np.delete(windows, rare_idx),
            texts.bounds - np.searchsorted(rare_idx, texts.bounds),
            rare,
        )

    def score_frequent(strings: pa.Array) -> pa.StructArray:
        windows, bounds, rare = split_windows(strings)
        bits = model_bc.value.summed_code_lengths(windows, bounds)
        return to_struct_array(
            has_letter=_has_letter(strings), others=rare, **dict(zip(bits_cols, bits))
        )

    def estimate_sizes(windows: pa.RecordBatch) -> np.ndarray:
        return np.full(len(windows), 128 + 8 * len(bits_cols))

    def get_lookup_keys(windows: pa.RecordBatch) -> np.ndarray:
        contexts = windows["key"].to_numpy() & ~255
        single_row_bounds = np.array([0, len(windows)])
        return (
            grams_with_unknown_context(
                model_bc.value.contexts, contexts, single_row_bounds, range(order + 1)
            )
            .flatten()
            .to_numpy()
        )

    def score_rare(windows: pa.Table, entries: pa.Table) -> pa.Table:
        keys = windows["key"].to_numpy()
        trees = model_bc.value.grown_by(entries).trees.values()
        return pa.table(
            [keys, *(tree.code_lengths(keys) for tree in trees)], ["key", *bits_cols]
        )

    @F.arrow_udf(to_ddl(PREDICTION_FIELDS))
    def select_language(bits: pa.Array, has_letter: pa.Array) -> pa.Array:
        return model_bc.value.choose(
            bits.flatten().to_numpy().reshape(-1, len(bits_cols)).T, has_letter
        )

    doc_windows = with_text_fields(
        docs,
        lambda strings: to_struct_array(others=split_windows(strings)[2]),
        {"others": "array<bigint>"},
    )
    windows = materialize(
        doc_windows.select(F.explode_outer("others").alias("key")).distinct()
    ).dropna()
    entries = rare_df.selectExpr("gram & ~255 AS context", "label", "gram", "n")
    schema = to_ddl({"key": "bigint"} | dict.fromkeys(bits_cols, "double"))
    rare_bits = materialize(
        map_blocks_with_lookup(
            windows, estimate_sizes, get_lookup_keys, entries, score_rare, schema
        )
    )
    fields = {"has_letter": "boolean", "others": "array<bigint>"} | dict.fromkeys(
        bits_cols, "double"
    )
    scored_df = with_joined_sums(
        with_text_fields(docs, score_frequent, fields, SLICE_BYTES).drop("text"),
        "others",
        rare_bits,
    )
    return scored_df.select(
        "digest", select_language(F.array(*bits_cols), "has_letter").alias("chosen")
    ).select("digest", "chosen.*")


def _has_letter(strings: pa.Array) -> pa.Array:
    return pc.match_substring_regex(strings, r"\p{L}")
