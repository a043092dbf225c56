"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on word tags derived from annotated spans. With only document-level labels, the tags are latent.
They are initialized from cues (words and prefixes that are significantly overrepresented in toxic documents) and then
re-estimated given each document's label. There is no built-in lexicon.

A logistic regression, fitted on the document labels, computes the score from the count, confidence and density of
potentially toxic words. Training uses a sample capped by document count and bytes. Inference reads every text in full.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import (
    chunks,
    to_list_array,
    bounds_to_row_indices,
    concat_ranges,
    reduce_rows,
    release_memory,
    splitmix64,
    to_struct_array,
)
from wardcast.llm.crf import (
    N_STEM_FEATURES,
    SLOT_BITS,
    TrainingBatch,
    Chains,
    LinearChainCRF,
    train_crf,
)
from wardcast.llm.frames import (
    limit_texts,
    nest_columns,
    sample_documents,
    normalized_text,
    unnest_columns,
    with_text_fields,
)
from wardcast.llm.texts import WordSpans, extract_alphanumeric_words, slice_by_bytes

MAX_DOCUMENTS = 3_000
MAX_BYTES = 16 << 20
TOXICITY_THRESHOLD = 0.7
# Minimum lift (relative frequency in toxic versus clean documents) for a cue and for a strong cue.
MIN_CUE_LIFT, STRONG_CUE_LIFT = 2, 20
# Minimum marginal probabilities for a word to count towards the document score and to be part of a reported span.
EVIDENCE_THRESHOLD = 0.03
SPAN_THRESHOLD = 0.5

TOXICITY_SCHEMA = {
    "score": "double",
    "spans": "array<struct<start: bigint, end: bigint, probability: double>>",
}
_BATCH_BYTES = 1 << 16
_L2_PENALTY = 0.002
_LATENT_TAG_PASSES = 1


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger (`field`) and the logistic regression weights (`curve`) that score a text's marginals."""

    field: LinearChainCRF
    curve: np.ndarray


def fit_on_spans(
    annotated_df: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Fit a model on rows of `text` and `spans`, an array of `start` and `end` code point offsets.

    Words that overlap a span are labeled toxic, and null spans are ignored. Training uses at most `max_documents`
    distinct texts totaling at most `max_bytes`.
    """
    spans = F.expr("filter(spans, span -> span.start < span.end) AS spans")
    sample = _sample_distinct_texts(
        annotated_df.select(normalized_text(), spans)
        .groupBy("text")
        .agg(F.max("spans").alias("spans")),
        max_documents,
        max_bytes,
    )
    batches = []
    for batch in _split_into_batches(sample):
        words = extract_alphanumeric_words(batch["text"])
        tags = _overlaps_span(words, batch["spans"])
        batches.append(
            TrainingBatch(Chains.of(words), tags, reduce_rows(tags, words.bounds) > 0)
        )
    return _fit(batches)


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Fit a model on `docs` and document-level `labels`, in which `toxic` is 1 or 0 for each doc_id.

    The sample holds at most `max_documents` untruncated texts totaling at most `max_bytes`, and toxic texts fill up to
    half of that document limit. Other label values, null ids and duplicate texts are excluded. A text with conflicting
    labels is treated as toxic. If no cue is significant, as when either class is missing, the CRF tags nothing toxic.
    """
    sampled_df = sample_documents(
        docs,
        [labels.filter("toxic = 0"), labels.filter("toxic = 1")],
        max_documents // 2,
    )
    sample = _sample_distinct_texts(
        sampled_df.groupBy("text").agg(F.expr("any(stratum = 1) AS toxic")),
        max_documents,
        max_bytes,
    )
    feature_counts = np.zeros((2, 1 << SLOT_BITS), np.int32)
    batches = []
    for batch in _split_into_batches(sample.filter(_is_novel_text(sample["text"]))):
        words = extract_alphanumeric_words(batch["text"])
        chains, toxic = Chains.of(words), batch["toxic"].to_numpy(zero_copy_only=False)
        # Drop context features: document labels carry no signal for them, so the CRF would only overfit.
        chains = replace(chains, features=chains.features[:N_STEM_FEATURES].copy())
        # Count each distinct word once per text.
        _, first_occurrences = np.unique(
            splitmix64(words.hashes) + words.text.view(np.uint64), return_index=True
        )
        np.add.at(
            feature_counts,
            (
                toxic[words.text[first_occurrences]].astype(int),
                chains.features[:, first_occurrences],
            ),
            1,
        )
        batches.append((chains, toxic))
    cues = _estimate_toxic_cues(*feature_counts)
    return _fit(
        [
            TrainingBatch(chains, _initialize_tags(chains, toxic, *cues), toxic)
            for chains, toxic in batches
        ],
        _LATENT_TAG_PASSES,
    )


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score` (0 to 1) and `spans`, the `start` and `end` code point offsets of each toxic passage.

    Marginals below `EVIDENCE_THRESHOLD` are ignored, so length alone never makes a text toxic. Only `text` is read,
    without truncation, and no shuffle is required. Null texts and texts without words score 0. Identical texts get
    identical scores, duplicate rows are preserved, and empty input yields empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    release_memory()
    return with_text_fields(
        docs,
        lambda strings: _tag_batch(strings, broadcast_model.value),
        TOXICITY_SCHEMA,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all input columns."""
    return unnest_columns(
        tag_toxicity(docs.select(nest_columns(docs), "text"), model).filter(
            F.col("score") < threshold
        )
    )


def _fit(batches: list[TrainingBatch], hidden_passes: int = 0) -> ToxicityModel:
    """Train the CRF, then fit the logistic regression on the document labels."""
    release_memory()
    crf = train_crf(batches, hidden_passes=hidden_passes)
    features = np.vstack(
        [
            np.empty((0, 4)),
            *(
                _compute_evidence_features(crf.marginals(chains), chains.bounds)
                for chains, *_ in batches
            ),
        ]
    )
    is_toxic = np.concatenate([[], *(batch.has_span for batch in batches)])
    return ToxicityModel(crf, _fit_logistic_regression(features, is_toxic))


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit by Newton's method. Feature weights are constrained to be non-negative, so evidence never lowers a score."""
    # The L2 penalty shrinks towards a prior under which one fairly confident word makes a text toxic.
    weights = prior = np.array([-5.0, 5.0, 0.0, 0.0])
    if not (is_toxic @ features).all():
        return prior
    scale = is_toxic @ features / is_toxic.sum()
    lower_bounds = np.array([-np.inf, 0, 0, 0])
    for _ in range(200):
        probs = _sigmoid(features @ weights)
        gradient = (is_toxic - probs) @ features + _L2_PENALTY * scale**2 * (
            prior - weights
        )
        is_free = (weights > lower_bounds) | (gradient > 0)
        hessian = (features.T * probs * (1 - probs)) @ features * np.outer(
            is_free, is_free
        ) + np.diag(_L2_PENALTY * scale**2)
        step = np.linalg.solve(hessian, gradient * is_free)
        weights = np.maximum(
            weights + step / max(1, np.linalg.norm(step * scale)), lower_bounds
        )
    return weights


def _compute_evidence_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute an intercept and three log-scaled features per text from the words that reach `EVIDENCE_THRESHOLD`.

    The features are the negative log probability that none is toxic, the expected toxic word count, and its density.
    """
    candidates = np.flatnonzero(marginals >= EVIDENCE_THRESHOLD)
    probs = np.minimum(marginals[candidates], 1 - 1e-6)
    candidate_bounds = np.searchsorted(candidates, bounds)
    expected_counts = reduce_rows(probs, candidate_bounds)
    features = [
        reduce_rows(-np.log1p(-probs), candidate_bounds),
        expected_counts,
        100 * expected_counts / np.maximum(np.diff(bounds), 100),
    ]
    return np.column_stack([np.ones(len(expected_counts)), *np.log1p(features)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _tag_batch(strings: pa.Array, model: ToxicityModel) -> pa.StructArray:
    words = extract_alphanumeric_words(strings)
    marginals = model.field.marginals(Chains.of(words))
    scores = _sigmoid(
        _compute_evidence_features(marginals, words.bounds) @ model.curve
    ).round(12) * (np.diff(words.bounds) > 0)

    toxic_indices = np.flatnonzero(marginals >= SPAN_THRESHOLD)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | (
        np.diff(words.text[toxic_indices], prepend=-1) > 0
    )
    span_bounds = np.append(np.flatnonzero(is_span_start), len(toxic_indices))
    first_words = toxic_indices[span_bounds[:-1]]
    last_words = toxic_indices[span_bounds[1:] - 1]
    text_indices = words.text[first_words]
    starts, ends = words.texts.char_offsets(
        text_indices, np.stack([words.starts[first_words], words.ends[last_words]])
    )
    spans = to_struct_array(
        start=starts,
        end=ends,
        probability=reduce_rows(marginals[toxic_indices], span_bounds, np.maximum),
    )
    return to_struct_array(
        score=scores, spans=to_list_array(text_indices, spans, len(strings))
    )


def _sample_distinct_texts(
    rows: DataFrame, max_documents: int, max_bytes: int
) -> pa.RecordBatch:
    """Collect rows of distinct texts in hash order, up to `max_documents` and `max_bytes`."""
    sample = limit_texts(rows, max_documents, max_bytes).toArrow().sort_by("draw")
    return pa.record_batch(
        [column.combine_chunks() for column in sample.columns], sample.column_names
    )


def _split_into_batches(sample: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [
        sample[chunk]
        for chunk in chunks(pc.binary_length(sample["text"]).to_numpy(), _BATCH_BYTES)
    ]


def _is_novel_text(strings: pa.Array) -> np.ndarray:
    """Flag texts in which at least half of the word trigrams occur in no earlier text.

    Used to filter out near duplicates, which would produce spurious cues.
    """
    trigram_hashes = [np.empty(0, np.uint64)]
    word_counts = [[0]]
    for words in map(extract_alphanumeric_words, slice_by_bytes(strings, _BATCH_BYTES)):
        trigram_hashes.append(
            words.hashes + 3 * np.roll(words.hashes, 1) + 9 * np.roll(words.hashes, 2)
        )
        word_counts.append(np.diff(words.bounds))
    bounds = np.cumsum(np.concatenate(word_counts))
    text_indices = bounds_to_row_indices(bounds)
    _, first_occurrences, trigram_ids = np.unique(
        np.concatenate(trigram_hashes), return_index=True, return_inverse=True
    )
    return 2 * reduce_rows(
        text_indices[first_occurrences][trigram_ids] == text_indices, bounds
    ) >= np.diff(bounds)


def _estimate_toxic_cues(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Estimate each feature's probability of being a cue and its lift, from its counts in clean and toxic texts.

    The probability combines the likelihood ratio of the counts with prior odds of one to the number of features seen
    in toxic texts.
    """
    cue_probs, lift = cues = np.zeros((2, len(toxic)), np.float32)
    if clean.any() and toxic.any():
        base_rate = toxic.sum() / (toxic.sum() + clean.sum())
        candidates = np.flatnonzero(
            (toxic > 1) & (toxic / base_rate >= MIN_CUE_LIFT * clean / (1 - base_rate))
        )
        t, c = toxic[candidates], clean[candidates]
        log_likelihood_ratio = t * np.log(t / (t + c) / base_rate) + c * np.log(
            np.maximum(c, 1) / (t + c) / (1 - base_rate)
        )
        cue_probs[candidates] = _sigmoid(
            log_likelihood_ratio - math.log(np.count_nonzero(toxic))
        )
        lift[candidates] = t / base_rate / np.maximum(c / (1 - base_rate), 1e-6)
    return cues


def _initialize_tags(
    chains: Chains, toxic: np.ndarray, cue_probs: np.ndarray, lift: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each word explains its text's toxic label. Strong cues explain away weak ones."""
    cue_probs = cue_probs[chains.features]
    lift = np.maximum(lift[chains.features], 1)
    word_counts = np.diff(chains.bounds)
    is_strong = (lift >= STRONG_CUE_LIFT) & (cue_probs >= 0.5)
    max_strong_probs = reduce_rows(
        (cue_probs * is_strong).max(axis=0), chains.bounds, np.maximum
    )
    cue_weights = np.where(is_strong, 1, 1 - max_strong_probs.repeat(word_counts))
    return (cue_probs * (1 - 1 / lift) * cue_weights).max(axis=0) * toxic.repeat(
        word_counts
    )


def _overlaps_span(words: WordSpans, spans: pa.ListArray) -> np.ndarray:
    """Flag words that overlap a span of their text. Offsets are shifted by a stride per text to search all at once."""
    stride = len(words.texts.data) + 1
    word_starts, word_ends = (
        words.texts.char_offsets(words.text, np.stack([words.starts, words.ends]))
        + words.text * stride
    )
    shifts = pc.list_parent_indices(spans).to_numpy() * stride
    flat_spans = spans.flatten()
    span_starts, span_ends = (
        flat_spans.field(name).to_numpy().clip(0, stride - 1) + shifts
        for name in ("start", "end")
    )
    first_words = np.searchsorted(word_ends, span_starts, "right")
    tags = np.zeros(len(words), bool)
    tags[
        concat_ranges(
            first_words, np.searchsorted(word_starts, span_ends) - first_words
        )
    ] = True
    return tags
