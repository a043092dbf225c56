"""Tokenize documents with a tokenizer file and split the token ids into pieces that fit a training sequence."""

from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardcast.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    bounds_to_row_indices,
    concat_ranges,
    to_struct_array,
)
from wardcast.llm.frames import nest_columns, unnest_columns, with_text_fields
from wardcast.llm.texts import split_words_and_punctuation
from wardcast.schema import to_ddl

PIECE_SCHEMA = {"piece": "int", "start": "bigint", "length": "bigint", "ids": "binary"}
MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "~"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# End of the Latin, Greek and Cyrillic blocks. Their letters never compose, so each can be normalized independently.
_ALPHABETIC_CODE_POINT_LIMIT = 0x530


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int,
    by_word: bool = False,
    with_total: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id` and return one row per piece with the document's other columns.

    Only documents longer than `max_tokens` are split, into full-length pieces plus a remainder. `piece` is the
    zero-based piece index, `start` is its token offset in the document, and `ids` holds its `length` token ids as
    little-endian uint32 values. Existing columns with these names are replaced. A null or empty text yields only
    `eos_id`. Duplicate rows are tokenized independently, and empty input yields empty output. `with_total` also adds
    `doc_tokens`, the document's total token count. No shuffle is required.

    Set `by_word` if the tokenizer discards whitespace and splits each run of letters from its trailing punctuation.
    Words are then encoded once and cached, which produces the same ids several times faster.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batch(strings: pa.Array) -> pa.StructArray:
        encoder = _get_encoder(definition.value)
        ids, bounds = (
            encoder.encode_words(strings) if by_word else encoder.encode_texts(strings)
        )
        return _split_into_pieces(
            np.insert(ids, bounds[1:], eos_id), np.diff(bounds) + 1, max_tokens
        )

    df = docs.select(nest_columns(docs, "text"), "text")
    fields = PIECE_SCHEMA | {"doc_tokens": "bigint"}
    df = with_text_fields(
        df,
        tokenize_batch,
        {"pieces": f"array<struct<{to_ddl(fields)}>>"},
        slice_bytes=4 << 20,
    )
    return unnest_columns(
        df.select("row", F.inline_outer("pieces")),
        fields if with_total else PIECE_SCHEMA,
    )


class _Encoder:
    """Encodes texts into a flat array of token ids and the bounds of each text within it."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = pa.table(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], _TOKEN_IDS_TYPE),
            }
        )
        self._divider_ids = self._encode(_WORD_SEPARATOR)

    def encode_texts(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._encode(text) for text in strings.to_pylist()]
        return np.concatenate(ids), sizes_to_bounds(
            np.array([len(text_ids) for text_ids in ids])
        )

    def encode_words(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words_and_punctuation(strings)
        dict_encoded = words.strings().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. Frequent words appear early, so the cache needs no eviction."""
        word_indices = pc.index_in(self._memory["word"], words)
        cache_hits = word_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        letters = "".join(map(chr, self._spellings))
        is_alpha = (
            pc.binary_length(
                pc.utf8_ltrim(words.take(cache_misses), letters)
            ).to_numpy()
            == 0
        )
        alpha_indices = cache_misses[is_alpha]
        other_indices = cache_misses[~is_alpha]
        new_ids = _encode_in_batches(
            self._encode_letters, words.take(alpha_indices)
        ) + _encode_in_batches(self._encode_together, words.take(other_indices))
        new_entries = pa.table(
            {
                "word": words.take(np.append(alpha_indices, other_indices)),
                "ids": pa.chunked_array(new_ids, _TOKEN_IDS_TYPE),
            }
        )
        ids = pa.chunked_array(
            [*self._memory["ids"].filter(word_indices.is_valid()).chunks, *new_ids],
            _TOKEN_IDS_TYPE,
        )
        if self._memory.nbytes + new_entries.nbytes <= MAX_CACHE_BYTES:
            self._memory = pa.concat_tables(
                [self._memory, new_entries.combine_chunks()]
            )
        return ids.combine_chunks().take(
            np.argsort(np.concatenate([cache_hits, alpha_indices, other_indices]))
        )

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode words in one tokenizer call, each followed by a separator.

        Falls back to one call per word if the separator is ambiguous, for example when a word contains it.
        """
        ids = self._encode("".join(f"{word} {_WORD_SEPARATOR} " for word in words))
        ends = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(self._divider_ids) != 1 or len(ends) != len(words):
            return pa.array(map(self._encode, words), _TOKEN_IDS_TYPE)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _encode_letters(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words directly with the model, bypassing the costlier normalizer and pre-tokenizer."""
        tokenize = self._tokenizer.model.tokenize
        normalized_words = " ".join(words).translate(self._spellings).split(" ")
        return pa.array(
            [[token.id for token in tokenize(word)] for word in normalized_words],
            _TOKEN_IDS_TYPE,
        )

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """A translation table from code point to normalized form, for letters the pre-tokenizer does not split on."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        translation_table = {}
        for letter in filter(
            str.isalpha, map(chr, range(_ALPHABETIC_CODE_POINT_LIMIT))
        ):
            word = f"a{letter}a"
            pre_tokens = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(word) if normalizer is not None else word
            )
            if len(pre_tokens) == 1:
                translation_table[ord(letter)] = pre_tokens[0][0][1:-1]
        return translation_table


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    return _Encoder(definition)


def _encode_in_batches(
    encode: Callable[[list[str]], pa.ListArray], words: pa.Array
) -> list[pa.ListArray]:
    return [
        encode(words[i : i + _WORDS_PER_CALL].to_pylist())
        for i in range(0, len(words), _WORDS_PER_CALL)
    ]


def _split_into_pieces(
    ids: np.ndarray, n_tokens: np.ndarray, max_tokens: int
) -> pa.StructArray:
    n_pieces = -(-n_tokens // max_tokens)
    text_indices = bounds_to_row_indices(sizes_to_bounds(n_pieces))
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(
        n_tokens[text_indices] - piece_indices * max_tokens, max_tokens
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_bounds(4 * lengths)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    binary_ids = pa.Array.from_buffers(
        pa.large_binary(), len(piece_indices), buffers
    ).cast(pa.binary())
    starts = piece_indices * max_tokens
    pieces = to_struct_array(
        piece=piece_indices.astype(np.int32),
        start=starts,
        length=lengths,
        ids=binary_ids,
        doc_tokens=n_tokens[text_indices],
    )
    return to_struct_array(pieces=to_list_array(text_indices, pieces, len(n_tokens)))
