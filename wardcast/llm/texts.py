"""Vectorized text processing. Tasks work on one UTF-8 buffer per batch, with word offsets, instead of on strings."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from wardcast.llm.arrays import (
    sizes_to_bounds,
    chunks,
    bounds_to_row_indices,
    splitmix64,
)

# Kana and the common Han characters, each three bytes long in UTF-8.
_CJK_CODE_POINTS = range(0x3040, 0xA000)
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 buffer, where text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow string array, which must not contain nulls."""
        strings = strings.cast(pa.large_string())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def char_offsets(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets from the start of the given texts."""
        continuation_offsets = np.flatnonzero(self.data >> 6 == 2)
        text_starts = self.bounds[text_indices]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuation_offsets, byte_offsets)
                - np.searchsorted(continuation_offsets, text_starts)
            )
        )


class WordSpans:
    """Words as runs of bytes set in `word_mask`, split at text boundaries and at any `breaks`.

    Text i contains the words in the range [bounds[i], bounds[i + 1]).
    """

    def __init__(self, texts: Texts, word_mask: np.ndarray, *breaks: np.ndarray):
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[np.concatenate([texts.bounds, *breaks])] = False
        self.texts = texts
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self._inside = word_mask

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return bounds_to_row_indices(self.bounds)

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a little-endian integer."""
        return (
            self._eights("<u8")[self.starts + 8]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    @cached_property
    def tails(self) -> np.ndarray:
        """The last eight bytes of each word as a big-endian integer."""
        return (
            self._eights(">u8")[self.ends]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        hashes = splitmix64(splitmix64(self.heads) + self.tails) + self.lengths.view(
            np.uint64
        )
        long_indices = np.flatnonzero(self.lengths > 16)
        hashes[long_indices] = hash_spans(
            self.texts.data, self.starts[long_indices], self.ends[long_indices]
        )
        return hashes

    def strings(self) -> pa.Array:
        offsets = sizes_to_bounds(self.lengths)
        data = np.compress(self._inside, self.texts.data)
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(self.bounds, self.strings())
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))

    def _eights(self, dtype: str) -> np.ndarray:
        """Return a sliding window view in which entry i is the eight bytes before offset i, read as one integer."""
        padded = np.pad(self.texts.data, 8)
        return np.ndarray(len(padded) - 7, dtype, padded, strides=(1,))


def split_on_whitespace(strings: pa.Array) -> WordSpans:
    """Split each text into words on ASCII whitespace."""
    texts = Texts.of(strings)
    return WordSpans(texts, _is_non_whitespace(texts.data))


def normalize_whitespace(strings: pa.Array) -> Texts:
    """Trim each text and collapse runs of ASCII whitespace to single spaces, without computing word offsets."""
    texts = Texts.of(pc.ascii_trim_whitespace(strings))
    is_whitespace = ~_is_non_whitespace(texts.data)
    redundant_offsets = np.flatnonzero(is_whitespace[:-1] & is_whitespace[1:])
    # Space has the highest code of all ASCII whitespace, so taking the maximum converts the rest to spaces.
    normalized = np.maximum(texts.data, is_whitespace.view(np.uint8) * ord(" "))
    return Texts(
        np.delete(normalized, redundant_offsets),
        texts.bounds - redundant_offsets.searchsorted(texts.bounds),
    )


def split_words_and_punctuation(strings: pa.Array) -> WordSpans:
    """Split on ASCII whitespace, and before any of `.,;:!?` that directly follows an ASCII letter."""
    texts = Texts.of(strings)
    punct_offsets = np.flatnonzero(_IS_PUNCTUATION.take(texts.data))
    return WordSpans(
        texts,
        _is_non_whitespace(texts.data),
        punct_offsets[(texts.data[punct_offsets - 1] | 0x20) - ord("a") < 26],
    )


def extract_alphanumeric_words(strings: pa.Array) -> WordSpans:
    """Extract lowercased runs of letters and digits in any script. Lowercasing preserves code point offsets.

    Chinese and Japanese are written without spaces, so each of their characters is treated as a word.
    """
    texts = Texts.of(pc.utf8_lower(strings))
    data = texts.data
    word_mask = (data - ord("a") < 26) | (data - ord("0") < 10)
    non_ascii_offsets = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_offsets].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    is_lead_byte = data[non_ascii_offsets] >= 0xC0
    word_mask[non_ascii_offsets] = _get_alphanumeric_table()[code_points][
        np.cumsum(is_lead_byte) - 1
    ]
    cjk_starts = non_ascii_offsets[is_lead_byte][
        (code_points >= _CJK_CODE_POINTS.start) & (code_points < _CJK_CODE_POINTS.stop)
    ]
    return WordSpans(texts, word_mask, cjk_starts, cjk_starts + 3)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute the XXH64 hash of each byte span."""
    buffer = data.tobytes()
    hashes = [
        xxh64_intdigest(buffer[start:end], seed)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64)


def slice_by_bytes(strings: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `max_bytes`. Texts are never split, so an oversized one gets its own slice."""
    return (
        strings[chunk]
        for chunk in chunks(pc.binary_length(strings).to_numpy(), max_bytes)
    )


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@cache
def _get_alphanumeric_table() -> np.ndarray:
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
