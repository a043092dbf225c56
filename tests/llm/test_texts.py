"""Test the shared text, array and DataFrame helpers against plain Python references."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import strings
from wardcast.llm.arrays import chunks, distinct
from wardcast.llm.frames import find_frequency_threshold
from wardcast.llm.texts import (
    extract_alphanumeric_words,
    slice_by_bytes,
    split_on_whitespace,
)

property_settings = settings(deadline=None, database=None)
corpora = st.lists(
    st.text(st.sampled_from("abZ9_ \t\n\x0b.,—Éж中\x00\U0001f600"), max_size=40),
    min_size=1,
    max_size=6,
)


@property_settings
@given(corpora)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_on_whitespace(strings(["cut off", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    flattened = sum(expected, [])
    assert (
        words.strings().to_pylist() == flattened
        and words.joined().to_pylist() == list(map(" ".join, expected))
    )
    assert (
        len(set(zip(flattened, words.hashes)))
        == len(set(flattened))
        == len(set(words.hashes))
    )


@property_settings
@given(corpora)
def test_alphanumeric_word_offsets_are_in_code_points(texts):
    words = extract_alphanumeric_words(strings(texts))
    starts, ends = words.texts.char_offsets(
        words.text, np.stack([words.starts, words.ends])
    )
    expected = [
        (text_index, *match.span())
        for text_index, text in enumerate(texts)
        for match in re.finditer(r"中|[^\W_中]+", text)
    ]
    assert list(zip(words.text, starts, ends)) == expected


def test_long_words_differing_only_in_the_middle_have_distinct_hashes():
    assert (
        len(
            set(
                split_on_whitespace(strings([f"{'a' * 9}b{'a' * 9} {'a' * 19}"])).hashes
            )
        )
        == 2
    )


@property_settings
@given(st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)))
def test_distinct_values_and_inverse_indices_reconstruct_the_array(values):
    unique_values, inverse_indices = distinct(np.array(values, np.int64))
    assert unique_values[inverse_indices].tolist() == values and len(
        unique_values
    ) == len(set(values))


def test_slice_by_bytes_never_splits_a_text():
    assert [
        batch.to_pylist()
        for batch in slice_by_bytes(strings(["ab", "c", "defgh", "", "i"]), 3)
    ] == [["ab", "c"], ["defgh"], ["", "i"]]
    assert list(chunks(np.array([], int), 3)) == []


def test_frequency_threshold_respects_row_limit(spark):
    counts_df = spark.range(1).selectExpr("explode(array(900, 50, 50, 7, 1)) AS n")
    assert [
        find_frequency_threshold(counts_df, "n", limit) for limit in (0, 1, 2, 3, 9)
    ] == [float("inf"), 900, 900, 50, 1]
