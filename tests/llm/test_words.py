"""Test that vectorized word splitting matches a per-text regex reference."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm.words import (
    SPACES,
    SPACES_AND_PUNCTUATION,
    split_ranges_by_size,
    split_words,
)
from tests.llm.corpora import lower


@pytest.mark.parametrize(
    ("separators", "pattern"),
    [
        (SPACES, r"[^\x20\x09-\x0D]+"),
        (SPACES_AND_PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["spaces", "punctuation"],
)
@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9 \n\t\x0b\x00._É \U0001f600", max_size=12), max_size=6))
def test_split_words_matches_regex(separators, pattern, texts):
    words = split_words(pa.array(["skipped", *texts])[1:], separators).with_ends()
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        [*(word.encode() for word in re.findall(pattern, lower(text))), b""]
        for text in texts
    ]


def test_ranges_cover_all_items_and_split_after_oversized_item():
    assert list(split_ranges_by_size(np.array([3, 3, 50, 1, 1]), 10)) == [
        (0, 3),
        (3, 5),
    ]
    assert list(split_ranges_by_size(np.array([], int), 10)) == []
