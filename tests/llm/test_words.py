"""Tests comparing word and shingle hashing with a pure-Python reference implementation."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwatch.llm.arrays import chunk_by_size
from tillwatch.llm.words import PUNCTUATION_TRANSLATION, WordSpans, shingle_sets

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "é",
        "É",
        "\0",
        "abcdefgh",
        "x" * 23,
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\xa0",
    ]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=6
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets(
        pa.array(["skipped", *texts], pa.string())[1:], width
    )
    actual = [
        set(hashes[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    word_lists = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    expected = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_punctuation_translation_splits_words():
    words = WordSpans.of(pa.array(["One,two... ONE", None]), PUNCTUATION_TRANSLATION)
    first, second, third = words.hashes()
    assert words.counts.tolist() == [3, 0] and first == third != second


def test_oversized_row_gets_its_own_chunk():
    assert list(chunk_by_size(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
