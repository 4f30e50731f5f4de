import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scentlake.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.llm.corpus import prose


def assert_matches_naive_sort(data):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    adjacent_pairs = zip([len(data), *suffix_array], suffix_array)
    expected_lcp = [
        len(os.path.commonprefix([data[prev_start:], data[start:]]))
        for prev_start, start in adjacent_pairs
    ]
    assert build_plcp_array(text, suffix_array)[suffix_array].tolist() == expected_lcp


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(b"\x00ab\xff"), max_size=80).map(bytes))
def test_matches_naive_sort_on_short_texts(data):
    assert_matches_naive_sort(data)


def fibonacci_word(steps):
    prev_word, word = b"b", b"a"
    for _ in range(steps):
        prev_word, word = word, word + prev_word
    return word


@pytest.mark.parametrize(
    "data",
    [
        b"a" * 700,
        b"ab" * 400,
        fibonacci_word(14),
        bytes(range(255, -1, -1)),
        (prose(1, 300, "east") * 2).encode(),
    ],
    ids=["constant", "periodic", "deep recursion", "falling", "prose"],
)
def test_matches_naive_sort_on_long_texts(data):
    assert_matches_naive_sort(data)


def test_handles_reduced_text_with_ranks_exceeding_byte_range():
    assert_matches_naive_sort(np.random.default_rng(0).bytes(1_500) * 2)
