"""Test that the single-step number parsers are equivalent to trimming, removing separators and then matching."""

import re
from itertools import product

import pytest

from scentlake.functions import parsing
from scentlake.functions.numbers import finite
from scentlake.functions.text import WHITE_SPACE
from tests.support import evaluate

TEXTS = [
    "".join(chars) for length in range(6) for chars in product("4,.-k ", repeat=length)
]
TEXTS += [
    f"{space}+1,2{unit}{space}"
    for space in WHITE_SPACE + "\x1c\u200b"
    for unit in ("", "K")
]


def grouped_integer(text):
    cleaned = re.sub("[,.]", "", text.strip(WHITE_SPACE))
    return int(cleaned) if re.fullmatch(r"[+-]?\d+", cleaned) else None


def abbreviated_count(text):
    match = re.fullmatch(
        r"([+-]?(?:\d+\.?\d*|\.\d+))([kK]?)", text.strip(WHITE_SPACE).replace(",", "")
    )
    return match and int(float(match[1]) * (1000 if match[2] else 1))


@pytest.mark.parametrize(
    ("reader", "by_steps"),
    [
        (parsing.parse_grouped_integer, grouped_integer),
        (parsing.parse_abbreviated_count, abbreviated_count),
    ],
)
def test_parsers_handle_separators_and_whitespace_in_any_position(
    spark, reader, by_steps
):
    assert evaluate(spark, reader, TEXTS) == [by_steps(text) for text in TEXTS]


def test_finite_preserves_finite_values_and_nulls_others(spark):
    valid = [0.0, -0.0, -1.5, 5e-324, 1.7e308]
    invalid = [float("inf"), float("-inf"), float("nan"), None]
    assert repr(evaluate(spark, finite, valid + invalid, "double")) == repr(
        valid + [None] * len(invalid)
    )
