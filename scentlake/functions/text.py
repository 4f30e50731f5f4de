"""String cleaning and regex matching."""

import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's own trim removes only U+0020.
_WIDE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = string.whitespace + "".join(map(chr, _WIDE_SPACES))

# Regex fragments. Word boundaries are explicit because the behaviour of \b depends on the Java version.
SPACE = r"\p{IsWhite_Space}"
OPTIONAL_SPACES = SPACE + "*+"
WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}_])"
# A complete digit sequence. The lookbehind follows the first digit to keep scanning non-digit text cheap.
DIGITS = r"[0-9](?<![0-9][0-9])[0-9]*+"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_substrings(text: Column | str, substrings: Iterable[str]) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    return reduce(
        lambda acc, substring: F.replace(acc, F.lit(substring)), substrings, text
    )


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lowercase text for case-insensitive comparison."""
    return F.lower(trimmed(text))


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_as_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return null_as_empty(trimmed(text)) == ""


def meaningful(text: Column | str) -> Column:
    """Trim the text, returning null if it is empty or the 'nan' placeholder that exports use for missing values."""
    trimmed_text = trimmed(text)
    return F.when(~trimmed_text.rlike(r"(?i)\A(?:nan)?\z"), trimmed_text)


def normalised(text: Column | str) -> Column:
    """Normalise to lowercase ASCII words separated by single spaces; apostrophes do not split words."""
    # Single spaces are already normalised, so skipping them avoids most replacements.
    separator_pattern = "[^a-z0-9](?:[^a-z0-9]++|(?<! ))"
    return F.trim(
        F.regexp_replace(remove_substrings(F.lower(text), "'’"), separator_pattern, " ")
    )


def pad_with_spaces(text: Column | str) -> Column:
    """Pad normalised text with a space on each side, so substring searches match whole words."""
    return F.concat(F.lit(" "), text, F.lit(" "))


def all_matches(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract the given capture group from every match, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract the given capture group from the first match, returning null rather than '' if nothing matches."""
    return F.get(all_matches(text, pattern, group), 0)


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def list_items(*comma_lists: Column | str) -> Column:
    """Split comma-separated lists into one array of distinct, trimmed, lowercase, non-empty items."""
    item_pattern = f"[^,{SPACE}](?:[^,]*[^,{SPACE}])?"
    return F.array_distinct(
        all_matches(F.lower(F.concat_ws(",", *comma_lists)), item_pattern, 0)
    )
