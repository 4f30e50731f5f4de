"""Parsers for numbers in scraped text. Malformed or overflowing values return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scentlake.functions.numbers import finite, rounded
from scentlake.functions.text import (
    DIGITS,
    OPTIONAL_SPACES,
    first_match,
    remove_substrings,
)

ML_PER_OUNCE = 29.5735
DEFAULT_BOTTLE_ML = 100.0
PLAUSIBLE_BOTTLE_ML = (5, 500)
PLAUSIBLE_YEARS = (1900, 2030)
RATING_SCALE = (0, 5)

# Currency markers and the thousands separator, stripped from a price in this order before parsing.
PRICE_STRIP_TOKENS = ("GBP", "AED", "USD", "EUR", "£", ",")

# Validate with a regex before casting, because a cast alone also accepts '4.1d', '1e3' and 'NaN'.
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_INTEGER = r"[+-]?[0-9]++"
_GROUPED_DECIMAL = r",*+[+-]?,*+(?:[0-9][0-9,]*+\.?+|\.,*+[0-9])[0-9,]*+"
_GROUPED_INTEGER = r"[,.]*+[+-]?[,.]*+[0-9][0-9,.]*+"
_NUMBER = rf"({DIGITS}\.?+[0-9]*+)"


def _null_if_out_of_range(value: Column, bounds: tuple[int, int]) -> Column:
    return F.when(value.between(*bounds), value)


def _extract_full_match(raw: Column | str, pattern: str, suffix: str = "") -> Column:
    """Extract `pattern` if it matches the entire string, apart from `suffix` and surrounding whitespace.

    Matching the whitespace in the regex is faster than trimming first.
    """
    return first_match(
        raw, rf"\A{OPTIONAL_SPACES}({pattern}){suffix}{OPTIONAL_SPACES}\z"
    )


def parse_rating(raw: Column | str) -> Column:
    """Parse a plain decimal rating on the 0 to 5 scale."""
    return _null_if_out_of_range(
        _extract_full_match(raw, _DECIMAL).cast("double"), RATING_SCALE
    )


def parse_grouped_integer(raw: Column | str) -> Column:
    """Parse an integer with optional thousands separators, such as '15,234' or '15.234'."""
    return remove_substrings(_extract_full_match(raw, _GROUPED_INTEGER), ",.").try_cast(
        "bigint"
    )


def parse_abbreviated_count(raw: Column | str) -> Column:
    """Parse a count such as '968' or '10.5k', truncating toward zero."""
    number = remove_substrings(
        _extract_full_match(raw, _GROUPED_DECIMAL, suffix="[kK]?,*+"), ","
    )
    multiplier = F.when(
        F.contains(raw, F.lit("k")) | F.contains(raw, F.lit("K")), 1000.0
    ).otherwise(1.0)
    return (number.try_cast("double") * multiplier).try_cast("bigint")


def parse_year(raw: Column | str) -> Column:
    """Parse an integer launch year, returning null outside `PLAUSIBLE_YEARS`."""
    return _null_if_out_of_range(
        _extract_full_match(raw, _INTEGER).try_cast("int"), PLAUSIBLE_YEARS
    )


def parse_price(raw: Column | str) -> Column:
    """Parse the first number in a price string; for a price range, this is the lower bound."""
    return finite(
        first_match(remove_substrings(raw, PRICE_STRIP_TOKENS), _NUMBER).cast("double")
    )


def parse_bottle_ml(raw: Column | str) -> Column:
    """Parse the bottle size in millilitres, falling back to converting fluid ounces.

    Returns `DEFAULT_BOTTLE_ML` if no size is found or the stated millilitres are out of range.
    """
    millilitres = first_match(raw, rf"(?i){_NUMBER}{OPTIONAL_SPACES}ml").cast("double")
    ounces = first_match(
        raw, rf"(?i){_NUMBER}{OPTIONAL_SPACES}fl\.?{OPTIONAL_SPACES}oz"
    ).cast("double")
    validated_ml = F.when(
        ~millilitres.between(*PLAUSIBLE_BOTTLE_ML), DEFAULT_BOTTLE_ML
    ).otherwise(millilitres)
    return finite(
        F.coalesce(
            validated_ml, rounded(ounces * ML_PER_OUNCE, 1), F.lit(DEFAULT_BOTTLE_ML)
        )
    )


def parse_star_rating(raw: Column | str) -> Column:
    """The number in '4.5 out of 5 stars'."""
    return finite(
        first_match(
            raw, rf"{_NUMBER}{OPTIONAL_SPACES}out{OPTIONAL_SPACES}of{OPTIONAL_SPACES}5"
        ).cast("double")
    )
