"""Extract price mentions and shop links from any page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.extraction.elements import Fragment
from scentlake.extraction.markup import Selector, parse_html
from scentlake.functions.text import OPTIONAL_SPACES, SPACE, all_matches

SHOP_WORDS = ["buy", "shop", "price", "offer"]
CONTEXT_LENGTH = 60

_AMOUNT = "[0-9][0-9,.]*+"
# Avoid retrying the match at every subsequent digit when an amount is not followed by a currency code.
_AMOUNT_START = "(?=[0-9])(?<![0-9][,.]{0,9})"
_PRICE_PATTERN = f"(?:[$£€]{SPACE}?{_AMOUNT}|{_AMOUNT_START}{_AMOUNT}{OPTIONAL_SPACES}(?:USD|GBP|EUR|usd|gbp|eur))"


def extract_price_mentions(pages_df: DataFrame) -> DataFrame:
    """Return one row per price in each page's text, numbered from 1, with its surrounding context."""

    def get_preceding_text(index: Column) -> Column:
        # A mention has at least two characters, so the context spans at most CONTEXT_LENGTH // 2 earlier mentions.
        lookback_indices = F.sequence(
            F.greatest(index - CONTEXT_LENGTH // 2, F.lit(0)), index
        )
        segments = F.transform(
            lookback_indices,
            lambda i: F.concat_ws("", F.get("mentions", i - 1), F.get("gaps", i)),
        )
        return F.right(F.array_join(segments, ""), F.lit(CONTEXT_LENGTH))

    def build_mention_struct(mention: Column, index: Column) -> Column:
        context = F.concat(get_preceding_text(index), mention, F.get("sequels", index))
        return F.struct(
            (index + 1).alias("mention_no"),
            mention.alias("mention"),
            context.alias("context"),
        )

    mentions_df = (
        parse_html(pages_df)
        .withColumn("text", Fragment.page().text)
        .select(
            "fetch_id",
            all_matches("text", _PRICE_PATTERN, 0).alias("mentions"),
            all_matches(
                "text", f"(?s){_PRICE_PATTERN}(?=(.{{0,{CONTEXT_LENGTH}}}))"
            ).alias("sequels"),
            F.transform(
                F.split("text", _PRICE_PATTERN),
                lambda gap: F.right(gap, F.lit(CONTEXT_LENGTH)),
            ).alias("gaps"),
        )
    )
    return mentions_df.select(
        "fetch_id", F.inline(F.transform("mentions", build_mention_struct))
    )


def extract_shop_links(pages_df: DataFrame) -> DataFrame:
    """Return links whose URL or text contains any of `SHOP_WORDS`, numbered among all links on their page."""
    page = Fragment.page()

    def build_link_struct(link: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("link_no"),
            link["href"].alias("href"),
            page.text_of(link).alias("link_text"),
        )

    parsed_df = parse_html(pages_df, [Selector("a", attribute="href")])
    links_df = parsed_df.select(
        "fetch_id", F.inline(F.transform(page.elements, build_link_struct))
    )
    return links_df.filter(
        F.concat_ws(" ", "href", "link_text").rlike("(?i)" + "|".join(SHOP_WORDS))
    )
