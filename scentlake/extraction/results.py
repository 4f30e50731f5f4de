"""Split a store's search result pages into cards and extract their text fields and prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scentlake.extraction.elements import Fragment, PageElement, first_where
from scentlake.extraction.markup import Selector
from scentlake.functions.text import OPTIONAL_SPACES, trimmed

_PRICE_PATTERN = rf"\A(?:AED|US\$|\$|£|€){OPTIONAL_SPACES}[0-9][0-9,.]*+\z"


class SearchResultElement(PageElement):
    """Selectors for all known layouts of the store's search result pages."""

    CARD = Selector(attribute="data-component-type", pattern="^s-search-result$")
    TITLE = Selector("h2")
    CHIP = Selector("span", "s-background-color-platinum")
    SIZE_BADGE = Selector("span", attribute="class", pattern="size-badge")
    SMALL_STARS = Selector("i", "a-icon-star-small")
    STARS = Selector("i", attribute="class", pattern="a-star")
    STAR_TEXT = Selector("span", "a-icon-alt")
    REVIEW_LINK = Selector("a", attribute="href", pattern="#customerReviews")
    PLAIN_LINK = Selector("a", "a-link-normal")
    BASE_TEXT = Selector("span", "a-size-base")
    UNDERLINED_TEXT = Selector("span", "a-size-base s-underline-text")
    FEATURED_OFFER = Selector("div", attribute="data-cy", pattern="^price-recipe$")
    OTHER_OFFERS = Selector(
        "div", attribute="data-cy", pattern="^secondary-offer-recipe$"
    )
    OFFER_TEXT = Selector("span", "a-color-base")
    PRICE_BOX = Selector("span", "a-price")
    SPOKEN_TEXT = Selector("span", "a-offscreen")
    SPAN = Selector("span")


def _card() -> Fragment:
    return Fragment(F.col("elements"), F.col("nodes"), F.col("text_offset"))


def split_cards(pages_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per result card, with the page's `keep` columns, card_pos, card_text and the card's elements."""
    return split_parsed_cards(
        SearchResultElement.parse(pages_df.select(*keep, "html")), keep
    )


def split_parsed_cards(parsed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode already parsed pages into one row per result card. See `split_cards`."""
    page = Fragment.page()

    def build_card_struct(card: Column, index: Column) -> Column:
        return F.struct(
            index.alias("card_pos"),
            page.nodes_of(card).alias("nodes"),
            card["text_start"].alias("text_offset"),
            page.inside(card).elements.alias("elements"),
        )

    cards = F.transform(page.all(SearchResultElement.CARD), build_card_struct)
    return parsed_df.select(*keep, F.inline(cards)).withColumn(
        "card_text", _card().text
    )


def with_title(cards_df: DataFrame) -> DataFrame:
    """Add title and badge_texts, which describe the card's product."""
    card = _card()
    badges = card.texts(
        lambda element: SearchResultElement.CHIP(element)
        | SearchResultElement.SIZE_BADGE(element)
    )
    return cards_df.withColumns(
        {"title": card.first_text(SearchResultElement.TITLE), "badge_texts": badges}
    )


def with_reviews(cards_df: DataFrame) -> DataFrame:
    """Add rating_text and review_text, trying each of the store's layouts in turn."""
    card = _card()
    star_text = F.coalesce(
        card.first_text(SearchResultElement.SMALL_STARS, SearchResultElement.STAR_TEXT),
        card.first_text(SearchResultElement.STAR_TEXT),
        card.first_text(SearchResultElement.STARS, SearchResultElement.SPAN),
    )
    review_counts = F.array(
        card.first_text(SearchResultElement.REVIEW_LINK, SearchResultElement.BASE_TEXT),
        card.first_text(SearchResultElement.UNDERLINED_TEXT),
        card.first_text(SearchResultElement.PLAIN_LINK, SearchResultElement.BASE_TEXT),
    )
    return cards_df.withColumns(
        {
            "rating_text": first_where(
                F.array(star_text), lambda text: text.rlike("(?i)out of")
            ),
            "review_text": first_where(
                review_counts, lambda text: text.rlike(r"\A[0-9,]+\z")
            ),
        }
    )


def _first_price(texts: Column) -> Column:
    """Return the first string that fully matches the price pattern, after cleaning non-breaking spaces and their mojibake."""
    cleaned_texts = F.transform(
        texts, lambda text: trimmed(F.translate(text, "\xa0Â", " "))
    )
    return first_where(cleaned_texts, lambda text: text.rlike(_PRICE_PATTERN))


def with_price(cards_df: DataFrame) -> DataFrame:
    """Add price_raw and its source, preferring the store's featured offer over other sellers' offers."""
    card = _card()
    other_offers = F.col("_other_offers")
    candidates_by_source = {
        "featured": F.array(
            card.first_text(
                SearchResultElement.FEATURED_OFFER,
                SearchResultElement.PRICE_BOX,
                SearchResultElement.SPOKEN_TEXT,
            )
        ),
        "plain": F.when(
            other_offers.isNull(),
            F.array(
                card.first_text(
                    SearchResultElement.PRICE_BOX, SearchResultElement.SPOKEN_TEXT
                )
            ),
        ),
        "secondary": card.inside(other_offers).texts(SearchResultElement.OFFER_TEXT),
        "any": card.texts(SearchResultElement.SPOKEN_TEXT),
    }
    offers_df = cards_df.withColumn(
        "_other_offers", card.first(SearchResultElement.OTHER_OFFERS)
    )
    candidates_df = offers_df.withColumn(
        "_prices", F.transform(F.array(*candidates_by_source.values()), _first_price)
    )
    price = first_where(F.col("_prices"), F.isnotnull)
    priced_df = candidates_df.withColumns(
        {
            "source": F.get(
                F.lit(list(candidates_by_source)),
                F.array_position("_prices", price).cast("int") - 1,
            ),
            "price_raw": F.regexp_replace(
                price, rf"\A(?:US)?(AED|\$){OPTIONAL_SPACES}", "$1"
            ),
        }
    )
    return priced_df.drop("_other_offers", "_prices")
